"""Quality rules and model, page text, language model and packing on small made-up tables."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm import language_model
from platewise.llm.elias_fano import EliasFano, encode
from platewise.llm.language_model import fit, score_texts
from platewise.llm.packing import SEQUENCE_TOKENS, assign, pack
from platewise.llm.page_text import extract_text
from platewise.llm.quality_model import score_quality
from platewise.llm.quality_rules import judge, keep_good

from .helpers import ODD, documents, labels, prose


@pytest.fixture(scope="module")
def judged_rows():
    """Sound texts, and texts with a symbol after every word; even ids are labelled."""
    rows = [(100 + i, prose(i, 60 + i) if i % 3 else " ".join(w + "&&&" for w in prose(i, 60 + i).split())) for i in range(300)]
    return rows, [(i, int((i - 100) % 3 > 0), 0) for i, _ in rows if i % 2 == 0]


def test_quality_rules_keep_sound_texts(spark, judged_rows):
    rows, marks = judged_rows
    found = {r.doc_id: r for r in judge(documents(spark, [*rows, *ODD]), labels(spark, marks)).collect()}
    kept = [found[i].kept for i, _ in rows if (i - 100) % 3]
    assert np.mean(kept) > 0.97 and not any(found[i].kept for i, _ in rows if not (i - 100) % 3)
    assert all(found[i].base_failed and not found[i].kept and found[i].n_words == 0 for i in (1, 2, 3))
    assert judge(documents(spark, []), labels(spark, marks)).collect() == []
    # Without labels only the plain rules hold.
    assert {r.doc_id for r in keep_good(documents(spark, ODD), labels(spark)).collect()} == {None, 4, 6}


def test_quality_model_on_held_out_rows(spark, judged_rows):
    rows, marks = judged_rows
    found = {r.doc_id: r for r in score_quality(documents(spark, [*rows, *ODD]), labels(spark, marks)).collect()}
    assert np.mean([found[i].predicted == int((i - 100) % 3 > 0) for i, _ in rows if i % 2]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.score for r in score_quality(documents(spark, ODD), labels(spark)).collect()} == {0.5}


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
        <div class="cookie-notice"><p>We use cookies</p></div><article><h1>A &amp; B</h1><p>One   <b>tw</b>o<br>three<p>Fo&#117;r and
        more text of the article.</p><div class="ad">Buy this now</div></article><div id="comments"><p>First!</p></div><footer>&copy; us</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<div><p"), (5, "x", "<div>" * 3000 + "deep")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "A & B One two three Four and more text of the article."
    assert found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and found[2].url is None and len(found) == 5


def test_elias_fano_equals_binary_search():
    rng = np.random.default_rng(3)
    for n, top in ((0, 9), (1, 10), (6, 6), (2000, 9000), (3000, 2**55)):
        keys = np.unique(rng.integers(0, top, n, dtype=np.uint64))
        asked = np.concatenate((keys, keys + np.uint64(1), rng.integers(0, top, 500, dtype=np.uint64)))
        rank, found = EliasFano(encode(keys)).rank(asked)
        assert (rank == np.searchsorted(keys, asked)).all() and (found == np.isin(asked, keys)).all()


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_probabilities_add_up(spark, order):
    rng = random.Random(order)
    corpus = [(i, " ".join(rng.choices("abcde", (9, 5, 3, 2, 1), k=rng.randint(1, 30)))) for i in range(200)]
    model = fit(documents(spark, corpus), order)
    # After "a b", the next token is one of the five words, the end, or an unseen word.
    asked = [(0, "a b"), *((k, f"a b {w}") for k, w in enumerate(("a", "b", "c", "d", "e", "zz"), 1))]
    ended = {r.doc_id: 10**r.score for r in score_texts(documents(spark, [*asked, (90, "a"), (91, None)]), model).collect()}
    assert all(0 < p < 1 for p in ended.values())
    base = {r.doc_id: r for r in score_texts(documents(spark, asked), model).collect()}
    assert (base[0].n_tokens, base[0].n_known, base[6].n_known) == (3, 3, 3)
    held_out = [(i, " ".join(rng.choices("abcde", (9, 5, 3, 2, 1), k=20))) for i in range(50)]
    scored = score_texts(documents(spark, held_out), model).collect()
    assert abs(sum(r.score for r in scored) / sum(r.base_score for r in scored) - 1) < 0.03
    empty = score_texts(documents(spark, [(1, "a")]), fit(documents(spark, []), order)).first()
    assert (empty.n_known, empty.score) == (0, 0.0)


@pytest.mark.parametrize("order", [2, 3])
def test_all_next_tokens_add_up_to_one(spark, order):
    corpus = [(i, prose(i % 40, 60)) for i in range(80)] + [(90 + i, "aa bb cc") for i in range(5)]
    model = fit(documents(spark, corpus), order)
    words = sorted({w for _, text in corpus for w in text.split()})
    # After common and rare words, at the start, after a word that ended a text, and after unknown ones.
    for context in ("aa bb", "", corpus[3][1][:40].rsplit(" ", 1)[0], corpus[7][1], "zz", "aa zz", "cc aa"):
        texts = [f"{context} {w}" for w in [*words, "never"]]
        tokens, row = language_model.text_tokens(pa.array([*texts, context]))
        _, _, p = language_model.Reader(model).probabilities(tokens, row)
        n = len(context.split())
        begin = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        # The last row ends where the others have one more word.
        total = p[begin + n].sum()
        assert 0.94 < total <= 1 + 1e-9, context


def test_scores_equal_a_plain_model(spark):
    rows = [(i, prose(i % 25, 40)) for i in range(60)]
    asked = [(100 + i, prose(i, 50)) for i in range(40)] + [(200, "new " + prose(3, 9)), (201, "")]
    tokens = lambda text: [*text.lower().split(), None]
    counts = [Counter(tuple(t[i:i + k]) for _, text in rows for t in [tokens(text)] for i in range(len(t) - k + 1)) for k in (1, 2, 3)]
    after = {1: {}, 2: {}}
    for k in (1, 2):
        for gram, n in counts[k].items():
            after[k].setdefault(gram[:-1], []).append(n)
    total, vocabulary = counts[0].total(), len(counts[0])

    def probability(gram):
        k = len(gram) - 1
        if not k:
            return (counts[0][gram] + 0.5) / (total + 0.5 * (vocabulary + 1))
        seen = after[k].get(gram[:-1])
        if not seen:
            return probability(gram[1:])
        left = 1 - sum(n - language_model.DISCOUNT for n in seen) / sum(seen)
        return max(counts[k][gram] - language_model.DISCOUNT, 0) / sum(seen) + left * probability(gram[1:])

    found = {r.doc_id: r.score for r in score_texts(documents(spark, asked), fit(documents(spark, rows))).collect()}
    for i, text in asked:
        t = tokens(text)
        expected = sum(math.log10(probability(tuple(t[max(0, j - 2):j + 1]))) for j in range(len(t)))
        # Bytes hold each share to within a 40th of a power of ten.
        assert abs(found[i] - expected) < 0.03 * len(t), i


def test_language_model_knows_words_by_the_two_before_them(spark):
    model = fit(documents(spark, [(1, "a x b"), (2, "c x d")]))
    score = {r.doc_id: r.score for r in score_texts(documents(spark, [(1, "a x b"), (2, "a x d")]), model).collect()}
    assert score[1] > score[2] + 0.1


def test_language_model_is_read_from_the_shared_folder_in_any_number_of_segments(spark, monkeypatch):
    rows = documents(spark, [(i, prose(i, 200)) for i in range(20)])
    before = set(spark.sparkContext.listFiles)
    whole = score_texts(rows, fit(rows)).orderBy("doc_id").collect()
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 300)
    model = fit(rows)
    assert min(len(level) for level in model.levels[1:]) > 5
    assert score_texts(rows, model).orderBy("doc_id").collect() == whole
    assert set(spark.sparkContext.listFiles) == before


def test_each_part_of_the_model_is_searched_once_per_lookup(spark, monkeypatch):
    texts = [prose(i, 200) for i in range(20)]
    model = fit(documents(spark, list(enumerate(texts))))
    asked = []
    monkeypatch.setattr(EliasFano, "rank", lambda self, x, rank=EliasFano.rank: asked.append(len(x)) or rank(self, x))
    language_model.Reader(model).probabilities(*language_model.text_tokens(pa.array(texts)))
    assert len(asked) == sum(map(len, model.levels))


def test_many_short_texts_are_looked_up_together():
    # Each lookup visits most segments of the model, so it must not come once per slice of the text.
    texts = pa.RecordBatch.from_arrays([pa.array(["word " * 20_000] * 40)], ["text"])
    lots = list(language_model._lots(iter([texts])))
    assert len(list(language_model.slices(iter([texts]), "text"))) == 4 and len(lots) == 2
    for parts, tokens, row in lots:
        assert np.bincount(row).tolist() == [20_001] * sum(part.num_rows for part in parts) and len(tokens) == len(row)


def test_repeated_keys_are_looked_up_once(monkeypatch):
    keys = np.arange(0, 3_000_000, 30, dtype=np.uint64)
    model = language_model.Model([[language_model.Segment("made-up", 0, len(keys), 0)]])
    reader, asked = language_model.Reader(model), []
    index = EliasFano(encode(keys))
    monkeypatch.setattr(EliasFano, "rank", lambda self, x, rank=EliasFano.rank: asked.append(len(x)) or rank(self, x))
    monkeypatch.setattr(reader, "_open", lambda segment: (index, np.arange(len(keys)), np.zeros(0, np.uint8)))
    number, found, value, _ = reader.rank(0, np.array([2_999_970, 31, 60, 31, 2_999_970], np.uint64))
    assert asked == [3] and number.tolist() == [99_999, 2, 2, 2, 99_999]
    assert found.tolist() == [True, False, True, False, True] and value.tolist() == [99_999, 0, 2, 0, 99_999]


def test_assignment_fills_sequences_and_balances_cost():
    rng = np.random.default_rng(1)
    lengths = rng.geometric(1 / 600, 3000)
    pieces = np.array(assign(lengths))
    filled = np.bincount(pieces[:, 3], pieces[:, 2])
    assert filled.sum() == lengths.sum() and (np.bincount(pieces[:, 0], pieces[:, 2]) == lengths).all()
    assert all(n == SEQUENCE_TOKENS or int(n).bit_count() == 1 for n in filled.astype(int))
    cost = np.bincount(pieces[:, 3], pieces[:, 2].astype(float) ** 2)[filled == SEQUENCE_TOKENS]
    arrived = np.add.reduceat(lengths.astype(float) ** 2, np.arange(0, 3000, 7))
    assert cost.std() / cost.mean() < 0.7 * arrived.std() / arrived.mean()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_pieces_give_back_the_token_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [r for r in ODD if r[0] not in (4, None)] + [(30, "It's 12<|endoftext|>x É ﬁn<|endo"), (31, prose(31, 9000))]
    pieces = pack(documents(spark, rows), path).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in rows:
        own = [p for p in pieces if p.doc_id == i]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], i
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
    taken = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(taken, taken[1:]))
    assert pack(documents(spark, []), path).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_remembered_words_take_little_memory():
    import tracemalloc

    from platewise.llm.tokens import WordTokenizer

    encoder = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode(pa.array(["one"]))
    # Made-up words, all different.
    texts = [" ".join(f"w{k:x}" for k in range(at, at + 1000)) for at in range(0, 60_000, 1000)]
    tracemalloc.start()
    first = encoder.encode(pa.array(texts))
    del first
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60_000 * 64
    ids, lengths = encoder.encode(pa.array(texts[::-1]))
    again = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode(pa.array(texts[::-1]))
    assert ids.tolist() == again[0].tolist() and lengths.tolist() == again[1].tolist()
