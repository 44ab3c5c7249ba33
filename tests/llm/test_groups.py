"""Near-duplicates, repeated passages and benchmark items against plain versions."""

import re
from itertools import combinations

import numpy as np

from platewise.llm.decontamination import _pairs, align, contaminated
from platewise.llm.near_duplicates import near_duplicates
from platewise.llm.repeated_passages import LEAST_WORDS, SPAN_SENTENCES, SPAN_WORDS, remove_repeats, shortest_spans

from .helpers import ODD, documents, prose


def edited(text: str, every: int, mark: str) -> str:
    words = text.split(" ")
    return " ".join(f"{w}{mark}" if i % every == every - 1 else w for i, w in enumerate(words))


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    rows = [r for r in ODD if r[0] != 4]
    for k in range(12):
        base = prose(100 + k, 30 + 25 * k)
        rows += [(1000 + 20 * k + j, edited(base, every, f"x{j}")) for j, every in enumerate((10**6, 10**6, 9, 20, 37, 50, 61, 80))]
    rows += [(5000, "One Two"), (5001, "one two"), (5002, "one two three"), (5003, "two one")]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    found = near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), top(r.doc_id), top(r.doc_id) == r.doc_id), r.doc_id


def test_near_duplicates_without_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_benchmark_items_are_found_copied_and_edited(spark):
    items = {i: prose(900 + i, 30 + i) for i in range(6)}
    rows = [*ODD, (10, f"{prose(10, 50)} {items[0]} {prose(11, 50)}"), (11, edited(items[1], 7, "q")), (12, prose(12, 300)), (13, items[2].upper()), (14, " ".join(items[3].split()[:8]))]
    benchmark = spark.createDataFrame([*items.items(), (None, "a b c d e"), (8, None), (9, ""), (7, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contaminated(documents(spark, rows), benchmark).collect()}
    assert set(found) == {(10, 0), (11, 1), (13, 2)}
    assert found[10, 0].score == 1 and (found[10, 0].start, found[10, 0].end) == (50, 80)
    assert 0.7 < found[11, 1].score < 1
    assert contaminated(documents(spark, []), benchmark).collect() == []


def test_an_edited_item_is_found_beside_exact_copies(spark):
    item = prose(950, 40)
    rows = [(40, edited(item, 5, "q")), (41, " ".join(item.split()[:22])), *((50 + i, item) for i in range(3))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    alone = {r.doc_id: r.score for i in (0, 1) for r in contaminated(documents(spark, rows[i:i + 1]), benchmark).collect()}
    together = {r.doc_id: r.score for r in contaminated(documents(spark, rows), benchmark).collect()}
    assert set(alone) == {40, 41}
    assert together == {**alone, 50: 1, 51: 1, 52: 1}


def test_short_items_and_items_with_every_fourth_word_changed_are_found(spark):
    item = prose(960, 40)
    rows = [(60, edited(item, 4, "q")), (61, f"{prose(961, 30)} Short item {prose(962, 30)}"), (62, "item short"), (63, "so very Brief"), (64, "alone")]
    benchmark = spark.createDataFrame([(1, item), (2, "short item"), (3, "so very brief"), (4, "Alone")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(documents(spark, rows), benchmark).collect()}
    assert found.pop((60, 1)) > 0.6
    assert found == {(61, 2): 1, (63, 3): 1, (64, 4): 1}


def test_finds_equal_aligning_every_document_with_every_item(spark):
    rng = np.random.default_rng(8)
    phrase = "one of the"
    items = {i: f"{prose(970 + i, 12)} {phrase} {prose(990 + i, 12)}" for i in range(6)}
    rows = [(200 + i, f"{prose(300 + i, 30)} {phrase} {prose(400 + i, 30)}") for i in range(60)]
    for i in range(60):
        words = items[i % 6].split()
        kept = [w if rng.random() > 0.08 * (i % 8) else "q" for w in words[int(rng.integers(0, 14)):]]
        rows.append((300 + i, f"{prose(500 + i, 20)} {' '.join(kept)} {prose(600 + i, 20)}"))
    lower = lambda text: np.array(text.lower().split())
    runs = lambda words: {tuple(words[k:k + 3]) for k in range(len(words) - 2)}
    expected = {}
    for d, text in rows:
        for i, item in items.items():
            score = align(lower(text), lower(item))[0] / len(item.split())
            if score >= 0.5 and runs(lower(text)) & runs(lower(item)):
                expected[d, i] = score
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(documents(spark, rows), benchmark).collect()}
    assert found == expected and len(expected) > 20


def test_a_run_that_all_documents_have_does_not_pair_them(spark):
    passages = [(d, 0, [0], [7], [1, 2, 3, 100 + d]) for d in range(50)] + [(90, 0, [0], [7], [1, 2, 3, 21, 22])]
    found = spark.createDataFrame(passages, "doc_id long, start long, passage array<long>, seeds array<long>, words array<long>")
    items = spark.createDataFrame([(1, [1, 2, 3, 21, 22, 23], [7]), (2, [1, 2, 3, 31, 32, 33], [7]), (3, [21, 22], [8])], "item_id long, item array<long>, seeds array<long>")
    assert [tuple(r) for r in _pairs(found, items, 0.6).collect()] == [(90, 0, 1)]


def test_a_repeated_passage_stays_in_the_first_document_only(spark):
    passage = " ".join(f"{prose(50 + i, 9).replace('.', '')}." for i in range(6))
    own = {i: f"{prose(70 + i, 12).replace('.', '')}." for i in range(4)}
    rows = [*ODD, (20, f"{own[0]} {passage} {own[1]}"), (21, f"{own[2]}\n{passage}\n{own[3]}"), (22, passage), (23, "Yes. No. Yes."), (24, "Yes. No. Yes.")]
    found = {r.doc_id: r for r in remove_repeats(documents(spark, rows)).collect()}
    assert found[20].text == rows[-5][1] and found[20].n_removed == 0
    assert found[21].text == f"{own[2]}\n{own[3]}" and found[21].n_removed == 6
    assert (found[22].text, found[22].n_removed) == ("", 6)
    assert found[24].text == "Yes. No. Yes." and found[1].text is None and found[2].text == ""
    assert found[5].text == ODD[6][1] and found[None].text == ODD[0][1]
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_short_lines_and_passages_cut_mid_sentence_are_removed(spark):
    lines = "\n".join(prose(200, 160).replace(".", "").split())
    sentence = [prose(210 + i, 20).replace(".", "") for i in range(6)]
    shared = f"{sentence[0]}. {sentence[1]}. {sentence[2]}. {sentence[3]}"
    rows = [(30, f"{prose(220, 9)}\n{lines}\nFirst end."), (31, f"Other start.\n{lines}\nOther end."),
            (32, f"Before {shared} after."), (33, f"{sentence[4]} {shared} {sentence[5]}.")]
    found = {r.doc_id: r for r in remove_repeats(documents(spark, rows)).collect()}
    assert all(found[i].text == text for i, text in rows if i in (30, 32))
    assert found[31].text == "Other start.\nOther end." and found[31].n_removed == 160
    assert found[33].text == f"{sentence[4]} {sentence[0]}. {sentence[3]} {sentence[5]}." and found[33].n_removed == 2


def test_shortest_spans_cover_every_run_that_is_long_enough():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n_words = rng.choice([1, 2, 3, 5, 8, 13, 60], rng.integers(1, 12))
        start, end = shortest_spans(n_words, np.zeros(len(n_words), np.int64))
        for a, b in combinations(range(len(n_words) + 1), 2):
            covered = {i for s, e in zip(start, end, strict=True) if a <= s and e <= b for i in range(s, e)}
            enough = n_words[a:b].sum() >= (LEAST_WORDS if b - a >= SPAN_SENTENCES else SPAN_WORDS)
            assert covered == (set(range(a, b)) if enough else set())
