"""Benchmark decontamination: find test items inside training documents, edited copies included.

Every run of a few words of an item is a seed, and so is the whole of a shorter item. Documents are
scanned for seeds, and the words around one are aligned with the item (Smith-Waterman): matches count for
the score, edits against it.

Some seeds stand in nearly every document, such as "one of the", so a seed alone pairs nothing. Who matches
half of an item's words has at least one of its rarer half, counted over all passages. A passage therefore
meets an item under such a rare word and needs a seed of it as well; no passage that could reach the least
score is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .stored import stored
from .words import Text, mix, ngrams, slices

SEED_WORDS = 3
#: Share of an item's words that must align, net of edits.
MIN_SCORE = 0.5
EDIT_COST = 0.5

#: Size of the filter that tasks hold: 2 MB, whatever the number of seeds.
FILTER_WORDS = 1 << 18


def _filter_bits(seeds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Two positions (64-bit word, bit) of each seed in the filter."""
    return [((h >> np.uint64(6)) % np.uint64(FILTER_WORDS), np.uint64(1) << (h & np.uint64(63))) for h in (seeds, mix(seeds))]


def _may_hold(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hit = np.ones(len(hashes), dtype=bool)
    for where, bit in _filter_bits(hashes):
        hit &= (known[where.astype(np.int64)] & bit) != 0
    return hit


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        text = Text(part.column("text"))
        words = text.word_hashes()
        found = [ngrams(words, text.doc, n) for n in range(1, SEED_WORDS + 1)]
        seeds, row = np.concatenate([s for s, _ in found]), text.doc[np.concatenate([at for _, at in found])]
        size = np.repeat(np.arange(1, SEED_WORDS + 1), [len(s) for s, _ in found])
        chosen = np.flatnonzero(size == np.minimum(text.n_words[row], SEED_WORDS))
        seeds, row = seeds[chosen], row[chosen]
        seeds = seeds[np.argsort(row, kind="stable")]
        lists = [(text.n_words, words), (np.bincount(row, minlength=text.rows), seeds)]
        yield pa.RecordBatch.from_arrays(
            [part.column("item_id"), *(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32()), pa.array(v.view(np.int64))) for n, v in lists)],
            ["item_id", "item", "seeds"])


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over ``seed`` hashes, put together by Spark."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, bit in _filter_bits(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64)), pa.array(bit.view(np.int64))], ["at", "bits"])

    out = np.zeros(FILTER_WORDS, np.uint64)
    for at, value in seeds.select("seed").mapInArrow(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits")).collect():
        out[at] = np.int64(value).view(np.uint64)
    return out


def _passages(documents: DataFrame, known: np.ndarray, known_words: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """Stretches of documents around possible seeds of the given sizes, ``reach`` words to either side,
    with those seeds and the ``words`` that items may have."""
    shared = documents.sparkSession.sparkContext.broadcast((known, known_words))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_words = shared.value
        for part in slices(batches, "text"):
            text = Text(part.column("text"))
            words = text.word_hashes()
            hits = []
            for n in sizes:
                seeds, at = ngrams(words, text.doc, n)
                hit = _may_hold(known, seeds)
                hits.append((seeds[hit], at[hit]))
            if not sum(len(at) for _, at in hits):
                continue
            seeds, at = (np.concatenate(v) for v in zip(*hits, strict=True))
            order = np.argsort(at, kind="stable")
            seeds, at = seeds[order], at[order]
            row = text.doc[at]
            new = np.concatenate(([True], (np.diff(at) > 2 * reach) | (np.diff(row) > 0)))
            first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
            begin = np.cumsum(text.n_words) - text.n_words
            start = np.maximum(at[first] - reach, begin[row[first]])
            end = np.minimum(at[last] + SEED_WORDS + reach, begin[row[first]] + text.n_words[row[first]])
            wanted = _may_hold(known_words, words)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row[first])), pa.array(start - begin[row[first]], pa.int64()),
                 pa.array([words[a:b].view(np.int64) for a, b in zip(start, end, strict=True)], pa.list_(pa.int64())),
                 pa.array([np.unique(seeds[a:b + 1]).view(np.int64) for a, b in zip(first, last, strict=True)], pa.list_(pa.int64())),
                 pa.array([np.unique(words[a:b][wanted[a:b]]).view(np.int64) for a, b in zip(start, end, strict=True)], pa.list_(pa.int64()))],
                ["doc_id", "start", "passage", "seeds", "words"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, start long, passage array<long>, seeds array<long>, words array<long>")


def _pairs(found: DataFrame, items: DataFrame, min_score: float) -> DataFrame:
    """``doc_id``, ``start`` and ``item_id`` of passages that have both a seed of an item and one of the
    rarest words that decide whether the item can reach ``min_score``.

    To do so a passage matches ceil(min_score * n) of an item's n words, so it has one of any
    n - ceil(min_score * n) + 1 of them."""
    uses = found.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    by_use = items.select("item_id", F.explode("item").alias("word")).join(uses, "word", "left").groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("by_use"))
    deciding = F.size("by_use") - F.ceil(min_score * F.size("by_use")).cast("int") + 1
    rare = by_use.select("item_id", F.explode(F.array_distinct(F.slice("by_use", 1, deciding))).alias("x")).select("item_id", "x.word")
    rare = stored(rare.join(items.select("item_id", F.col("seeds").alias("item_seeds")), "item_id"), "rare_words")
    met = found.select("doc_id", "start", "seeds", F.explode("words").alias("word")).join(rare, "word")
    return met.where(F.arrays_overlap("seeds", "item_seeds")).select("doc_id", "start", "item_id").distinct()


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of an item within a passage: matches less half a point per edit, and the
    words of the passage it spans. An edit is a word changed, left out or put in."""
    n = len(passage)
    steps = np.arange(n + 1) * EDIT_COST
    score, origin = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(passage == word, 1.0, -EDIT_COST)
        left_out = score[1:] - EDIT_COST
        row = np.concatenate(([0.0], np.maximum(np.maximum(diagonal, left_out), 0.0)))
        begin = np.concatenate(([0], np.where(row[1:] <= 0, np.arange(1, n + 1), np.where(diagonal >= left_out, origin[:-1], origin[1:]))))
        # A word put in costs the same at every step, so the best earlier column is a running maximum.
        lifted = row + steps
        source = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), np.arange(n + 1), 0))
        score, origin = lifted[source] - steps, begin[source]
        at = int(score.argmax())
        if score[at] > best[0]:
            best = (float(score[at]), int(origin[at]), at)
    return best


def contaminated(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and the words ``start`` to ``end`` of the document, for every
    document that holds an item.

    The score is the aligned share of the item, 1 for an exact copy. Documents without a find have no
    row. Null and empty texts hold nothing, and rows without an id are left out. Items with equal texts are each reported."""
    items = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL").distinct()
                   .mapInArrow(_item_words, "item_id long, item array<long>, seeds array<long>"), "items")
    reach = items.agg(F.max(F.size("item"))).first()[0] or 0
    seeds, words = (items.select(F.explode(c).alias("seed")).distinct() for c in ("seeds", "item"))
    sizes = [r[0] for r in items.where(F.size("item") > 0).select(F.least(F.size("item"), F.lit(SEED_WORDS))).distinct().collect()]
    found = stored(_passages(documents.where("doc_id IS NOT NULL"), _seed_filter(seeds), _seed_filter(words), sizes, reach), "passages")

    pairs = _pairs(found, items, min_score)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, start, item_id, passage, item in zip(*(batch.column(c) for c in ("doc_id", "start", "item_id", "passage", "item")), strict=True):
                words, around = item.values.to_numpy(), passage.values.to_numpy()
                # The score is at most the number of the item's words that the passage has.
                if np.isin(words, around).sum() < min_score * len(words):
                    continue
                total, a, b = align(around, words)
                if total >= min_score * len(words):
                    rows.append((doc.as_py(), item_id.as_py(), total / len(words), start.as_py() + a, start.as_py() + b))
            names = ("doc_id", "item_id", "score", "start", "end")
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.float64() if i == 2 else pa.int64()) for i in range(5)], list(names))

    scored = (pairs.join(found.drop("seeds", "words").distinct(), ["doc_id", "start"]).join(items.drop("seeds"), "item_id")
              .mapInArrow(score, "doc_id long, item_id long, score double, start long, end long"))
    return scored.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("score", "start", "end"), F.struct("score", -F.col("start"))).alias("x")).select("doc_id", "item_id", "x.*")


def run_contaminated(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of ``root`` hold which benchmark items."""
    return contaminated(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
