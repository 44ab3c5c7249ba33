"""Rank documents for search items by weighted terms, reading impact-sorted lists (NRA).

A term adds to a document's score what it occurs there, damped by repetition and by the document's
length, times the term's rarity. Each task indexes a block of documents: one list per term, highest
impact first. For an item, its lists are read side by side. What was read bounds a document's score
from below; the next impact of every list it was not met in bounds it from above ("no random access",
Fagin et al. 2001). Once no unread document can enter, only those whose interval still reaches the
k-th best are followed, until their scores are exact. Blocks hand on their best scores as a floor.

Scores are whole numbers, so results don't depend on how documents are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .stored import stored
from .words import Text, slices

RESULTS = 50
#: Items are searched in groups with about so many terms, which every task holds.
HELD_TERMS = 500_000
#: Occurrences of terms in documents that a task indexes at a time.
HELD_POSTINGS = 4_000_000
#: Entries read from each list at first; each further step reads as many as all before it.
FIRST_READ = 64

#: Terms consist of letters and digits of ASCII and of all characters beyond it.
BETWEEN_TERMS = ~np.isin(np.arange(256), np.concatenate((np.arange(0x30, 0x3A), np.arange(0x41, 0x5B), np.arange(0x61, 0x7B), np.arange(0x80, 0x100))))


def rarity(documents: int, with_term: int) -> int:
    """The weight of a term, 0 if most documents have it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


def damped(times: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What ``times`` occurrences count in documents of ``length`` terms, in thousandths of thousandths:
    repeats add ever less, and the more so the longer the document is against the average."""
    return 1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * length * documents // terms))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        text = Text(part.column("text"), BETWEEN_TERMS)
        yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(text.doc)), pa.array(text.word_hashes().view(np.int64))], ["item_id", "term"])


def _occurrences(documents: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document: its ``length`` in terms, and the ``places`` of its terms in ``known`` with how
    ``often`` each occurs."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in slices(batches, "text"):
            text = Text(part.column("text"), BETWEEN_TERMS)
            terms = text.word_hashes()
            place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            found = known[place] == terms
            pairs, often = np.unique(text.doc[found] * len(known) + place[found], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(known)), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (pairs % len(known), often))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(text.n_words, pa.int64()), *lists], ["doc_id", "length", "places", "often"])

    return documents.mapInArrow(count, "doc_id long, length long, places array<int>, often array<int>")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents (numbers below ``size``) and scores of all that reach the k-th best score and ``floor``.

    ``lists`` holds the documents of each term and their impacts, highest first."""
    low = np.zeros(size, np.int64)
    at, to = 0, FIRST_READ
    while True:
        for documents, impacts in lists:
            low[documents[at:to]] += impacts[at:to]
        unfinished = [(documents, impacts) for documents, impacts in lists if len(documents) > to]
        unread = sum(int(impacts[to]) for _, impacts in unfinished)
        least = max(floor, int(np.partition(low, size - k)[size - k])) if size >= k else floor
        if unread < least:
            break
        at, to = to, 2 * to
    # No document that was not met can enter. Of the others, those that can are followed to the end.
    high = low + unread
    for documents, impacts in unfinished:
        high[documents[:to]] -= impacts[to]
    open_ = (high >= least) & (low > 0)
    for documents, impacts in unfinished:
        rest = np.flatnonzero(open_[documents[to:]]) + to
        low[documents[rest]] += impacts[rest]
    found = np.flatnonzero(open_ & (low >= least))
    return found, low[found]


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(documents: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The k best documents of every task for each item."""
    rows = wanted.toArrow()
    known, place = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
    order = np.argsort(rows["item_id"].to_numpy(), kind="stable")
    items, begin = np.unique(rows["item_id"].to_numpy()[order], return_index=True)
    terms_of = np.split(place[order], begin[1:])
    schema = "item_id long, doc_id long, score long"
    if not len(known):
        return documents.sparkSession.createDataFrame([], schema)

    index = stored(_occurrences(documents, known), "occurrences")
    n, total = index.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    weight = np.zeros(len(known), np.int64)
    used = index.select(F.explode("places").alias("term")).groupBy("term").count().toArrow()
    weight[used["term"].to_numpy()] = [rarity(n, with_term) for with_term in used["count"].to_pylist()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        held: list[pa.RecordBatch] = []

        def rank() -> None:
            block = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            ids, length = block["doc_id"].to_numpy(), block["length"].to_numpy()
            places, often = (block[c].chunk(0) for c in ("places", "often"))
            doc = np.repeat(np.arange(len(ids)), places.value_lengths().to_numpy(zero_copy_only=False))
            term = places.flatten().to_numpy()
            impact = weight[term] * damped(often.flatten().to_numpy().astype(np.int64), length[doc], n, total)
            counts = impact > 0
            doc, term, impact = doc[counts], term[counts], impact[counts]
            order = np.lexsort((-impact, term))
            doc, impact = doc[order], impact[order]
            ends = np.searchsorted(term[order], np.arange(len(known) + 1))
            for i, terms in enumerate(terms_of):
                lists = [(doc[a:b], impact[a:b]) for a, b in zip(ends[terms].tolist(), ends[terms + 1].tolist(), strict=True) if a < b]
                floor = int(best[i][1][-1]) if len(best[i][1]) == k else 1
                found, scores = best_documents(lists, len(ids), k, floor)
                best[i] = _first(np.concatenate((best[i][0], ids[found])), np.concatenate((best[i][1], scores)), k)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(len(b.column("places").flatten()) for b in held) > HELD_POSTINGS:
                rank()
        if held:
            rank()
        found = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(items, found)), *(pa.array(np.concatenate([b[i] for b in best])) for i in range(2))], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, schema)


def ranked_search(documents: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for every
    item, equal scores by ascending ``doc_id``.

    Only documents that score above 0 are ranked, so an item may have fewer, and one without terms has
    none. Rows without an id are left out; null and empty texts have no terms. Rows that repeat a
    document's id are documents of their own; texts under one item id are one item. Other columns are
    not read."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL")
    wanted = stored(wanted.mapInArrow(_item_terms, "item_id long, term long").distinct(), "items")
    groups = wanted.count() // HELD_TERMS + 1
    found = reduce(DataFrame.union, [_search(documents, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == g), k) for g in range(groups)])
    # The best of all tasks in two steps, so that no task gets everything found for an item.
    best_first = (F.col("score").desc(), "doc_id")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*best_first))).where(F.col("rank") <= k)
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best_first))).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The best documents of ``root`` for every benchmark item."""
    return ranked_search(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
