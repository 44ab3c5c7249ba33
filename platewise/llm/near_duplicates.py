"""Near-duplicate documents by MinHash signatures and an inverted join over their coordinates.

A document's set holds its distinct five-word shingles. Two documents are linked when the overlap of
their sets is at least three quarters of the union; linked documents form components, and one of each
stays. Equal sets are merged first. Each remaining set is posted under every (coordinate, value) pair
of its signature, and sets that meet under enough pairs are compared in full.

A pair that meets often also meets outside the most common (coordinate, value) pairs, so each set
skips its most common ones (the prefix filter of set joins). A posting list is not expanded into all
its pairs either: its members are compared with one of them, which links groups of copies at once.
Members still apart after that are posted under their rarest shingles instead. A linked set misses at
most a quarter of a partner's shingles, so it shares one of that many plus one; a set with more
shingles of its own needs no comparison, however many half-similar neighbours it has. Sets that meet
there are first compared by bitmap: differing bits bound the difference of the sets from below
(Sandes et al. 2017), so a large group of merely similar texts yields hardly any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.prefilter import likely_in
from ..sources.tables import table_path
from .stored import discard, stored
from .words import Text, mix, ngrams, slices

SHINGLE_WORDS = 5
PERCENT = 75
#: A linked pair matches in 18 of 24 coordinates on average, and in fewer than 9 once in 50,000.
COORDINATES = 24
MATCHES = 9

#: 64-bit words in the bitmap of a set.
BITMAP_WORDS = 16

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, in row order, and their number per row.

    A text with fewer than five words is one shingle; one without words has none."""
    text = Text(column)
    words = text.word_hashes()
    found = [ngrams(words, text.doc, SHINGLE_WORDS)]
    shingles, row = [found[0][0]], [text.doc[found[0][1]]]
    length = text.n_words[text.doc]
    for n in range(1, SHINGLE_WORDS):
        short = length == n
        if short.any():
            hashes, at = ngrams(words[short], text.doc[short], n)
            shingles.append(hashes)
            row.append(text.doc[short][at])
    shingles, row = np.concatenate(shingles), np.concatenate(row)
    first = np.unique(shingles + mix(row.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    first = first[np.argsort(row[first], kind="stable")]
    return shingles[first], np.bincount(row[first], minlength=text.rows)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        shingles, sizes = shingle_sets(part.column("text"))
        full = np.flatnonzero(sizes)
        at = (np.cumsum(sizes) - sizes)[full]
        marks = np.zeros((part.num_rows, COORDINATES), np.uint64)
        sums = np.zeros((part.num_rows, 2), np.uint64)
        if len(full):
            for k, factor in enumerate(_FACTORS):
                marks[full, k] = mix(np.minimum.reduceat(shingles * factor, at) + factor)
            for k in range(2):
                sums[full, k] = np.add.reduceat(mix(shingles * _FACTORS[k]), at)
        offsets = pa.array(np.arange(part.num_rows + 1) * COORDINATES, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
             pa.ListArray.from_arrays(offsets, pa.array(marks.view(np.int64).ravel()))],
            ["doc_id", "n_shingles", "sum_a", "sum_b", "marks"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        shingles, sizes = shingle_sets(part.column("text"))
        row = np.repeat(np.arange(part.num_rows), sizes)
        bit = shingles % np.uint64(64 * BITMAP_WORDS)
        bitmap = np.zeros(part.num_rows * BITMAP_WORDS, np.uint64)
        np.bitwise_xor.at(bitmap, row * BITMAP_WORDS + (bit // np.uint64(64)).astype(np.int64), np.uint64(1) << (bit % np.uint64(64)))
        lists = [(np.concatenate(([0], np.cumsum(sizes))), shingles), (np.arange(part.num_rows + 1) * BITMAP_WORDS, bitmap)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(v.view(np.int64))) for at, v in lists)], ["id", "shingles", "bitmap"])


def _rarest_marks(sets: DataFrame) -> DataFrame:
    """``mark`` and ``id`` of each set's shared marks, without its most common ones."""
    posted = sets.select("id", F.explode("marks").alias("mark"))
    shared = posted.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    return (posted.join(shared, "mark").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "mark"))).alias("by_use"))
            .select("id", F.explode(F.expr(f"slice(by_use, 1, greatest(size(by_use) - {MATCHES - 1}, 0))")).alias("x"))
            .select("x.mark", "id"))


def _sets_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``id``, ``shingles`` and ``bitmap`` of the documents with the given ``id``."""
    ids = ids.select(F.col("id").alias("doc_id")).distinct()
    # Not a semi-join: Spark would do that first and move all texts.
    chosen = likely_in(documents, ids, ["doc_id"]).join(ids, "doc_id")
    return stored(chosen.mapInArrow(_full_sets, "id long, shingles array<long>, bitmap array<long>"), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= PERCENT * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"))


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """``shingle``, ``id``, ``size`` and ``own`` (shingles no other set has) for the few shingles of
    each set that decide whether it can have a partner.

    Of n shingles, n - ceil(0.75 n) + 1 decide; those that
    only one set has come first in the order of rarity and are never posted."""
    posted = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = posted.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    deciding = f"size - CAST(ceil({PERCENT} * size / 100) AS INT) + 1 - (size - size(by_use))"
    return (posted.join(shared, "shingle").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("by_use"))
            .select("id", "size", (F.col("size") - F.size("by_use")).alias("own"), F.explode(F.expr(f"slice(by_use, 1, greatest({deciding}, 0))")).alias("x"))
            .select("x.shingle", "id", "size", "own"))


def _meeting(one: DataFrame, other: DataFrame) -> DataFrame:
    """Pairs from different parts that meet under a shingle, unless their bitmaps differ in more bits
    than linked sets differ in shingles."""
    one, other = (df.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in ("id", "part", "size", "bitmap"))) for k, df in (("a", one), ("b", other)))
    differ = " + ".join(f"bit_count(bitmap_a[{i}] ^ bitmap_b[{i}])" for i in range(BITMAP_WORDS))
    close = F.expr(f"({100 + PERCENT}) * ({differ}) <= ({100 - PERCENT}) * (size_a + size_b)")
    pairs = one.join(other, "shingle").where((F.col("part_a") != F.col("part_b")) & close)
    return stored(pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct(), "pairs")


def _relabelled(rows: DataFrame, group: DataFrame) -> DataFrame:
    """``rows`` with the ``part`` of each ``id``: its component, or itself."""
    return rows.drop("part").join(group, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest linked id) and ``kept`` per document.

    Texts without words, null ones included, are linked with nothing. Documents without an id are
    kept, with a null component. Rows that repeat an id count as one document."""
    documents = documents.select("doc_id", "text")
    signed = stored(documents.mapInArrow(_signatures, "doc_id long, n_shingles long, sum_a long, sum_b long, marks array<long>"), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    merged = stored(filled.groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("id")), "merged")
    sets = signed.join(merged.select(F.col("id").alias("doc_id"), "n_shingles", "sum_a", "sum_b"), ["doc_id", "n_shingles", "sum_a", "sum_b"], "left_semi").select(F.col("doc_id").alias("id"), "marks").dropDuplicates(["id"])
    posted = stored(_rarest_marks(sets), "postings")

    # Every member of a posting list against its smallest one.
    hubs = posted.groupBy("mark").agg(F.min("id").alias("a"))
    stars = posted.withColumnRenamed("id", "b").join(hubs, "mark").where("a < b").select("a", "b").distinct()
    marks = lambda name: sets.select(F.col("id").alias(name), F.col("marks").alias(f"marks_{name}"))
    met = F.size(F.array_intersect("marks_a", "marks_b")) >= MATCHES
    near = stored(stars.join(marks("a"), "a").join(marks("b"), "b").where(met).select("a", "b"), "pairs")
    full = _sets_of(documents, near.selectExpr("a AS id").union(near.select("b")).distinct())
    linked = stored(_confirmed(near, full), "linked")
    discard(full, near)
    group = connected_components(linked)

    # Members of a posting list that are still apart, by their rarest shingles: first against the
    # member with the smallest share of shingles of its own, then each against each.
    parts = _relabelled(posted, group)
    several = parts.groupBy("mark").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("mark")
    apart = stored(parts.join(several, "mark", "left_semi").select("id", "part").distinct(), "apart")
    discard(posted)
    rest = _sets_of(documents, apart)
    rare = stored(_rarest_shingles(rest).join(apart, "id").join(rest.select("id", "bitmap"), "id"), "postings")
    columns = ("id", "part", "size", "bitmap")
    hubs = rare.groupBy("shingle").agg(F.min_by(F.struct(*columns), F.struct(F.col("own") / F.col("size"), "id")).alias("hub")).select("shingle", "hub.*")
    linked = stored(linked.union(_confirmed(_meeting(hubs, rare), rest)), "linked")
    first, rare = rare, stored(_relabelled(rare, connected_components(linked)), "postings")
    discard(first, apart)
    linked = stored(linked.union(_confirmed(_meeting(rare, rare), rest)), "linked")
    discard(rare, rest)
    group = connected_components(linked)

    whole = (merged.join(group, merged["id"] == group["id"], "left")
             .select("n_shingles", "sum_a", "sum_b", F.coalesce("component", merged["id"]).alias("component_id")))
    return (signed.drop("marks").join(whole, ["n_shingles", "sum_a", "sum_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents of ``root`` into near-duplicates and mark the one of each group to keep."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
