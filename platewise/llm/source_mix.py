"""Mix sources to target weights by repeating or leaving out whole documents.

A source's target over its size is the number of copies each of its documents should have on average:
1.4, say. Every document gets the whole part, and its chance of one more is settled by dependent
("pivotal") rounding: two documents meet, and words of one are exchanged for words of the other until
one of the two is taken or left out for certain. Which way they go is drawn so that each chance stays
what it was on average, while the sum of words never changes. The open document of each group goes on
to the next level, where groups of open documents meet, down to one per source.

That last document decides how close a source comes to its target. So the few documents that make up
a hundredth of their source or more are settled before, longest first, and the others make up for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .stored import stored
from .words import mix

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: A document with more than this share of its source's words is settled first.
LONG_SHARE = 0.01
#: Documents that meet in one group.
GROUP_ROWS = 5_000
SEED = 11


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` of each source, from documents with
    ``source`` and ``size``.

    Targets follow the weights and add up to all words. None is above ``most`` times its source; what is
    cut there goes to the others by weight. So each target is its weight times one common level, or its
    limit: sources are taken in the order in which a rising level reaches their limits."""
    named = (F.col("source").isNull(), F.col("source"))
    known = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(Window.orderBy(*named)) - 1) % len(weights) + 1).cast("int"))
    limited = known.withColumn("weight", weight).withColumn("limit", (most * F.col("source_size")).cast("double"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), *named)
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / F.sum("weight").over(after))
    # The level holds from the first source on whose limit it doesn't reach.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return levels.select("source", "source_size", "documents", F.least("limit", level * F.col("weight")).alias("target"))


def settle(size: np.ndarray, chance: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Round all chances but one to 0 or 1, keeping the sum of size times chance.

    The chance of each document is the same on average, over all ``draw`` (0 to 1)."""
    size, chance, draw = size.tolist(), chance.tolist(), draw.tolist()
    i = None
    for j in range(len(size)):
        if not 0 < chance[j] < 1:
            continue
        if i is None:
            i = j
            continue
        # Words that may move from j to i, and from i to j, until one of the two is settled.
        up = min(size[i] * (1 - chance[i]), size[j] * chance[j])
        down = min(size[i] * chance[i], size[j] * (1 - chance[j]))
        gains, loses, words = (i, j, up) if draw[j] * (up + down) < down else (j, i, down)
        full, empty = size[gains] * (1 - chance[gains]) <= words, size[loses] * chance[loses] <= words
        chance[gains] = 1.0 if full else chance[gains] + words / size[gains]
        chance[loses] = 0.0 if empty else chance[loses] - words / size[loses]
        i = next((d for d in (i, j) if 0 < chance[d] < 1), None)
    return np.array(chance)


def _draws(key: np.ndarray) -> np.ndarray:
    return mix(key.view(np.uint64)) / 2.0**64


def _settle_group(group: pa.Table) -> pa.Table:
    order = np.lexsort((group["size"].to_numpy(), group["key"].to_numpy()))
    group = group.take(pa.array(order))
    chance = settle(group["size"].to_numpy(), group["chance"].to_numpy(), _draws(group["key"].to_numpy()))
    return group.set_column(group.column_names.index("chance"), "chance", pa.array(chance))


def settle_longest(size: np.ndarray, draw: np.ndarray, target: float, whole: float, most: int = MOST_COPIES) -> np.ndarray:
    """Copies of a source's longest documents, which come first, longest to shortest.

    Each is drawn at the rate that the rest of its source needs, and the rest, ``whole`` words in all at
    first, makes up for the difference. Where it could not, the closer number is taken."""
    copies = np.zeros(len(size), np.int64)
    for i, n in enumerate(size.tolist()):
        rate = min(max(target / whole, 0.0), float(most))
        whole -= n
        low = int(rate)
        high = min(low + 1, most)
        # How far the target is missed even if the rest does what it can.
        missed = [max(target - c * n - most * whole, c * n - target, 0.0) for c in (low, high)]
        copies[i] = (low if draw[i] >= rate - low else high) if missed[0] == missed[1] else (low, high)[int(np.argmin(missed))]
        target -= copies[i] * n
    return copies


def _settle_longest(group: pa.Table) -> pa.Table:
    order = np.lexsort((group["key"].to_numpy(), -group["size"].to_numpy()))
    group = group.take(pa.array(order))
    copies = settle_longest(group["size"].to_numpy(), _draws(group["key"].to_numpy()), group["target"][0].as_py(), float(group["source_size"][0].as_py()))
    return group.append_column("copies", pa.array(copies))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies`` of every
    document.

    Null and empty texts have no words and are taken at the rate of the others' whole part. Documents
    without a source form one. Rows that repeat an id are documents of their own, with equal draws. The
    result depends on the rows and ``seed``, not on how they are spread. Other columns are not read."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(documents.select("doc_id", "source", words.alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights), "targets")
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    known = sizes.alias("d").join(targets.alias("t"), same).select("d.*", "source_size", "documents", "target", F.xxhash64(F.lit(seed), "doc_id").alias("key"))

    columns = "doc_id long, source string, size long, source_size long, documents long, target double, key long"
    is_long = F.col("size") > LONG_SHARE * F.col("source_size")
    longest = stored(known.where(is_long).groupBy("source").applyInArrow(_settle_longest, f"{columns}, copies long"), "longest")

    # What the longest documents leave to the others of their source.
    taken = longest.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.sum("size").alias("settled"))
    others = known.where(~is_long).alias("d").join(taken.alias("t"), same, "left").select("d.*", (
        (F.col("target") - F.coalesce("taken", F.lit(0))) / F.nullif(F.col("source_size") - F.coalesce("settled", F.lit(0)), F.lit(0))).alias("rate"))
    rate = F.least(F.greatest(F.coalesce("rate", F.lit(0.0)), F.lit(0.0)), F.lit(float(MOST_COPIES)))
    groups = F.floor(F.col("documents") / GROUP_ROWS) + 1
    open_ = others.withColumns({"copies": F.floor(rate), "chance": F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0), "part": F.pmod("key", groups)}).drop("rate")

    settled = []
    left = (sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0) // GROUP_ROWS + 1
    while True:
        done = stored(open_.groupBy("source", "part").applyInArrow(_settle_group, f"{columns}, copies long, chance double, part long"), "settled")
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        if left == 1:
            # One document per source is still open.
            one_more = F.when(undecided, (F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30) < F.col("chance")).cast("long")).otherwise(F.col("chance").cast("long"))
            settled.append(done.withColumn("copies", F.col("copies") + one_more))
            break
        settled.append(done.where(~undecided).withColumn("copies", F.col("copies") + F.col("chance").cast("long")))
        open_ = done.where(undecided).withColumn("part", F.floor(F.col("part") / GROUP_ROWS))
        left = (left - 1) // GROUP_ROWS + 1
    result = ("doc_id", "source", "size", "source_size", "target", "copies")
    out = longest.select(*result)
    for part in settled:
        out = out.union(part.select(*result))
    return out


def run_mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document of ``root`` the mix takes."""
    mixed = mix_sources(spark.read.parquet(table_path(root, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
