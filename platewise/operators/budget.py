"""Monthly lookup budgets and the worklists they admit.

The budget counts distinct venue ids logged since midnight on the first of the month
(no upper bound). A worklist keeps link rows whose id was not logged this month and whose
competition rank by id (ascending, NULL first) fits the remaining budget, so ties can
overshoot it.

A global ``RANK() OVER (ORDER BY id)`` would move every eligible row into one partition.
Here only the budget's worth of smallest distinct ids is ranked: ids are pre-aggregated
with their multiplicities, the ``k`` smallest are taken with a bounded top-k, ranked by a
running sum over at most ``k`` rows, and joined back to the eligible rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import ntz_literal
from ..session import run_folder

def month_start(as_of) -> dt.datetime:
    """Midnight on the first day of ``as_of``'s month."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    return dt.datetime(as_of.year, as_of.month, 1)


def month_to_date(log: DataFrame, as_of, time_col: str = "created_at") -> DataFrame:
    """Log rows from midnight on the first of ``as_of``'s month onward (no upper bound)."""
    return log.where(F.col(time_col) >= ntz_literal(month_start(as_of)))


def last_fetch_per_key(log: DataFrame, key: str = "meta_osm_id", time_col: str = "created_at") -> DataFrame:
    """One row per key with its latest fetch time."""
    return log.groupBy(key).agg(F.max(time_col).alias("last_created_at"))


def keys_this_month(log: DataFrame, as_of, key: str = "meta_osm_id") -> DataFrame:
    """Distinct keys logged this month."""
    return month_to_date(log, as_of).select(key).distinct()


def remaining_quota(log: DataFrame, as_of, limit: float, key: str = "meta_osm_id", halve: bool = False) -> DataFrame:
    """Exactly one row: month_start, keys logged this month and the remaining budget
    ``max(0, limit - keys)``; with ``halve``, ``max(0, limit / 2 - keys)`` by true division."""
    budget = F.lit(float(limit) / 2.0) if halve else F.lit(limit).cast("bigint")
    done = month_to_date(log, as_of).agg(F.count_distinct(key).alias("keys"))
    zero = F.lit(0.0) if halve else F.lit(0).cast("bigint")
    return done.select(
        ntz_literal(month_start(as_of)).alias("month_start"),
        F.col("keys").cast("bigint").alias("keys"),
        F.greatest(zero, budget - F.col("keys")).alias("remaining"),
    )


def split_quota(first_log: DataFrame, second_log: DataFrame, as_of, limit: float, key: str = "meta_osm_id") -> DataFrame:
    """The smaller of two half budgets, one per log; one row."""
    a = remaining_quota(first_log, as_of, limit, key, halve=True).select(
        "month_start", F.col("keys").alias("first_keys"), F.col("remaining").alias("first_remaining"))
    b = remaining_quota(second_log, as_of, limit, key, halve=True).select(
        F.col("keys").alias("second_keys"), F.col("remaining").alias("second_remaining"))
    return a.crossJoin(b).withColumn("remaining", F.least("first_remaining", "second_remaining"))


def exclude_processed(rows: DataFrame, done: DataFrame, key: str, done_key: str = "meta_osm_id",
                      done_is_empty: bool | None = None) -> DataFrame:
    """Rows whose key is not among ``done`` keys, with ``NOT IN`` semantics: a NULL key
    passes only when ``done`` is empty."""
    if done_is_empty is None:
        done_is_empty = done.limit(1).count() == 0
    anti = rows.join(done.select(F.col(done_key).alias("_done")).where(F.col("_done").isNotNull()),
                     F.col(key) == F.col("_done"), "left_anti")
    return anti if done_is_empty else anti.where(F.col(key).isNotNull())


def _ranks(counts: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Competition rank of every distinct ``key`` (with row multiplicity ``_n``), in parallel.

    Ids are dealt out by range and sorted; each part takes a running sum and starts after the
    total of the parts before it. The dealt ids are written once with their part, since another
    run could draw the ranges differently."""
    spark = counts.sparkSession
    path = f"{run_folder(spark, 'ranks')}/ids"
    counts.repartitionByRange(F.col(key).asc_nulls_first()).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    before = Window.partitionBy("_part").orderBy(F.col(key).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    local = dealt.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_part").agg(F.sum("_n").alias("_total")).select(
        "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return local.join(offsets, "_part").select(key, (F.col("_offset") + F.col("_before") + 1).cast("int").alias(rank_col))


def filter_by_scalar(df: DataFrame, col: str, scalar: DataFrame, scalar_col: str) -> DataFrame:
    """Rows whose ``col`` is at most the single value of a one-row DataFrame (an
    uncorrelated scalar subquery). The one-row side is broadcast: its size is fixed."""
    one = scalar.select(F.col(scalar_col).alias("_scalar"))
    return df.crossJoin(F.broadcast(one)).where(F.col(col) <= F.col("_scalar")).drop("_scalar")


def order_rows(df: DataFrame, *cols, descending: bool = False) -> DataFrame:
    """Sort for presentation only (latest fetch first, or lowest rank first). Jobs never
    rely on row order, so this is applied to final output when a reader wants it."""
    keys = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in cols]
    return df.orderBy(*keys)


def rank_within_budget(eligible: DataFrame, key: str, budget: float, rank_col: str = "ranking") -> DataFrame:
    """Rows of ``eligible`` whose competition rank by ``key`` (ascending, NULL first) is at
    most ``budget``, with that rank. Equivalent to ``RANK() OVER (ORDER BY key)`` followed by
    ``rank <= budget``, without a single-partition window over all rows."""
    k = math.floor(budget) if budget is not None and budget > 0 else 0
    if k <= 0:
        return eligible.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    return ranked(eligible, key, rank_col, k)


def ranked(rows: DataFrame, key: str, rank_col: str = "ranking", last: int | None = None) -> DataFrame:
    """``rows`` with their competition rank by ``key`` (ascending, NULL first), up to rank ``last``."""
    ranks = _ranks(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")), key, rank_col)
    if last is not None:
        ranks = ranks.where(F.col(rank_col) <= last)
    return rows.join(ranks, rows[key].eqNullSafe(ranks[key]), "inner").drop(ranks[key])


def worklist(links: DataFrame, log: DataFrame, as_of, limit: float, key: str, columns, halve: bool = False) -> DataFrame:
    """Link rows not logged this month, within the remaining budget, with their rank.

    Reads one scalar (the remaining budget) on the driver; everything else stays lazy."""
    quota = remaining_quota(log, as_of, limit, halve=halve).first()
    done = keys_this_month(log, as_of)
    eligible = exclude_processed(links.select(*columns), done, key, done_is_empty=quota["keys"] == 0)
    return rank_within_budget(eligible, key, quota["remaining"]).select(*columns, "ranking")


def default_limit(links: DataFrame, key: str) -> int:
    """Half the number of distinct non-NULL ids among link rows, rounded down."""
    return links.agg(F.count_distinct(key)).first()[0] // 2


def distinct_key_limit(log: DataFrame, key: str = "meta_osm_id") -> int:
    """Distinct ids over a whole log, all months."""
    return log.agg(F.count_distinct(key)).first()[0]
