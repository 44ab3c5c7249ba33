"""A filter of fixed size that spares a shuffle most of the rows without a partner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, in bitmaps of 4 KB.
FILTER_BITS = 1 << 25


def likely_in(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``columns`` are among those of ``keys``, and few others while there are fewer
    keys than bits. A join still has to tell them apart.

    Keys are hashed into bitmaps that every task can hold however many keys there are, so rows that
    match nothing are left out where they are read."""
    slot = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    bitmaps = (keys.select(slot.alias("_slot")).groupBy(F.expr("_slot div 32768").alias("_bucket"))
               .agg(F.expr("bitmap_construct_agg(_slot % 32768)").alias("_bits")))
    marked = rows.withColumn("_slot", slot).withColumn("_bucket", F.expr("_slot div 32768")).join(F.broadcast(bitmaps), "_bucket")
    byte = "CAST(conv(hex(substring(_bits, CAST(_slot % 32768 div 8 AS INT) + 1, 1)), 16, 10) AS INT)"
    return marked.where(f"getbit({byte}, CAST(_slot % 8 AS INT)) = 1").select(rows.columns)
