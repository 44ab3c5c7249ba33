"""Split a snapshot into clean rows and rows that fail a quality check.

Rows are written once, to a folder named for the checks they fail, so the files hold the snapshot's own
columns and nothing else. The folder ``failed=none`` is the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .quality import Check, fails

CLEAN = "none"


def _label(check: Check) -> str:
    return f"{check.kind}-{check.column}"


def split_rows(snapshot: DataFrame, checks: tuple[Check, ...], folder: str) -> None:
    """Write every row to ``folder``, by the checks of single columns that it fails. Repeated rows stay
    repeated. A missing column is an error: no row could be called clean."""
    failed = []
    for check in checks:
        if check.column is None:
            continue
        fault = fails(snapshot, check)
        if fault is None:
            raise ValueError(f"no {check.kind} check without a column {check.column} of a fitting type")
        failed.append(F.when(fault, _label(check)))
    labels = F.concat_ws(",", *failed)
    snapshot.withColumn("failed", F.when(labels == "", CLEAN).otherwise(labels)).write.partitionBy("failed").parquet(folder)


def _read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema, T.StructField("failed", T.StringType())])).parquet(folder)


def clean_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows without a failure, as they were."""
    return _read(spark, folder, schema).where(F.col("failed") == CLEAN).drop("failed")


def quarantined_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The other rows, with the names of their checks in ``failed``."""
    return _read(spark, folder, schema).where(F.col("failed") != CLEAN).withColumn("failed", F.split("failed", ","))


def offending_values(quarantined: DataFrame, table: str, checks: tuple[Check, ...]) -> DataFrame:
    """``table``, ``check``, ``column``, ``value`` and ``rows``: how many rows fail for which value, as it
    was filed. Points are shown as hexadecimal bytes."""
    def as_text(column: str):
        return F.hex(column) if isinstance(quarantined.schema[column].dataType, T.BinaryType) else F.col(column).cast("string")

    found = F.array_compact(F.array(*(F.when(F.array_contains("failed", _label(c)), F.struct(
        F.lit(c.kind).alias("check"), F.lit(c.column).alias("column"), as_text(c.column).alias("value"))) for c in checks if c.column)))
    return quarantined.select(F.inline(found)).groupBy("check", "column", "value").agg(F.count("*").alias("rows")).select(
        F.lit(table).alias("table"), "check", "column", "value", "rows")
