"""Data-quality checks on the raw snapshots and the gate that blocks later writes.

Each table is checked in one aggregation pass. A report row is
``(table, check, column, failures, passed)``; bounds are inclusive and NULL values pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import is_wkb_point
from ..functions.text import is_decimal_text, trim_text

REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class QualityGateError(RuntimeError):
    """A data-quality check failed; downstream writes are blocked."""

    def __init__(self, report_rows):
        self.report_rows = report_rows
        failed = [f"{r['table']}.{r['check']}({r['column']})" for r in report_rows if not r["passed"]]
        super().__init__("quality gate failed: " + ", ".join(failed))


@dataclass(frozen=True)
class Check:
    """One check: ``kind`` is row_count, between, length or point_type."""

    kind: str
    column: str | None = None
    minimum: int | None = None
    low: float | None = None
    high: float | None = None
    length: int | None = None


# The checks run before each daily transform.
VENUE_CHECKS = (
    Check("row_count", minimum=155_000),
    Check("between", "stars", low=0, high=5),
    Check("point_type", "meta_geo_point"),
)
INSPECTION_CHECKS = (
    Check("row_count", minimum=40_000),
    Check("length", "code_postal", length=5),
    Check("between", "app_code_synthese_eval_sanit", low=1, high=5),
    Check("point_type", "geores"),
)


def _as_number(df: DataFrame, column: str) -> Column:
    """A numeric reading of the column; text counts only when it is a plain decimal."""
    if isinstance(df.schema[column].dataType, T.StringType):
        text = trim_text(column)
        return F.when(is_decimal_text(text), text.try_cast("double"))
    return F.col(column).cast("double")


def fails(df: DataFrame, check: Check) -> Column | None:
    """Whether a row fails a check of one column (a null never does), or None when the column is
    missing or mistyped."""
    if check.column not in df.columns:
        return None
    if check.kind == "between":
        return ~_as_number(df, check.column).between(check.low, check.high)
    if check.kind == "length":
        return F.length(F.col(check.column)) != check.length
    if check.kind == "point_type":
        dtype = df.schema[check.column].dataType
        if isinstance(dtype, T.BinaryType):
            return F.col(check.column).isNotNull() & ~is_wkb_point(check.column)
        if isinstance(dtype, T.StructType) and {"lon", "lat"} <= set(dtype.fieldNames()):
            return F.lit(False)
        return None
    raise ValueError(f"unknown check {check.kind}")


def _failure_count(df: DataFrame, check: Check) -> Column | None:
    """Aggregate counting failing rows, or None when the column is missing or mistyped."""
    if check.kind == "row_count":
        return F.greatest(F.lit(0).cast("bigint"), F.lit(check.minimum) - F.count(F.lit(1)))
    failed = fails(df, check)
    return None if failed is None else F.count_if(failed)


def run_checks(df: DataFrame, table: str, checks) -> DataFrame:
    """All checks of one table in a single aggregation; one report row per check."""
    spark = df.sparkSession
    aggs, rows = [], []
    for i, check in enumerate(checks):
        agg = _failure_count(df, check)
        if agg is not None:
            aggs.append(agg.cast("bigint").alias(f"_c{i}"))
        rows.append((i, check, agg is not None))
    counted = df.agg(*aggs) if aggs else spark.range(1).select()
    report = [
        F.struct(
            F.lit(table).alias("table"), F.lit(check.kind).alias("check"),
            F.lit(check.column).cast("string").alias("column"),
            (F.col(f"_c{i}") if present else F.lit(None).cast("bigint")).alias("failures"),
        )
        for i, check, present in rows
    ]
    out = counted.select(F.explode(F.array(*report)).alias("r")).select("r.*")
    return out.withColumn("passed", F.coalesce(F.col("failures") == 0, F.lit(False)))


def quality_report(venues: DataFrame, inspections: DataFrame,
                   venue_checks=VENUE_CHECKS, inspection_checks=INSPECTION_CHECKS) -> DataFrame:
    """Seven rows: the venue and inspection checks."""
    return run_checks(venues, "venues", venue_checks).unionByName(
        run_checks(inspections, "inspections", inspection_checks))


def quality_gate(report: DataFrame, enforce: bool = True) -> list:
    """Collect the (small, fixed-size) report; raise :class:`QualityGateError` when any
    check failed and ``enforce`` is set. Returns the report rows."""
    rows = report.collect()
    if enforce and not all(r["passed"] for r in rows):
        raise QualityGateError(rows)
    return rows


def report_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)
