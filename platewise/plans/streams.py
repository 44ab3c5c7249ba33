"""Streaming jobs over the three response logs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources.logs import read_payload_archive
from ..sources.tables import table_path
from ..streaming import logs as SL


def _streams(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    # A log is one file or a folder of files. As a pattern, its path may be either.
    return {name: SL.log_stream(spark, table_path(root, f"{{{name}_log}}")) for name in ("places", "search", "details")}


def run_stream_payload_archive(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Latest response per (log, venue id), maintained by a streaming query over the logs
    (run until the available files are consumed); returns the archive."""
    folder = target or run_folder(spark, "stream_payload_archive")
    query = SL.start_payload_archive(spark, _streams(spark, root), folder, f"{folder}/_checkpoint")
    query.awaitTermination()
    return read_payload_archive(spark, folder)


def run_stream_monthly_usage(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per log and calendar month: distinct venue ids and rows, maintained by a streaming
    query over the logs; returns the counts."""
    folder = target or run_folder(spark, "stream_monthly_usage")
    query = SL.start_monthly_usage(spark, _streams(spark, root), folder, f"{folder}/_checkpoint")
    query.awaitTermination()
    return SL.read_monthly_usage(spark, folder)
