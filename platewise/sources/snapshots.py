"""Dated snapshot archive and full-refresh raw tables.

The archive keeps one Parquet snapshot per run date under
``<archive>/snapshot_date=<YYYY-MM-DD>``: loading a date again replaces only that date,
and the whole archive reads back as a table partitioned by ``snapshot_date``. A raw table
is a Parquet folder replaced whole by one dated snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from .tables import REQUIRED_COLUMNS, file_system, require_columns


def _date_text(run_date) -> str:
    return run_date if isinstance(run_date, str) else run_date.isoformat()


def snapshot_path(archive: str, run_date) -> str:
    dt.date.fromisoformat(_date_text(run_date))  # reject anything that is not a date
    return f"{archive.rstrip('/')}/snapshot_date={_date_text(run_date)}"


def archive_snapshot(snapshot: DataFrame, archive: str, run_date) -> str:
    """Write ``snapshot`` as the archive entry of ``run_date``, replacing only that date."""
    path = snapshot_path(archive, run_date)
    snapshot.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def read_archived(spark: SparkSession, archive: str, run_date) -> DataFrame:
    return spark.read.parquet(snapshot_path(archive, run_date))


def replace_raw_table(spark: SparkSession, snapshot: DataFrame, raw_path: str) -> DataFrame:
    """Replace the raw table whole and return it as read back.

    The new table is finished beside the old one before it takes its place. The old one stays as
    ``<raw_path>.before-<id>`` until its owner removes it."""
    run = uuid.uuid4().hex
    new, before = f"{raw_path.rstrip('/')}.new-{run}", f"{raw_path.rstrip('/')}.before-{run}"
    snapshot.write.option("compression", "zstd").parquet(new)
    fs, target = file_system(spark, raw_path)
    moves = [(raw_path, before)] if fs.exists(target) else []
    for source, destination in [*moves, (new, raw_path)]:
        if not fs.rename(file_system(spark, source)[1], file_system(spark, destination)[1]):
            raise OSError(f"cannot move {source} to {destination}")
    return spark.read.parquet(raw_path)


def load_snapshot(spark: SparkSession, snapshot: DataFrame, table: str, archive: str, raw_path: str,
                  run_date) -> DataFrame:
    """Check the columns (failing before any write), archive the snapshot under its run date
    and replace the raw table with that archived copy. Rerunning a date gives the same
    archive entry and the same raw table."""
    checked = require_columns(snapshot, REQUIRED_COLUMNS[table], table)
    archive_snapshot(checked, archive, run_date)
    return replace_raw_table(spark, read_archived(spark, archive, run_date), raw_path)


def restore_snapshot(spark: SparkSession, table: str, archive: str, raw_path: str, restore_date) -> DataFrame:
    """Reload an archived date into the raw table, leaving the archive untouched."""
    archived = require_columns(read_archived(spark, archive, restore_date), REQUIRED_COLUMNS[table], table)
    return replace_raw_table(spark, archived, raw_path)
