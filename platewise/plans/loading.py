"""Snapshot loading, restore, the quality gate and the response-log sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators import quarantine as QR
from ..sources import logs as LG
from ..sources import snapshots as SN
from ..session import run_folder
from ..sources.tables import read_logs, read_raw, scan_snapshot, table_path
from .linkage import link_job

VENUE_RUN_DATE = dt.date(2025, 1, 13)
INSPECTION_RUN_DATE = dt.date(2025, 1, 15)


def run_load_venue_snapshot(spark: SparkSession, root: str, run_date=VENUE_RUN_DATE, archive: str | None = None,
                            raw_path: str | None = None) -> DataFrame:
    """Archive the venue snapshot under its run date and replace the raw venue table;
    returns the raw table as read back."""
    folder = run_folder(spark, "venue_load") if archive is None or raw_path is None else None
    return SN.load_snapshot(spark, scan_snapshot(spark, table_path(root, "venues")), "venues",
                            archive or f"{folder}/archive/venues", raw_path or f"{folder}/raw/venues", run_date)


def run_load_inspection_snapshot(spark: SparkSession, root: str, run_date=INSPECTION_RUN_DATE,
                                 archive: str | None = None, raw_path: str | None = None,
                                 start_chain: bool = True, enforce_gate: bool = False) -> DataFrame:
    """Archive the inspection snapshot under its run date and replace the raw inspection
    table; a successful load then starts the daily checks and linkage (quality report,
    staged tables and links written next to the raw table). Returns the raw inspection
    table as read back."""
    folder = run_folder(spark, "inspection_load")
    raw = SN.load_snapshot(spark, scan_snapshot(spark, table_path(root, "inspections")), "inspections",
                           archive or f"{folder}/archive/inspections", raw_path or f"{folder}/raw/inspections",
                           run_date)
    if start_chain:
        venues = read_raw(spark, root, "venues")
        link_job(spark, venues, raw, f"{folder}/chain/{run_date}", enforce_gate=enforce_gate)
    return raw


def run_restore_snapshot(spark: SparkSession, root: str, restore_date=INSPECTION_RUN_DATE,
                         bad_date=dt.date(2025, 1, 16)) -> DataFrame:
    """Recover from a bad load: archive the inspections under ``restore_date``, load an
    empty snapshot under ``bad_date``, then restore ``restore_date`` into the raw table and
    re-run the quality checks on it, keeping their report. Returns the restored raw table."""
    folder = run_folder(spark, "inspection_restore")
    archive, raw = f"{folder}/archive/inspections", f"{folder}/raw/inspections"
    snapshot = scan_snapshot(spark, table_path(root, "inspections"))
    SN.load_snapshot(spark, snapshot, "inspections", archive, raw, restore_date)
    SN.load_snapshot(spark, snapshot.limit(0), "inspections", archive, raw, bad_date)
    restored = SN.restore_snapshot(spark, "inspections", archive, raw, restore_date)
    report = Q.quality_gate(Q.run_checks(restored, "inspections", Q.INSPECTION_CHECKS), enforce=False)
    Q.report_frame(spark, report).write.parquet(f"{folder}/quality_report")
    return restored


def run_snapshot_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The seven data-quality checks over both raw snapshots."""
    venues = scan_snapshot(spark, table_path(root, "venues"))
    inspections = scan_snapshot(spark, table_path(root, "inspections"))
    return Q.quality_report(venues, inspections)


def run_quarantine_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the clean and the failing rows of both raw snapshots; how many rows fail for which value.

    A few bad values then no longer hold up the daily chain, which can go on with
    ``quarantine.clean_rows``, while the report tells the sources what to correct."""
    folder = folder or run_folder(spark, "quarantine")
    found = []
    for table, checks in (("venues", Q.VENUE_CHECKS), ("inspections", Q.INSPECTION_CHECKS)):
        snapshot = read_raw(spark, root, table)
        QR.split_rows(snapshot, checks, f"{folder}/{table}")
        found.append(QR.offending_values(QR.quarantined_rows(spark, f"{folder}/{table}", snapshot.schema), table, checks))
    return found[0].union(found[1])


def run_append_responses(spark: SparkSession, root: str, log_folder: str | None = None) -> DataFrame:
    """Append every row of the three given logs, as one batch each, to fresh logs created
    on first use; returns the rows as read back with their log name."""
    folder = log_folder or run_folder(spark, "append_responses")
    out = None
    for name, log in read_logs(spark, root).items():
        appended = LG.append_responses(spark, log, f"{folder}/{name}_log", batch_id="initial")
        part = appended.select(F.lit(name).alias("log"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def run_archive_payloads(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """The latest logged response per (log, venue id), upserted into a keyed JSON-lines
    archive; returns the archive as read back."""
    target = archive or f"{run_folder(spark, 'payload_archive')}/payloads"
    return LG.upsert_payload_archive(spark, read_logs(spark, root), target)
