"""Linkage jobs: staging, preparation, candidates, history, match rule and links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_name, trim_text
from ..operators import linkage as L
from ..operators import staging as S
from ..operators.spatial import distance_join
from ..operators.quality import QualityGateError, quality_gate, quality_report, report_frame
from ..operators.register import restaurant_register
from ..operators.relocation import at_new_points, moves, relocate
from ..operators.scoring import limit_accuracy, score_links
from ..session import run_folder
from ..sources.tables import read_raw, spread


def staged_venues(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_venues(spread(read_raw(spark, root, "venues")))


def staged_inspections(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_inspections(spread(read_raw(spark, root, "inspections")))


def prepared_venues(spark: SparkSession, root: str) -> DataFrame:
    return S.prepare_venues(staged_venues(spark, root))


def prepared_inspections(spark: SparkSession, root: str) -> DataFrame:
    return S.prepare_inspections(staged_inspections(spark, root))


def candidates(spark: SparkSession, root: str, meters: float = 30.0) -> DataFrame:
    return L.linkage_candidates(prepared_venues(spark, root), prepared_inspections(spark, root), meters)


def check_snapshots(spark: SparkSession, venues_raw: DataFrame, inspections_raw: DataFrame, folder: str, enforce: bool = True) -> None:
    """Run the quality checks and keep their report in ``folder``; a failed check then stops the job
    before it writes anything else, unless ``enforce`` is off."""
    report = quality_gate(quality_report(venues_raw, inspections_raw), enforce=False)
    report_frame(spark, report).write.mode("overwrite").parquet(f"{folder}/quality_report")
    if enforce and not all(r["passed"] for r in report):
        raise QualityGateError(report)


def _gate_then_stage(spark: SparkSession, root: str, table: str, enforce_gate: bool, folder: str | None) -> DataFrame:
    folder = folder or run_folder(spark, f"stage_{table}")
    venues_raw, inspections_raw = read_raw(spark, root, "venues"), read_raw(spark, root, "inspections")
    check_snapshots(spark, venues_raw, inspections_raw, folder, enforce_gate)
    staged = S.stage_venues(venues_raw) if table == "venues" else S.stage_inspections(inspections_raw)
    return write_table(spark, staged, f"{folder}/staged/{table}")


def run_stage_venues(spark: SparkSession, root: str, enforce_gate: bool = False, folder: str | None = None) -> DataFrame:
    """Raw venues, trimmed and typed, written as the staged venue table after the quality
    checks (``enforce_gate`` blocks the write when a check fails); returns the table."""
    return _gate_then_stage(spark, root, "venues", enforce_gate, folder)


def run_stage_inspections(spark: SparkSession, root: str, enforce_gate: bool = False,
                          folder: str | None = None) -> DataFrame:
    """Raw inspections, trimmed and typed (a grade code that does not cast fails the job),
    written as the staged inspection table after the quality checks; returns the table."""
    return _gate_then_stage(spark, root, "inspections", enforce_gate, folder)


def run_prepare_venues(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant and fast-food venues with matching key, coordinates and point bytes."""
    return prepared_venues(spark, root)


def run_prepare_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant inspections with matching key, address, coordinates and point bytes."""
    return prepared_inspections(spark, root)


def run_normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct trimmed venue or establishment name and its matching key."""
    venues = read_raw(spark, root, "venues").select(trim_text("name").alias("name"))
    inspections = read_raw(spark, root, "inspections").select(
        trim_text("app_libelle_etablissement").alias("name"))
    names = venues.unionByName(inspections).where(F.col("name").isNotNull()).distinct()
    return names.select("name", normalize_name("name").alias("normalized"))


def run_distance_join(spark: SparkSession, root: str, meters: float = 30.0) -> DataFrame:
    """Every staged venue and staged inspection within ``meters``, with the distance."""
    v = staged_venues(spark, root).select("meta_osm_id", "name", F.col("meta_geo_point").alias("_vp"))
    e = staged_inspections(spark, root).select(
        "siret", "app_libelle_etablissement", "date_inspection", F.col("geores").alias("_ep"))
    pairs = distance_join(v, e, "_vp", "_ep", meters=meters, distance_col="distance_m")
    return pairs.select("meta_osm_id", "name", "siret", "app_libelle_etablissement", "date_inspection", "distance_m")


def run_linkage_candidates(spark: SparkSession, root: str, meters: float = 30.0) -> DataFrame:
    """Prepared venue and restaurant-inspection pairs within ``meters`` with edit distance."""
    return candidates(spark, root, meters)


def run_inspection_history(spark: SparkSession, root: str) -> DataFrame:
    """Per link key: dated inspection count and full (date, grade) history."""
    return L.inspection_history(candidates(spark, root))


def run_match_filter(spark: SparkSession, root: str, max_edits: int = L.MAX_EDITS) -> DataFrame:
    """Candidates that pass the match rule, with the rule flags."""
    kept = L.match_filter(candidates(spark, root), max_edits)
    return kept.select(
        L.VENUE_ID, L.OSM + "name", L.EA + "app_libelle_etablissement", L.EA + "siret", L.DATE,
        "name_equal", "siret_equal", "name_missing", "within_edits",
    )


def links(spark: SparkSession, root: str, max_edits: int = L.MAX_EDITS) -> DataFrame:
    """The links computed from the raw tables of ``root`` (lazy, nothing written)."""
    return L.link_inspections(prepared_venues(spark, root), prepared_inspections(spark, root), max_edits)


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and read it back, cutting the lineage so
    later readers do not recompute it."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def link_job(spark: SparkSession, venues_raw: DataFrame, inspections_raw: DataFrame, folder: str,
             enforce_gate: bool = True) -> DataFrame:
    """Quality checks, staged tables and links written under ``folder``; returns the links.

    A failed check stops the job after its report is written; without ``enforce_gate`` the job
    goes on."""
    check_snapshots(spark, venues_raw, inspections_raw, folder, enforce_gate)
    venues = write_table(spark, S.stage_venues(venues_raw), f"{folder}/staged/venues")
    inspections = write_table(spark, S.stage_inspections(inspections_raw), f"{folder}/staged/inspections")
    found = L.link_inspections(S.prepare_venues(spread(venues)), S.prepare_inspections(spread(inspections)))
    return write_table(spark, found, f"{folder}/links")


def run_link_inspections(spark: SparkSession, root: str, enforce_gate: bool = False, folder: str | None = None) -> DataFrame:
    """Flagship: the latest matching inspection, inspection count and history per link.

    Runs the quality checks first (``enforce_gate`` makes a failed check stop the job before
    any write), writes the staged venue and inspection tables, computes the links from them
    and writes the links once; returns the links as read back."""
    folder = folder or run_folder(spark, "link_inspections")
    return link_job(spark, read_raw(spark, root, "venues"), read_raw(spark, root, "inspections"), folder, enforce_gate)


def run_restaurant_register(spark: SparkSession, root: str) -> DataFrame:
    """One row per physical restaurant: its venue ids and names, the names it is filed under, its number
    of inspections and latest grade."""
    return restaurant_register(prepared_venues(spark, root), prepared_inspections(spark, root))


def run_score_links(spark: SparkSession, root: str) -> DataFrame:
    """How likely each venue and establishment within 100 m are the same restaurant."""
    return score_links(prepared_venues(spark, root), prepared_inspections(spark, root))


def run_linkage_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """What each limit of distance and edits finds and gets wrong, judged by business ids."""
    return limit_accuracy(prepared_venues(spark, root), prepared_inspections(spark, root))


def run_relocate_inspections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Inspections without a point of their own and where their address is filed otherwise. Writes all
    prepared inspections at their new points, for linking."""
    folder = folder or run_folder(spark, "relocate_inspections")
    relocated = write_table(spark, relocate(prepared_inspections(spark, root)), f"{folder}/relocated")
    write_table(spark, at_new_points(relocated), f"{folder}/prepared_inspections")
    return moves(relocated)


def linked_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates behind the links: they pass the match rule and have a complete link key. A link
    row names one venue only, though several may share its name and point."""
    keyed = candidates(spark, root).where(F.col(L.OSM + "name").isNotNull() & F.col(L.EA + "app_libelle_etablissement").isNotNull())
    return keyed.where(L.passes_match())


def run_link_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per venue department: restaurant venues with a location, how many of them link to at
    least one inspection, and the linked share. A falling share flags geocoding or naming
    drift in either source before it reaches the paid lookups."""
    venues = prepared_venues(spark, root).where(F.col("meta_geo_point").isNotNull())
    located = venues.groupBy(F.col("meta_name_dep").alias("department")).agg(
        F.count_distinct("meta_osm_id").alias("venues"))
    linked = linked_candidates(spark, root).groupBy(F.col(L.OSM + "meta_name_dep").alias("department")).agg(
        F.count_distinct(L.VENUE_ID).alias("linked_venues"))
    out = located.join(linked, located["department"].eqNullSafe(linked["department"]), "left").select(
        located["department"], "venues", F.coalesce("linked_venues", F.lit(0)).alias("linked_venues"))
    return out.withColumn("linked_share", F.when(F.col("venues") > 0, F.col("linked_venues") / F.col("venues")))


def run_unlinked_inspections(spark: SparkSession, root: str, as_of=dt.date(2025, 1, 15), days: int = 365) -> DataFrame:
    """Per inspection department: restaurant inspections of the ``days`` before ``as_of``
    and how many of them link to no venue (no venue within 30 m, or none passing the match
    rule), with the share. Unlinked inspections point at venues missing from the map export
    or at names and points the matching cannot reconcile."""
    as_of = dt.date.fromisoformat(str(as_of)[:10])
    start = as_of - dt.timedelta(days=days)
    recent = prepared_inspections(spark, root).where(
        (F.col("date_inspection") > F.lit(start)) & (F.col("date_inspection") <= F.lit(as_of)))
    unlinked = L.unlinked_inspections(recent, candidates(spark, root))
    totals = recent.groupBy(F.col("dep_name").alias("department")).agg(F.count(F.lit(1)).alias("inspections"))
    missing = unlinked.groupBy(F.col("dep_name").alias("department")).agg(F.count(F.lit(1)).alias("unlinked_inspections"))
    out = totals.join(missing, totals["department"].eqNullSafe(missing["department"]), "left").select(
        totals["department"], "inspections", F.coalesce("unlinked_inspections", F.lit(0)).alias("unlinked_inspections"))
    return out.withColumn("unlinked_share", F.col("unlinked_inspections") / F.col("inspections"))


def run_stale_grades(spark: SparkSession, root: str, as_of=dt.date(2025, 1, 15), months: int = 18) -> DataFrame:
    """Linked venues whose most recent linked inspection is older than ``months`` months
    before ``as_of`` (or undated): their shown grade may no longer reflect the premises.
    One row per venue id: a name, the latest linked inspection date and the months since."""
    as_of = dt.date.fromisoformat(str(as_of)[:10])
    per_venue = linked_candidates(spark, root).where(F.col(L.VENUE_ID).isNotNull()).groupBy(L.VENUE_ID).agg(
        F.min(L.OSM + "name").alias("name"), F.max(L.DATE).alias("latest_inspection"))
    cutoff = F.add_months(F.lit(as_of), -months)
    stale = per_venue.where(F.col("latest_inspection").isNull() | (F.col("latest_inspection") < cutoff))
    return stale.select(
        F.col(L.VENUE_ID).alias("meta_osm_id"), "name", "latest_inspection",
        F.floor(F.months_between(F.lit(as_of), F.col("latest_inspection"))).cast("int").alias("months_since"))
