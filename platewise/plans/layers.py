"""All named relations built in one run, for later jobs to read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import linkage as L
from ..operators import mart as M
from ..operators import staging as S
from ..session import run_folder
from ..sources.catalog import define_relations
from ..sources.releases import Release, read_relation
from ..sources.tables import read_log, read_raw, spread, table_path
from .linkage import check_snapshots

RELATIONS = (
    "staging.venues", "staging.inspections", "staging.places", "staging.details",
    "intermediate.prepared_venues", "intermediate.prepared_inspections", "intermediate.links", "marts.restaurants",
)


def build_layers(spark: SparkSession, root: str, home: str, enforce_gate: bool = True) -> None:
    """Build the relations from the tables of ``root`` and publish them in ``home``.

    Each is computed once and read by name from there on: the mart holds the links of this run, and the
    links its staged rows. They replace those of the run before only when all are finished. A failed
    quality check stops the run after its report is written, unless ``enforce_gate`` is off."""
    venues, inspections = (read_raw(spark, root, name) for name in ("venues", "inspections"))
    release = Release(spark, home)
    check_snapshots(spark, venues, inspections, release.folder, enforce_gate)
    release.write("staging.venues", S.stage_venues(venues))
    release.write("staging.inspections", S.stage_inspections(inspections))
    release.write("staging.places", S.stage_places(spread(read_log(spark, table_path(root, "places_log")))))
    release.write("staging.details", S.stage_details(spread(read_log(spark, table_path(root, "details_log")))))
    release.write("intermediate.prepared_venues", S.prepare_venues(spread(release.read("staging.venues"))))
    release.write("intermediate.prepared_inspections", S.prepare_inspections(spread(release.read("staging.inspections"))))
    release.write("intermediate.links", L.link_inspections(
        release.read("intermediate.prepared_venues"), release.read("intermediate.prepared_inspections")))
    release.write("marts.restaurants", M.restaurant_mart(
        release.read("intermediate.links"), release.read("staging.places"), release.read("staging.details")))
    release.publish()
    define_relations(spark, home)


def run_build_layers(spark: SparkSession, root: str, home: str | None = None, enforce_gate: bool = False) -> DataFrame:
    """Build and publish all relations; one row per relation with its size as read back by name.

    Later jobs take ``read_relation(spark, home, "intermediate.links")`` as their ``link_rows``."""
    home = home or run_folder(spark, "layers")
    build_layers(spark, root, home, enforce_gate)
    sizes = []
    for name in RELATIONS:
        rows = read_relation(spark, home, name)
        sizes.append((*name.split("."), rows.count(), len(rows.columns)))
    return spark.createDataFrame(sizes, "layer string, relation string, row_count bigint, column_count int")
