"""Reports over linked inspections and provider ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hits as H
from ..operators import insights as I
from ..operators import staging as S
from ..sources.logs import latest_payloads
from ..sources.tables import read_log, table_path
from .enrichment import run_restaurant_mart_latest
from .linkage import linked_candidates, staged_venues


def run_inspection_grade_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per department and quarter, the share of linked venues whose grade improved or worsened."""
    return I.grade_trend(linked_candidates(spark, root))


def run_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Each venue's rating at either provider with the period in which it held."""
    stages = {"places": S.stage_places, "details": S.stage_details}
    places, details = (I.rating_periods(read_log(spark, table_path(root, f"{name}_log")), stage).select(F.lit(name).alias("log"), "*") for name, stage in stages.items())
    return places.unionByName(details)


def run_town_guide(spark: SparkSession, root: str, link_rows: DataFrame | None = None) -> DataFrame:
    """The ten best-rated restaurants of each town with the best grade at their latest inspection.
    ``link_rows`` takes finished links."""
    return I.town_guide(run_restaurant_mart_latest(spark, root, link_rows=link_rows))


def run_lookup_hit_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the place in each latest places and details response is from the venue looked up, by
    name and point, and how many other venues received it."""
    found = []
    for name, paths in (("places", H.PLACES_HIT), ("details", H.DETAILS_HIT)):
        latest = latest_payloads({name: read_log(spark, table_path(root, f"{name}_log"))})
        found.append(H.audit_hits(latest, staged_venues(spark, root), paths).select(F.lit(name).alias("log"), "*"))
    return found[0].union(found[1])
