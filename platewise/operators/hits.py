"""Is the place that a provider returned the venue that was looked up?

Lookups take the first hit unseen. Its name and point are held against the venue's, and a reverse index
from returned place to the ids that received it shows hits that several venues share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_m, make_point
from ..functions.json import json_scalar, json_string
from ..functions.text import edit_distance, normalize_name
from .insights import as_number
from .linkage import MAX_EDITS


@dataclass(frozen=True)
class HitPaths:
    """Where a provider's response has the first hit's name, point and own key."""

    name: str
    latitude: str
    longitude: str
    place: str


PLACES_HIT = HitPaths("$.places[0].displayName.text", "$.places[0].location.latitude", "$.places[0].location.longitude", "$.places[0].googleMapsUri")
DETAILS_HIT = HitPaths("$.name", "$.latitude", "$.longitude", "$.location_id")


def _sharing(hits: DataFrame) -> DataFrame:
    """How many ids received each place. Counted per place first, so a place that very many ids share
    sends one row per task."""
    return hits.where("place IS NOT NULL").groupBy("place").agg((F.count("*") - 1).alias("shared_by"))


def audit_hits(latest: DataFrame, venues: DataFrame, paths: HitPaths, meters: float = 30.0, max_edits: int = MAX_EDITS) -> DataFrame:
    """``meta_osm_id``, ``venue_name``, ``hit_name``, ``distance_m``, ``edits``, ``agrees`` and
    ``shared_by`` for each venue id's latest response and each distinct name and point of that id.

    ``latest`` has one response per ``meta_osm_id``; ids without a staged venue are left out, but count
    among those that share a place. A measure is null if either side lacks its value, and ``agrees`` if
    either measure is null."""
    hits = latest.select(
        "meta_osm_id", json_string("response", paths.name).alias("hit_name"), json_scalar("response", paths.latitude).alias("lat"),
        json_scalar("response", paths.longitude).alias("lon"), json_scalar("response", paths.place).alias("place"))
    hits = hits.join(_sharing(hits), "place", "left")
    known = venues.where("meta_osm_id IS NOT NULL").select("meta_osm_id", F.col("name").alias("venue_name"), "meta_geo_point").distinct()
    both = hits.join(known, "meta_osm_id").withColumn("hit_point", _point("lon", "lat"))
    located = F.col("meta_geo_point").isNotNull() & F.col("hit_point").isNotNull()
    measured = both.select(
        "meta_osm_id", "venue_name", "hit_name", F.when(located, haversine_m("meta_geo_point", "hit_point")).alias("distance_m"),
        edit_distance(normalize_name("venue_name"), normalize_name("hit_name")).alias("edits"), F.coalesce("shared_by", F.lit(0)).cast("bigint").alias("shared_by"))
    near, alike = F.col("distance_m") <= meters, F.col("edits") <= max_edits
    agrees = F.when(F.col("distance_m").isNotNull() & F.col("edits").isNotNull(), near & alike)
    return measured.select("meta_osm_id", "venue_name", "hit_name", "distance_m", "edits", agrees.alias("agrees"), "shared_by")


def _point(lon: str, lat: str) -> Column:
    return F.when(as_number(lon).isNotNull() & as_number(lat).isNotNull(), make_point(as_number(lon), as_number(lat)))
