"""One row per physical restaurant, from links between venues and establishments.

A map export lists some venues twice, and inspectors file one restaurant under several names or points.
What one passing candidate joins belongs together: its venue id, its venue (name and point) and its
establishment (name and point). Chains of such candidates make one restaurant, whatever their length, so
restaurants are the connected components over all three at once.

Venues and establishments are reduced to distinct rows before they meet, and an establishment's
inspections join only after its restaurant is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import edit_distance
from ..session import run_folder
from .components import connected_components
from .linkage import EA, EDIT_DISTANCE, MAX_EDITS, OSM, passes_match
from .spatial import distance_join

_VENUE = (OSM + "name", OSM + "meta_geo_point_binary")
_ESTABLISHMENT = (EA + "app_libelle_etablissement", EA + "geores_binary")


def _node(kind: str, *columns: str) -> Column:
    """A node's number: a 64-bit hash of its kind and value. Among ten million nodes two share one with
    a chance of about one in 370,000."""
    return F.xxhash64(F.lit(kind), *columns)


def restaurant_register(venues: DataFrame, inspections: DataFrame, max_edits: int = MAX_EDITS, meters: float = 30.0) -> DataFrame:
    """``osm_ids``, ``venue_names``, ``establishment_names``, ``inspections``, ``last_inspection`` and
    ``last_grade`` per restaurant, from prepared venues and inspections.

    Inspections count once per establishment, date and grade code, a missing code being a value of its
    own. The last grade is the best one of the latest date."""
    v = venues.where("name IS NOT NULL").groupBy("name", "meta_geo_point_binary", "siret", "meta_osm_id").agg(
        F.first("normalized_name").alias("normalized_name"), F.first("meta_geo_point").alias("meta_geo_point"))
    e = inspections.where("app_libelle_etablissement IS NOT NULL").groupBy("app_libelle_etablissement", "geores_binary", "siret").agg(
        F.first("normalized_app_libelle_etablissement").alias("normalized_app_libelle_etablissement"), F.first("geores").alias("geores"),
        F.collect_set(F.when(F.col("date_inspection").isNotNull(), F.struct(F.col("date_inspection").alias("day"), F.col("app_code_synthese_eval_sanit").alias("grade")))).alias("visits"))
    prefixed = lambda df, prefix: df.select(*(F.col(c).alias(prefix + c) for c in df.columns))
    pairs = distance_join(prefixed(v, OSM), prefixed(e, EA), OSM + "meta_geo_point", EA + "geores", meters=meters, distance_col=None)
    pairs = pairs.withColumn(EDIT_DISTANCE, edit_distance(OSM + "normalized_name", EA + "normalized_app_libelle_etablissement"))
    venue, establishment, known = _node("venue", *_VENUE), _node("establishment", *_ESTABLISHMENT), F.col(OSM + "meta_osm_id").isNotNull()
    linked = pairs.where(passes_match(max_edits)).select(
        venue.alias("venue"), establishment.alias("establishment"), F.when(known, _node("id", OSM + "meta_osm_id")).alias("same_id"),
        F.col(OSM + "meta_osm_id").alias("osm_id"), F.col(_VENUE[0]).alias("venue_name"), F.col(_ESTABLISHMENT[0]).alias("establishment_name"), F.col(EA + "visits").alias("visits"))
    path = f"{run_folder(linked.sparkSession, 'register')}/linked"
    linked.write.parquet(path)
    linked = linked.sparkSession.read.parquet(path)

    edges = linked.select(F.col("venue").alias("a"), F.col("establishment").alias("b")).union(linked.where("same_id IS NOT NULL").select("venue", "same_id"))
    group = connected_components(edges).withColumnRenamed("id", "venue")
    grouped = linked.join(group, "venue")
    distinct = lambda column: F.array_sort(F.collect_set(column))
    names = grouped.groupBy("component").agg(distinct("osm_id").alias("osm_ids"), distinct("venue_name").alias("venue_names"), distinct("establishment_name").alias("establishment_names"))
    visits = grouped.select("component", "establishment", F.inline("visits")).distinct()
    # Of the latest date the lowest code: the greatest of (date, -code), where a missing code is the least.
    latest = F.max(F.struct("day", (-F.col("grade")).alias("grade")))
    counts = visits.groupBy("component").agg(F.count("*").alias("inspections"), latest.alias("last"))
    return names.join(counts, "component", "left").select(
        "osm_ids", "venue_names", "establishment_names", F.coalesce("inspections", F.lit(0)).cast("bigint").alias("inspections"),
        F.col("last.day").alias("last_inspection"), (-F.col("last.grade")).alias("last_grade"))
