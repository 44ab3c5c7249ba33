"""The analysis table: links enriched with places and reviews ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import DETAILS_PREFIX, PLACES_PREFIX
from .staging import DETAILS_FIELDS, PLACES_FIELDS


def latest_per_key(df: DataFrame, key: str = "meta_osm_id", time_col: str = "created_at",
                   tie_col: str = "response") -> DataFrame:
    """One row per key: the greatest ``time_col``, ties broken by the greatest ``tie_col``.
    A partial aggregate (``max_by``) runs before the shuffle, so a hot key sends one row
    per map task."""
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(F.col(time_col), F.col(tie_col)))
    return df.groupBy(key).agg(best.alias("_row")).select(key, *[F.col("_row")[c].alias(c) for c in others])


def left_enrich(links: DataFrame, lookup: DataFrame, link_key: str, lookup_key: str, fields, prefix: str) -> DataFrame:
    """Left outer equi-join adding ``prefix + field`` columns. Several lookup rows per key
    multiply the link row; NULL keys never match."""
    right = lookup.select(F.col(lookup_key).alias("_lk"), *[F.col(f).alias(prefix + f) for f in fields])
    return links.join(right, links[link_key] == right["_lk"], "left").drop("_lk")


def restaurant_mart(links: DataFrame, places: DataFrame, details: DataFrame,
                    key: str = "osm_ffs__meta_osm_id") -> DataFrame:
    """Every link row combined with each staged places row and each staged details row of
    its venue id (one row of NULLs for a side without rows)."""
    with_places = left_enrich(links, places, key, "meta_osm_id", list(PLACES_FIELDS), PLACES_PREFIX)
    return left_enrich(with_places, details, key, "meta_osm_id", list(DETAILS_FIELDS), DETAILS_PREFIX)


def restaurant_mart_latest(links: DataFrame, places_log: DataFrame, details_log: DataFrame,
                           stage_places, stage_details, key: str = "osm_ffs__meta_osm_id") -> DataFrame:
    """The mart with only each venue's latest places and latest details response, so every
    link row appears exactly once. The latest response is chosen on the raw log (time,
    then response text) before extraction."""
    places = stage_places(latest_per_key(places_log))
    details = stage_details(latest_per_key(details_log))
    return restaurant_mart(links, places, details, key)
