"""Staging and preparation of the raw snapshots and the logged provider responses.

Staging cleans types and text without dropping rows; preparation keeps the categories the
linkage works on and adds the matching key, rounded coordinates and point bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import rounded_latitude, rounded_longitude, with_points_from_wkb, with_wkb_from_points
from ..functions.json import json_scalar
from ..functions.text import full_address, normalize_name, safe_cast, strict_cast, trim_text
from ..schemas import INSPECTION_COLUMNS, VENUE_COLUMNS

VENUE_DOUBLE_COLUMNS = ("stars",)
VENUE_BIGINT_COLUMNS = ("meta_code_com", "meta_code_dep", "meta_code_reg", "meta_osm_id")
VENUE_PASSTHROUGH_COLUMNS = ("capacity",)
VENUE_TYPES = ("restaurant", "fast_food")
INSPECTION_CATEGORY = "Restaurants"


def _text(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return c if isinstance(df.schema[name].dataType, T.StringType) else c.cast("string")


def _decoded(df: DataFrame, name: str) -> tuple[DataFrame, Column]:
    """The frame with a decoded ``_<name>_point`` column (from WKB or an existing struct)."""
    dtype = df.schema[name].dataType
    target = f"_{name}_point"
    if isinstance(dtype, T.StructType):
        return df.withColumn(target, F.struct(F.col(name)["lon"].cast("double").alias("lon"),
                                              F.col(name)["lat"].cast("double").alias("lat"))), F.col(target)
    return with_points_from_wkb(df, {target: name}), F.col(target)


def _safe_number(df: DataFrame, name: str, data_type: str) -> Column:
    is_text = isinstance(df.schema[name].dataType, T.StringType)
    return safe_cast(name, data_type, "string" if is_text else "numeric")


def stage_venues(raw: DataFrame) -> DataFrame:
    """Trim every text column except ``capacity``; safe-cast ``stars`` to double and the
    area codes and venue id to bigint; decode the point. One row per input row."""
    raw, point = _decoded(raw, "meta_geo_point")
    cols = []
    for name in VENUE_COLUMNS:
        if name in VENUE_DOUBLE_COLUMNS:
            c = _safe_number(raw, name, "double")
        elif name in VENUE_BIGINT_COLUMNS:
            c = _safe_number(raw, name, "bigint")
        elif name in VENUE_PASSTHROUGH_COLUMNS:
            c = F.col(name)
        elif name == "meta_geo_point":
            c = point
        else:
            c = trim_text(_text(raw, name))
        cols.append(c.alias(name))
    return raw.select(*cols)


def inspection_day(df: DataFrame, name: str) -> Column:
    """The calendar day of the inspection instant in UTC (a Paris-midnight instant falls on
    the previous day). Computed from epoch microseconds, so the session time zone does not
    matter. Text dates must parse, or the job fails."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return F.to_date(c)
    return strict_cast(c, "date", name)


def stage_inspections(raw: DataFrame) -> DataFrame:
    """Trim every text column; turn the inspection instant into its UTC date; cast the
    grade code to bigint strictly (a value that does not cast fails the job); decode the
    point. One row per input row."""
    raw, point = _decoded(raw, "geores")
    cols = []
    for name in INSPECTION_COLUMNS:
        if name == "date_inspection":
            c = inspection_day(raw, name)
        elif name == "app_code_synthese_eval_sanit":
            c = strict_cast(name, "bigint", name)
        elif name == "geores":
            c = point
        else:
            c = trim_text(_text(raw, name))
        cols.append(c.alias(name))
    return raw.select(*cols)


def prepare_venues(staged: DataFrame, types=VENUE_TYPES) -> DataFrame:
    """Restaurant and fast-food venues (exact, case-sensitive type match) with their
    matching key, rounded coordinates and WKB point bytes."""
    kept = staged.where(F.col("type").isin(*types)).withColumns({
        "normalized_name": normalize_name("name"),
        "meta_geo_point_latitude": rounded_latitude("meta_geo_point"),
        "meta_geo_point_longitude": rounded_longitude("meta_geo_point"),
    })
    return with_wkb_from_points(kept, {"meta_geo_point_binary": "meta_geo_point"})


def prepare_inspections(staged: DataFrame, category: str = INSPECTION_CATEGORY) -> DataFrame:
    """Restaurant inspections (exact category match) with their matching key, full address,
    rounded coordinates and WKB point bytes."""
    kept = staged.where(F.col("filtre") == category).withColumns({
        "normalized_app_libelle_etablissement": normalize_name("app_libelle_etablissement"),
        "full_address": full_address("adresse_2_ua", "code_postal", "libelle_commune"),
        "geores_latitude": rounded_latitude("geores"),
        "geores_longitude": rounded_longitude("geores"),
    })
    return with_wkb_from_points(kept, {"geores_binary": "geores"})


PLACES_FIELDS = {
    "rating": "$.places[0].rating",
    "googleMapsUri": "$.places[0].googleMapsUri",
    "userRatingCount": "$.places[0].userRatingCount",
    "displayName": "$.places[0].displayName.text",
}

DETAILS_FIELDS = {
    "name": "$.name",
    "web_url": "$.web_url",
    "rating": "$.rating",
    "num_reviews": "$.num_reviews",
}


def _extract(log: DataFrame, fields: dict[str, str]) -> DataFrame:
    return log.select(
        "meta_osm_id", "created_at", *[json_scalar("response", path).alias(name) for name, path in fields.items()]
    )


def stage_places(log: DataFrame) -> DataFrame:
    """Rating, map link, rating count and display name of the first place of each logged
    places response, as text. One row per log row."""
    return _extract(log, PLACES_FIELDS)


def stage_details(log: DataFrame) -> DataFrame:
    """Name, web link, rating and review count of each logged details response, as text.
    One row per log row."""
    return _extract(log, DETAILS_FIELDS)
