"""Column lists and schemas of the raw inputs and the response logs."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw venue snapshot columns, in source order.
VENUE_COLUMNS = (
    "name", "type", "operator", "brand", "cuisine", "vegetarian", "vegan", "opening_hours",
    "wheelchair", "delivery", "takeaway", "drive_through", "internet_access", "capacity", "stars",
    "smoking", "wikidata", "siret", "phone", "website", "facebook", "meta_name_com", "meta_code_com",
    "meta_name_dep", "meta_code_dep", "meta_name_reg", "meta_code_reg", "meta_geo_point", "meta_osm_id",
)

# Raw inspection snapshot columns, in source order.
INSPECTION_COLUMNS = (
    "app_libelle_etablissement", "siret", "adresse_2_ua", "code_postal", "libelle_commune",
    "date_inspection", "app_libelle_activite_etablissement", "synthese_eval_sanit",
    "app_code_synthese_eval_sanit", "agrement", "geores", "filtre", "ods_type_activite", "reg_name",
    "reg_code", "dep_name", "dep_code", "com_name", "com_code",
)

# Every response log (places, search, details) has these three required fields.
LOG_SCHEMA = T.StructType([
    T.StructField("meta_osm_id", T.LongType(), False),
    T.StructField("response", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
])
LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)

# Names of the three provider logs, as they appear in the ``log`` column of combined views.
LOG_NAMES = ("places", "search", "details")

POINT_TYPE = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

VENUE_PREFIX = "osm_ffs__"
INSPECTION_PREFIX = "ea__"
PLACES_PREFIX = "gmp_pd__"
DETAILS_PREFIX = "t_ld__"
