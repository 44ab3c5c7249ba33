"""Record linkage of prepared venues to prepared restaurant inspections.

A candidate is a venue and an inspection within 30 m. Candidates are grouped by the link
key K = (venue name, venue point bytes, establishment name, establishment point bytes).
Per K the linkage keeps:

* the number of dated inspections and the full (date, grade) history, over **all**
  candidates of K, matching or not;
* the latest candidate that passes the match rule (equal matching keys, equal business
  ids, a missing establishment key, or an edit distance of at most 3).

Links need no row per candidate: both sides are first reduced to one row per name and point, and
each pair of those rows is one K (see :func:`link_inspections`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import edit_distance
from ..schemas import INSPECTION_PREFIX as EA
from ..schemas import VENUE_PREFIX as OSM
from .spatial import distance_join

# Prepared venue columns carried into candidates, in output order.
VENUE_LINK_COLUMNS = (
    "name", "type", "stars", "siret", "meta_name_com", "meta_code_com", "meta_name_dep",
    "meta_code_dep", "meta_name_reg", "meta_geo_point", "meta_osm_id", "normalized_name",
    "meta_geo_point_latitude", "meta_geo_point_longitude", "meta_geo_point_binary",
)

# Prepared inspection columns carried into candidates, in output order.
INSPECTION_LINK_COLUMNS = (
    "app_libelle_etablissement", "siret", "adresse_2_ua", "code_postal", "libelle_commune",
    "date_inspection", "synthese_eval_sanit", "app_code_synthese_eval_sanit", "geores", "reg_name",
    "dep_name", "dep_code", "com_name", "com_code", "normalized_app_libelle_etablissement",
    "full_address", "geores_latitude", "geores_longitude", "geores_binary",
)

EDIT_DISTANCE = "edit_distance__osm_ffs_nn__ea_nale"
COUNT = "nombre_controles_sanitaires"
HISTORY = "controles_sanitaires"

CANDIDATE_COLUMNS = tuple(
    [OSM + c for c in VENUE_LINK_COLUMNS] + [EA + c for c in INSPECTION_LINK_COLUMNS] + [EDIT_DISTANCE]
)
LINK_COLUMNS = CANDIDATE_COLUMNS + (COUNT, HISTORY)

LINK_KEY = (OSM + "name", OSM + "meta_geo_point_binary", EA + "app_libelle_etablissement", EA + "geores_binary")

DATE = EA + "date_inspection"
GRADE = EA + "app_code_synthese_eval_sanit"
VENUE_ID = OSM + "meta_osm_id"

# JSON member names of one history entry.
HISTORY_DATE_KEY = "ea-date_inspection"
HISTORY_GRADE_KEY = "ea-app_code_synthese_eval_sanit"

MAX_EDITS = 3


def linkage_candidates(venues: DataFrame, inspections: DataFrame, meters: float = 30.0) -> DataFrame:
    """Every prepared venue and prepared inspection whose points are within ``meters``,
    with prefixed columns and the edit distance of their matching keys."""
    v = venues.select(*[F.col(c).alias(OSM + c) for c in VENUE_LINK_COLUMNS])
    e = inspections.select(*[F.col(c).alias(EA + c) for c in INSPECTION_LINK_COLUMNS])
    pairs = distance_join(v, e, OSM + "meta_geo_point", EA + "geores", meters=meters, distance_col=None)
    pairs = pairs.withColumn(
        EDIT_DISTANCE, edit_distance(OSM + "normalized_name", EA + "normalized_app_libelle_etablissement")
    )
    return pairs.select(*CANDIDATE_COLUMNS)


def match_flags(max_edits: int = MAX_EDITS) -> dict[str, Column]:
    """The four match rules, each NULL when an input it compares is NULL."""
    return {
        "name_equal": F.col(OSM + "normalized_name") == F.col(EA + "normalized_app_libelle_etablissement"),
        "siret_equal": F.col(OSM + "siret") == F.col(EA + "siret"),
        "name_missing": F.col(EA + "normalized_app_libelle_etablissement").isNull(),
        "within_edits": F.col(EDIT_DISTANCE) <= F.lit(max_edits),
    }


def passes_match(max_edits: int = MAX_EDITS) -> Column:
    """True when any rule holds; a rule that compares NULL does not hold."""
    f = match_flags(max_edits)
    return F.coalesce(f["name_equal"] | f["siret_equal"] | f["name_missing"] | f["within_edits"], F.lit(False))


def match_filter(candidates: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Candidates that pass the match rule, with one boolean column per rule. Nothing is
    grouped; repeated candidates stay repeated."""
    flags = match_flags(max_edits)
    return candidates.withColumns(flags).where(passes_match(max_edits))


def _history_entry(date: Column, grade: Column) -> Column:
    return F.to_json(
        F.struct(date.alias(HISTORY_DATE_KEY), grade.alias(HISTORY_GRADE_KEY)), {"ignoreNullFields": "false"}
    )


def _history_from_counts(entries: Column) -> Column:
    """Expand a list of (date, grade, n) into sorted JSON entries, each repeated n times."""
    ordered = F.sort_array(entries)
    return F.flatten(F.transform(ordered, lambda h: F.array_repeat(_history_entry(h["d"], h["g"]), h["n"].cast("int"))))


def _dated() -> Column:
    return F.sum(F.when(F.col(DATE).isNotNull(), F.col("_n")).otherwise(F.lit(0))).cast("bigint")


def _date_counts() -> Column:
    return F.collect_list(F.struct(F.col(DATE).alias("d"), F.col(GRADE).alias("g"), F.col("_n").alias("n")))


def inspection_history(candidates: DataFrame) -> DataFrame:
    """Per K (NULL parts group together): the number of candidates with a date, repeats
    included, and every candidate's {date, grade} as JSON text, sorted by date then grade
    with NULLs first. No match rule applies here."""
    per_date = candidates.groupBy(*LINK_KEY, DATE, GRADE).agg(F.count(F.lit(1)).alias("_n"))
    return per_date.groupBy(*LINK_KEY).agg(_dated().alias(COUNT), _history_from_counts(_date_counts()).alias(HISTORY))


def _reduced_venues(venues: DataFrame) -> DataFrame:
    """One row per venue name and point: how many venues, and per business id the one a link shows
    first (lowest venue id, then every other column ascending). Rows without a point stay, as a
    filter would decode each point again; the distance join drops them."""
    v = venues.select(*[F.col(c).alias(OSM + c) for c in VENUE_LINK_COLUMNS])
    rest = [OSM + c for c in VENUE_LINK_COLUMNS if OSM + c != VENUE_ID]
    # Dealt by name and point, the rows serve both groupings and move once.
    per_id = v.where(F.col(LINK_KEY[0]).isNotNull()).repartition(*LINK_KEY[:2]).groupBy(*LINK_KEY[:2], OSM + "siret").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(VENUE_ID, *rest)).alias("_first"))
    return per_id.groupBy(*LINK_KEY[:2]).agg(F.sum("_n").alias("_venues"), F.collect_list("_first").alias("_venue")).withColumns({
        OSM + "normalized_name": F.col("_venue")[0][OSM + "normalized_name"], "_vp": F.col("_venue")[0][OSM + "meta_geo_point"]})


def _reduced_inspections(inspections: DataFrame) -> DataFrame:
    """One row per establishment name and point: the number of dated inspections, how often each
    date and grade occurs, and per business id the inspection a link shows first (dated before
    undated, newest, lowest grade, then every other column ascending)."""
    e = inspections.select(*[F.col(c).alias(EA + c) for c in INSPECTION_LINK_COLUMNS])
    rest = [EA + c for c in INSPECTION_LINK_COLUMNS if EA + c != GRADE]
    newest = F.struct(F.col(DATE).isNull().alias("_undated"), (-F.unix_date(DATE)).alias("_newest"), GRADE, *rest)
    key = LINK_KEY[2:]
    # Dealt by name and point, the rows serve all three groupings and move once.
    per_date = e.where(F.col(key[0]).isNotNull()).repartition(*key).groupBy(*key, EA + "siret", DATE, GRADE).agg(
        F.count(F.lit(1)).alias("_n"), F.min(newest).alias("_first"))
    per_id = per_date.groupBy(*key, EA + "siret").agg(_dated().alias("_dated"), _date_counts().alias("_dates"), F.min("_first").alias("_first"))
    return per_id.groupBy(*key).agg(F.sum("_dated").alias("_dated"), F.flatten(F.collect_list("_dates")).alias("_dates"), F.collect_list("_first").alias("_inspection")).withColumns({
        EA + "normalized_app_libelle_etablissement": F.col("_inspection")[0][EA + "normalized_app_libelle_etablissement"], "_ep": F.col("_inspection")[0][EA + "geores"]})


def _shown(v: Column, e: Column) -> Column:
    """A venue and an inspection as one candidate, ordered by what a link shows first."""
    rest = [c for c in CANDIDATE_COLUMNS if c not in (VENUE_ID, GRADE, EDIT_DISTANCE)]
    side = lambda c: (v if c.startswith(OSM) else e)[c].alias(c)
    return F.struct(e["_undated"].alias("_undated"), e["_newest"].alias("_newest"), *map(side, (VENUE_ID, GRADE, *rest)))


def link_inspections(venues: DataFrame, inspections: DataFrame, max_edits: int = MAX_EDITS, meters: float = 30.0) -> DataFrame:
    """One row per K with no NULL part that has a passing candidate: the latest passing
    candidate, the count of dated candidates and the history over all candidates of K.

    Names agree or differ for a whole K. Where they agree, every candidate passes, and the first
    venue meets the first inspection; elsewhere those with a common business id do."""
    pairs = distance_join(_reduced_venues(venues), _reduced_inspections(inspections), "_vp", "_ep", meters=meters,
                          distance_col=None)
    pairs = pairs.withColumn(EDIT_DISTANCE, edit_distance(OSM + "normalized_name", EA + "normalized_app_libelle_etablissement"))
    flags = match_flags(max_edits)
    names_agree = F.coalesce(flags["name_equal"] | flags["name_missing"] | flags["within_edits"], F.lit(False))
    same_id = F.arrays_overlap(F.col("_venue")[OSM + "siret"], F.col("_inspection")[EA + "siret"])
    by_id = F.flatten(F.transform("_venue", lambda v: F.transform(
        F.filter("_inspection", lambda e: e[EA + "siret"] == v[OSM + "siret"]), lambda e: _shown(v, e))))
    best = F.when(names_agree, _shown(F.array_min("_venue"), F.array_min("_inspection"))).otherwise(F.array_min(by_id))
    every = F.transform("_dates", lambda h: F.struct(h["d"].alias("d"), h["g"].alias("g"), (h["n"] * F.col("_venues")).alias("n")))
    # Unpacked by a generator, the choice is computed once and not again for every column.
    linked = pairs.where(names_agree | same_id).select(
        EDIT_DISTANCE, (F.col("_dated") * F.col("_venues")).alias(COUNT), _history_from_counts(every).alias(HISTORY), F.inline(F.array(best)))
    return linked.select(*LINK_COLUMNS)


# Inspection columns that decide whether an inspection can link (name, business id, point)
# plus those that describe it; equal values mean equal match outcomes.
INSPECTION_IDENTITY = (
    "app_libelle_etablissement", "siret", "adresse_2_ua", "code_postal", "libelle_commune", "date_inspection",
    "synthese_eval_sanit", "app_code_synthese_eval_sanit", "geores", "reg_name", "dep_name", "dep_code",
    "com_name", "com_code",
)


def unlinked_inspections(inspections: DataFrame, candidates: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Prepared inspections with no passing candidate whose link key is complete, i.e. that
    contribute to no link. Repeated rows stay repeated."""
    linked = candidates.where(passes_match(max_edits) & F.col(LINK_KEY[0]).isNotNull()
                              & F.col(LINK_KEY[2]).isNotNull()).select(
        *[F.col(EA + c).alias("_l_" + c) for c in INSPECTION_IDENTITY]).distinct()
    cond = None
    for c in INSPECTION_IDENTITY:
        term = inspections[c].eqNullSafe(linked["_l_" + c])
        cond = term if cond is None else cond & term
    return inspections.join(linked, cond, "left_anti")
