"""How sure is a link, and how good are the linkage's limits?

Pairs of nearby venues and establishments are described by three traits: how far their names differ, what
their business ids say, and their distance. :func:`score_links` learns from the data what these tell, and
:func:`limit_accuracy` counts what other limits would find, where business ids know the truth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import UNICODE_WHITESPACE, edit_distance
from .spatial import distance_join

REACH_M = 100.0
TRAITS = ("names", "ids", "distance")
DISTANCES_M = (10, 20, 30, 50, 100)
EDITS = (0, 1, 2, 3, 4, 5)


def _distinct_sides(venues: DataFrame, inspections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct venues and establishments with a name, from prepared rows."""
    v = venues.where("name IS NOT NULL").groupBy("meta_osm_id", F.col("name").alias("venue_name"), F.col("siret").alias("venue_siret"), "meta_geo_point_binary").agg(
        F.first("normalized_name").alias("_venue_key"), F.first("meta_geo_point").alias("_vp"))
    e = inspections.where("app_libelle_etablissement IS NOT NULL").groupBy(
        F.col("app_libelle_etablissement").alias("establishment_name"), F.col("siret").alias("establishment_siret"), "geores_binary").agg(
        F.first("normalized_app_libelle_etablissement").alias("_establishment_key"), F.first("geores").alias("_ep"))
    return v, e


def business_id(siret: str) -> Column:
    """The id without white space if it has 14 digits, else null."""
    digits = F.translate(siret, UNICODE_WHITESPACE, "")
    return F.when(digits.rlike("^[0-9]{14}$"), digits)


def _pairs(v: DataFrame, e: DataFrame) -> DataFrame:
    return distance_join(v, e, "_vp", "_ep", REACH_M, "distance_m").withColumn("edits", edit_distance("_venue_key", "_establishment_key"))


def _level(value: str, *limits: float) -> Column:
    """0 up to the first limit, 1 up to the second, and so on."""
    return sum(((F.col(value) > limit).cast("int") for limit in limits), F.lit(0))


def match_probabilities(patterns: dict[tuple, int], start: dict[tuple, float], moves: float = 1e-9) -> dict[tuple, float]:
    """The probability of the first of two classes for every pattern of traits.

    Traits are independent within a class; an unknown one (None) is skipped. Expectation maximization over
    ``patterns`` (with how many pairs have each) goes on until no probability moves by more than ``moves``."""
    now = dict(start)
    while True:
        shares = []
        for of_class in (lambda p: now[p], lambda p: 1 - now[p]):
            mass = {p: n * of_class(p) for p, n in patterns.items()}
            traits = []
            for t in range(len(next(iter(patterns)))):
                known = sum(m for p, m in mass.items() if p[t] is not None)
                traits.append({level: sum(m for p, m in mass.items() if p[t] == level) / known if known else 0.0 for level in {p[t] for p in patterns} - {None}})
            shares.append((sum(mass.values()), traits))
        after = {}
        for p in patterns:
            weights = []
            for total, traits in shares:
                for t, level in enumerate(p):
                    total *= 1.0 if level is None else traits[t][level]
                weights.append(total)
            after[p] = weights[0] / sum(weights) if sum(weights) else now[p]
        if max(abs(after[p] - now[p]) for p in patterns) <= moves:
            return after
        now = after


def score_links(venues: DataFrame, inspections: DataFrame) -> DataFrame:
    """Every distinct venue and establishment within 100 m with the probability that they are the same.

    Pairs are counted by their traits in Spark; the model is fitted to those counts, 27 at most."""
    pairs = _pairs(*_distinct_sides(venues, inspections))
    same = (business_id("venue_siret") == business_id("establishment_siret")).cast("int")
    pairs = pairs.withColumns({"names": _level("edits", 0, 3), "ids": same, "distance": _level("distance_m", 10, 30)})
    patterns = {tuple(r[t] for t in TRAITS): r["count"] for r in pairs.groupBy(*TRAITS).count().collect()}
    columns = ("meta_osm_id", "venue_name", "venue_siret", "establishment_name", "establishment_siret", "edits", "distance_m")
    if not patterns:
        return pairs.select(*columns, F.lit(0.0).alias("match_probability"))
    found = match_probabilities(patterns, {p: 0.9 if p[0] < 2 else 0.1 for p in patterns})
    name = lambda values: F.concat_ws(",", *(F.coalesce(v.cast("string"), F.lit("?")) for v in values))
    known = F.create_map(*(F.lit(x) for p, q in found.items() for x in (",".join("?" if v is None else str(v) for v in p), round(q, 3))))
    return pairs.select(*columns, known[name([F.col(t) for t in TRAITS])].alias("match_probability"))


def limit_accuracy(venues: DataFrame, inspections: DataFrame) -> DataFrame:
    """For each limit of distance and edits: how many establishments it links to the venue with their
    business id (``found``) and how many to another (``wrong``), with recall and precision.

    Only ids that venues of a single map id carry take part, so a head office's id tells nothing."""
    v, e = _distinct_sides(venues.where("meta_osm_id IS NOT NULL"), inspections)
    v, e = v.withColumn("_vid", business_id("venue_siret")), e.withColumn("_eid", business_id("establishment_siret"))
    telling = venues.where("meta_osm_id IS NOT NULL AND name IS NOT NULL").select("meta_osm_id", business_id("siret").alias("_id")).where("_id IS NOT NULL").groupBy("_id").agg(
        F.min("meta_osm_id").alias("low"), F.max("meta_osm_id").alias("high")).where("low = high").select("_id")
    v, e = v.join(telling, v["_vid"] == telling["_id"], "left_semi"), e.join(telling, e["_eid"] == telling["_id"], "left_semi")
    nearest = {f"_{d}": F.min(F.when(F.col("distance_m") <= d, F.col("edits"))) for d in DISTANCES_M}
    best = _pairs(v, e).groupBy("establishment_name", "establishment_siret", "geores_binary", (F.col("_vid") == F.col("_eid")).alias("same")).agg(
        *(c.alias(n) for n, c in nearest.items()))
    limits = [(d, n) for d in DISTANCES_M for n in EDITS]
    count = lambda same, d, n: F.count_if((F.col("same") == F.lit(same)) & (F.col(f"_{d}") <= n))
    counted = best.agg(*(count(same, d, n).alias(f"{kind}_{d}_{n}") for d, n in limits for kind, same in (("found", True), ("wrong", False))))
    rows = F.inline(F.array(*(F.struct(F.lit(d).alias("max_distance_m"), F.lit(n).alias("max_edits"), F.col(f"found_{d}_{n}").alias("found"), F.col(f"wrong_{d}_{n}").alias("wrong")) for d, n in limits)))
    return counted.select(rows).crossJoin(e.agg(F.count("*").alias("expected"))).select(
        "max_distance_m", "max_edits", "expected", "found", "wrong", (F.col("found") / F.nullif("expected", F.lit(0))).alias("recall"),
        (F.col("found") / F.nullif(F.col("found") + F.col("wrong"), F.lit(0))).alias("precision"))
