"""Budgeted enrichment at the places and reviews providers.

Requests are built as native expressions from the worklists. Two providers are
supported:

* a caller-supplied ``fetch(request) -> (status, body)`` function, called from
  ``mapInPandas`` with a pause between calls in each task (for real HTTP lookups);
* recorded responses given as a DataFrame, answered by a join (for offline replays and
  tests), so no response table ever passes through the driver.

Only HTTP 200 answers become log rows. A failed search yields no details request: details
are never taken from another venue's search.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import ntz_literal
from ..functions.json import first_hit_id, json_scalar
from ..functions.requests import location_details_url, location_search_url, text_query_body
from .mart import latest_per_key

DEFAULT_REVIEWS_BASE = "https://api.reviews.example/api/v1"
DEFAULT_KEY = "KEY"

ANSWER_SCHEMA = T.StructType([
    T.StructField("meta_osm_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("response", T.StringType()),
])


def places_request_bodies(worklist: DataFrame) -> DataFrame:
    """``(meta_osm_id, body)`` per worklist row with an id: the text-search request body."""
    return worklist.where(F.col("osm_ffs__meta_osm_id").isNotNull()).select(
        F.col("osm_ffs__meta_osm_id").alias("meta_osm_id"),
        text_query_body("osm_ffs__name", "ea__adresse_2_ua", "ea__code_postal", "ea__com_name").alias("body"),
    )


def reviews_request_urls(worklist: DataFrame, base: str = DEFAULT_REVIEWS_BASE, key: str = DEFAULT_KEY) -> DataFrame:
    """``(meta_osm_id, search_url)`` per worklist row with an id and a name."""
    rows = worklist.where(F.col("osm_ffs__meta_osm_id").isNotNull() & F.col("osm_ffs__name").isNotNull())
    return rows.select(
        F.col("osm_ffs__meta_osm_id").alias("meta_osm_id"),
        location_search_url(base, key, F.col("osm_ffs__name"), F.col("osm_ffs__meta_geo_point_latitude"),
                            F.col("osm_ffs__meta_geo_point_longitude")).alias("search_url"),
    )


def search_first_hits(search_log: DataFrame) -> DataFrame:
    """``(meta_osm_id, created_at, location_id)`` per search log row."""
    return search_log.select("meta_osm_id", "created_at", first_hit_id("response").alias("location_id"))


def details_request_urls(search_log: DataFrame, base: str = DEFAULT_REVIEWS_BASE, key: str = DEFAULT_KEY) -> DataFrame:
    """Details URL per logged search whose first hit has a location id."""
    hits = search_first_hits(search_log).where(F.col("location_id").isNotNull())
    return hits.select("meta_osm_id", "created_at", location_details_url(base, key, F.col("location_id")).alias("details_url"))


def successful(answers: DataFrame) -> DataFrame:
    """Answers with HTTP status 200 (an empty 200 body is kept)."""
    return answers.where(F.col("status") == 200)


def call_provider(requests: DataFrame, request_col: str, fetch: Callable[[str], tuple[int, str]],
                  pause_s: float = 0.1, partitions: int | None = None) -> DataFrame:
    """Call ``fetch`` once per request row, from Python tasks, pausing ``pause_s`` after
    each call; returns ``(meta_osm_id, status, response)``. With ``n`` partitions the overall
    rate is at most ``n / pause_s`` calls per second. Tasks may be retried, so write the
    answers once and read them back before using them."""
    rows = requests.select(F.col("meta_osm_id").cast("bigint"), F.col(request_col).alias("request"))
    if partitions:
        rows = rows.repartition(partitions)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            statuses, bodies = [], []
            for req in pdf["request"]:
                status, body = fetch(req)
                statuses.append(int(status))
                bodies.append(body)
                if pause_s:
                    time.sleep(pause_s)
            yield pd.DataFrame({"meta_osm_id": pdf["meta_osm_id"], "status": statuses, "response": bodies})

    return rows.mapInPandas(run, ANSWER_SCHEMA)


def recorded_answers(log: DataFrame) -> DataFrame:
    """A stand-in provider built from a response log: for venue id ``k`` it answers 200 with
    ``k``'s latest logged response; ids without a row are not answered (non-200)."""
    return latest_per_key(log.select("meta_osm_id", "response", "created_at")).select(
        "meta_osm_id", F.lit(200).alias("status"), "response")


def answer_from_recorded(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Answer each request row (repeats included) from recorded answers by venue id."""
    return requests.join(answers, "meta_osm_id", "left").select(
        "meta_osm_id", F.coalesce(F.col("status"), F.lit(404)).alias("status"), "response")


def replay_places_lookup(worklist: DataFrame, places_log: DataFrame, run_at) -> DataFrame:
    """Log rows appended by a places lookup answered from recorded responses."""
    requests = places_request_bodies(worklist)
    answered = successful(answer_from_recorded(requests, recorded_answers(places_log)))
    return answered.select("meta_osm_id", "response", ntz_literal(run_at).alias("created_at"))


def recorded_details(details_log: DataFrame) -> DataFrame:
    """Details answers keyed by (venue id, location id): the latest response of that venue
    whose ``$.location_id`` is that id."""
    keyed = details_log.select("meta_osm_id", json_scalar("response", "$.location_id").alias("location_id"),
                               "response", "created_at").where(F.col("location_id").isNotNull())
    best = F.max_by(F.col("response"), F.struct("created_at", "response"))
    return keyed.groupBy("meta_osm_id", "location_id").agg(best.alias("response"))


def replay_reviews_lookup(worklist: DataFrame, search_log: DataFrame, details_log: DataFrame, run_at) -> DataFrame:
    """Log rows ``(log, meta_osm_id, response, created_at)`` appended by the chained reviews
    lookup answered from recorded responses: a search per worklist row, then details of the
    first hit of that same search."""
    at = ntz_literal(run_at)
    requests = worklist.where(F.col("osm_ffs__meta_osm_id").isNotNull()).select(
        F.col("osm_ffs__meta_osm_id").alias("meta_osm_id"))
    searches = successful(answer_from_recorded(requests, recorded_answers(search_log))).select(
        "meta_osm_id", "response")
    with_hit = searches.withColumn("location_id", first_hit_id("response")).where(F.col("location_id").isNotNull())
    details = with_hit.select("meta_osm_id", "location_id").join(
        recorded_details(details_log), ["meta_osm_id", "location_id"], "inner")
    return searches.select(F.lit("search").alias("log"), "meta_osm_id", "response", at.alias("created_at")).unionByName(
        details.select(F.lit("details").alias("log"), "meta_osm_id", "response", at.alias("created_at")))
