"""Budget, worklist, request, replay and mart jobs over the raw tables and logs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import budget as B
from ..operators import enrich as E
from ..operators import mart as M
from ..operators import staging as S
from ..sources.ledger import ask_once
from ..sources.logs import append_responses, ensure_response_log, read_log_table, upsert_payload_archive
from ..sources.tables import file_system, path_exists, read_log, read_logs, read_raw, spread, table_path
from ..session import run_folder
from .linkage import check_snapshots, links, write_table

DEFAULT_AS_OF = dt.date(2025, 1, 15)
DEFAULT_RUN_AT = dt.datetime(2025, 1, 15, 12, 0, 0)

PLACES_WORKLIST_COLUMNS = ("osm_ffs__name", "osm_ffs__meta_osm_id", "ea__adresse_2_ua", "ea__code_postal", "ea__com_name")
REVIEWS_WORKLIST_COLUMNS = ("osm_ffs__name", "osm_ffs__meta_geo_point_latitude", "osm_ffs__meta_geo_point_longitude",
                            "osm_ffs__meta_osm_id")
ID = "osm_ffs__meta_osm_id"


def _log(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_log(spark, table_path(root, f"{name}_log"))


def run_last_fetch_per_key(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per log and venue id fetched this month: the latest fetch time."""
    parts = [B.last_fetch_per_key(B.month_to_date(log, as_of)).select(F.lit(name).alias("log"), "meta_osm_id",
                                                                        "last_created_at")
             for name, log in read_logs(spark, root).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_places_remaining_quota(spark: SparkSession, root: str, limit: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many places lookups remain in this month's budget (one row)."""
    log = _log(spark, root, "places")
    limit = B.distinct_key_limit(log) if limit is None else limit
    return B.remaining_quota(log, as_of, limit).withColumnRenamed("keys", "keys_this_month")


def run_reviews_remaining_quota(spark: SparkSession, root: str, limit: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many reviews lookups remain this month under the halved budget (one row). The
    details half is counted from the search log too, so both halves are equal."""
    search = _log(spark, root, "search")
    limit = B.distinct_key_limit(search) if limit is None else limit
    both = B.split_quota(search, search, as_of, limit)
    return both.select("month_start", F.col("first_keys").alias("search_keys"), "remaining")


def places_worklist(spark: SparkSession, link_rows: DataFrame, places_log: DataFrame, limit: int | None, as_of) -> DataFrame:
    limit = B.default_limit(link_rows, ID) if limit is None else limit
    return B.worklist(link_rows, places_log, as_of, limit, ID, PLACES_WORKLIST_COLUMNS)


def reviews_worklist(spark: SparkSession, link_rows: DataFrame, search_log: DataFrame, limit: int | None, as_of) -> DataFrame:
    limit = B.default_limit(link_rows, ID) if limit is None else limit
    return B.worklist(link_rows, search_log, as_of, limit, ID, REVIEWS_WORKLIST_COLUMNS, halve=True)


def _links_once(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Links computed once and written under the shared checkpoint folder, so the several
    actions of a worklist job (limit, budget, rows) do not recompute the spatial join.
    (An eager ``checkpoint()`` would compute them twice: once to count, once to save.)"""
    return write_table(spark, links(spark, root), f"{run_folder(spark, job)}/links")


def run_places_worklist(spark: SparkSession, root: str, limit: int | None = None, as_of=DEFAULT_AS_OF,
                        log: DataFrame | None = None, link_rows: DataFrame | None = None) -> DataFrame:
    """Lowest-id linked venues not looked up at the places provider this month, within the
    remaining budget. ``link_rows`` takes finished links, ``log`` another log than that of
    ``root``, which is created if there is none."""
    log = read_log(spark, ensure_response_log(spark, table_path(root, "places_log"))) if log is None else log
    link_rows = _links_once(spark, root, "places_worklist") if link_rows is None else link_rows
    return places_worklist(spark, link_rows, log, limit, as_of)


def run_reviews_worklist(spark: SparkSession, root: str, limit: int | None = None, as_of=DEFAULT_AS_OF,
                         log: DataFrame | None = None, link_rows: DataFrame | None = None) -> DataFrame:
    """Lowest-id linked venues not searched at the reviews provider this month, within half
    the budget; ``log`` and ``link_rows`` as for the places worklist."""
    log = read_log(spark, ensure_response_log(spark, table_path(root, "search_log"))) if log is None else log
    link_rows = _links_once(spark, root, "reviews_worklist") if link_rows is None else link_rows
    return reviews_worklist(spark, link_rows, log, limit, as_of)


def run_places_request_bodies(spark: SparkSession, root: str, limit: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The text-search request body of each places worklist row."""
    return E.places_request_bodies(run_places_worklist(spark, root, limit, as_of))


def run_reviews_request_urls(spark: SparkSession, root: str, limit: int | None = None, as_of=DEFAULT_AS_OF,
                             base: str = E.DEFAULT_REVIEWS_BASE, key: str = E.DEFAULT_KEY) -> DataFrame:
    """The location search URL of each reviews worklist row."""
    return E.reviews_request_urls(run_reviews_worklist(spark, root, limit, as_of), base, key)


def run_details_request_urls(spark: SparkSession, root: str, base: str = E.DEFAULT_REVIEWS_BASE,
                             key: str = E.DEFAULT_KEY) -> DataFrame:
    """The details URL of each logged search whose first hit has a location id."""
    return E.details_request_urls(_log(spark, root, "search"), base, key)


def run_search_first_hits(spark: SparkSession, root: str) -> DataFrame:
    """The first hit's location id of each logged search."""
    return E.search_first_hits(_log(spark, root, "search"))


def run_stage_places(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rating, map link, rating count and display name per logged places response, written
    as the staged places table; returns the table."""
    target = f"{folder or run_folder(spark, 'stage_places')}/staged/places"
    return write_table(spark, S.stage_places(spread(_log(spark, root, "places"))), target)


def run_stage_details(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Name, web link, rating and review count per logged details response, written as the
    staged details table; returns the table."""
    target = f"{folder or run_folder(spark, 'stage_details')}/staged/details"
    return write_table(spark, S.stage_details(spread(_log(spark, root, "details"))), target)


def run_restaurant_mart(spark: SparkSession, root: str, folder: str | None = None, link_rows: DataFrame | None = None,
                        enforce_gate: bool = False) -> DataFrame:
    """Every link with the fields of every logged places and details response. Runs the quality
    checks (``enforce_gate`` blocks the writes when one fails), writes the staged places and details
    tables and the mart table; returns the mart. ``link_rows`` takes finished links."""
    folder = folder or run_folder(spark, "restaurant_mart")
    check_snapshots(spark, read_raw(spark, root, "venues"), read_raw(spark, root, "inspections"), folder, enforce_gate)
    link_rows = links(spark, root) if link_rows is None else link_rows
    places = run_stage_places(spark, root, folder)
    details = run_stage_details(spark, root, folder)
    return write_table(spark, M.restaurant_mart(link_rows, places, details), f"{folder}/mart")


def run_restaurant_mart_latest(spark: SparkSession, root: str, folder: str | None = None, link_rows: DataFrame | None = None,
                               enforce_gate: bool = False) -> DataFrame:
    """Every link once, with its venue's latest places and details fields; runs the quality checks,
    writes the mart table and returns it. Options as for the whole mart."""
    folder = folder or run_folder(spark, "restaurant_mart_latest")
    check_snapshots(spark, read_raw(spark, root, "venues"), read_raw(spark, root, "inspections"), folder, enforce_gate)
    link_rows = links(spark, root) if link_rows is None else link_rows
    mart = M.restaurant_mart_latest(link_rows, _log(spark, root, "places"), _log(spark, root, "details"),
                                    S.stage_places, S.stage_details)
    return write_table(spark, mart, f"{folder}/mart")


def run_places_lookup_replay(spark: SparkSession, root: str, limit: int | None = None, as_of=DEFAULT_AS_OF,
                             run_at=DEFAULT_RUN_AT, log_folder: str | None = None) -> DataFrame:
    """Offline places enrichment: the places worklist is answered from recorded responses
    and the answered rows are appended to a log; returns the appended rows.

    The appended batch goes to ``log_folder`` (a new folder under the checkpoint root by
    default) as one idempotent batch, and the latest payload per key is archived next to it."""
    folder = log_folder or run_folder(spark, "places_lookup")
    recorded = _log(spark, root, "places")
    work = run_places_worklist(spark, root, limit, as_of)
    rows = E.replay_places_lookup(work, recorded, run_at)
    log_path = ensure_response_log(spark, f"{folder}/places_log")
    appended = append_responses(spark, rows, log_path, batch_id=f"{run_at:%Y%m%dT%H%M%S}")
    upsert_payload_archive(spark, {"places": read_log_table(spark, log_path)}, f"{folder}/payloads")
    return appended


def run_reviews_lookup_replay(spark: SparkSession, root: str, limit: int | None = None, as_of=DEFAULT_AS_OF,
                              run_at=DEFAULT_RUN_AT, log_folder: str | None = None) -> DataFrame:
    """Offline chained reviews enrichment: searches and details answered from recorded
    responses, appended to a search log and a details log; returns the appended rows."""
    folder = log_folder or run_folder(spark, "reviews_lookup")
    work = run_reviews_worklist(spark, root, limit, as_of)
    rows = E.replay_reviews_lookup(work, _log(spark, root, "search"), _log(spark, root, "details"), run_at)
    batch = f"{run_at:%Y%m%dT%H%M%S}"
    out = None
    for name in ("search", "details"):
        path = ensure_response_log(spark, f"{folder}/{name}_log")
        appended = append_responses(spark, rows.where(F.col("log") == name).drop("log"), path, batch_id=batch)
        part = appended.select(F.lit(name).alias("log"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def _lookup_log(spark: SparkSession, root: str, folder: str, name: str) -> str:
    """The log that a lookup both reads and appends to. A new one starts with the rows of ``root``,
    so that venues looked up before are not paid for again."""
    path = f"{folder}/{name}_log"
    if not path_exists(spark, f"{path}/batch=start/_SUCCESS"):
        append_responses(spark, _log(spark, root, name), path, batch_id="start")
    return path


class LookupRun:
    """One run of a lookup, with its requests and answers in a folder of its own.

    The requests are written before the first is made, and answers are saved as they come in. If the run
    stops, the next one with the same ``folder`` goes on with it: it makes the requests still open and
    appends all answers to their logs, before any new worklist is drawn up."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        fs, runs = file_system(spark, f"{folder}/runs")
        earlier = sorted(f.getPath().getName() for f in fs.listStatus(runs)) if fs.exists(runs) else []
        stopped = [name for name in earlier if not path_exists(spark, f"{folder}/runs/{name}/finished")]
        self.name = stopped[0] if stopped else f"{len(earlier) + 1:06d}"
        self.folder = f"{folder}/runs/{self.name}"

    def ask(self, name: str, requests: Callable[[], DataFrame], request_col: str, fetch, pause_s: float, partitions: int, log_path: str) -> DataFrame:
        """Write ``requests()`` unless this run has them already, ask for what is open, and append the
        successful answers to the log as one batch; returns the appended rows."""
        path = f"{self.folder}/{name}_requests"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            write_table(self.spark, requests(), path)
        answers = ask_once(self.spark.read.parquet(path), request_col, fetch, f"{self.folder}/{name}_answers", pause_s, partitions)
        return append_responses(self.spark, E.successful(answers).select("meta_osm_id", "response", "created_at"), log_path, batch_id=self.name)

    def finish(self) -> None:
        fs, path = file_system(self.spark, f"{self.folder}/finished")
        fs.create(path).close()


def places_enrichment(spark: SparkSession, root: str, fetch, limit: int | None = None, as_of=DEFAULT_AS_OF,
                      log_folder: str | None = None, partitions: int = 8, pause_s: float = 0.1,
                      link_rows: DataFrame | None = None) -> DataFrame:
    """Look up each places worklist venue with ``fetch`` (request body -> (status, body)), append
    the successful answers to the places log in ``log_folder`` and archive the latest payloads;
    returns the appended rows.

    A later run with the same folder goes on where this one ended, after a stop too (see
    :class:`LookupRun`)."""
    folder = log_folder or run_folder(spark, "places_enrichment")
    log_path = _lookup_log(spark, root, folder, "places")
    run = LookupRun(spark, f"{folder}/places")
    requests = lambda: E.places_request_bodies(run_places_worklist(spark, root, limit, as_of, read_log_table(spark, log_path), link_rows))
    appended = run.ask("places", requests, "body", fetch, pause_s, partitions, log_path)
    upsert_payload_archive(spark, {"places": appended}, f"{folder}/payloads")
    run.finish()
    return appended


def reviews_enrichment(spark: SparkSession, root: str, search_fetch, details_fetch, limit: int | None = None,
                       as_of=DEFAULT_AS_OF, log_folder: str | None = None, partitions: int = 8,
                       pause_s: float = 0.02, link_rows: DataFrame | None = None) -> DataFrame:
    """Search each reviews worklist venue with ``search_fetch``, then fetch the details of
    the first hit of that same search with ``details_fetch``; both answers are appended to
    their logs under the venue id and archived. Returns the appended rows with their log name.
    A stopped run is resumed as for places; its searches get their details then."""
    folder = log_folder or run_folder(spark, "reviews_enrichment")
    search_path, details_path = (_lookup_log(spark, root, folder, name) for name in ("search", "details"))
    run = LookupRun(spark, f"{folder}/reviews")
    urls = lambda: E.reviews_request_urls(run_reviews_worklist(spark, root, limit, as_of, read_log_table(spark, search_path), link_rows))
    logged = run.ask("search", urls, "search_url", search_fetch, pause_s, partitions, search_path)
    logged_details = run.ask("details", lambda: E.details_request_urls(logged), "details_url", details_fetch, pause_s, partitions, details_path)
    upsert_payload_archive(spark, {"search": logged, "details": logged_details}, f"{folder}/payloads")
    run.finish()
    return logged.select(F.lit("search").alias("log"), "*").unionByName(
        logged_details.select(F.lit("details").alias("log"), "*"))
