"""A month of daily lookups, played before any request is paid for."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ntz_literal
from ..operators import budget as B
from ..operators import enrich as E
from ..session import run_folder
from ..sources.logs import append_responses, ensure_response_log, read_log_table, upsert_payload_archive
from ..sources.tables import path_exists, read_log, table_path
from .enrichment import ID, PLACES_WORKLIST_COLUMNS, REVIEWS_WORKLIST_COLUMNS, places_worklist, reviews_worklist
from .linkage import links, write_table

#: Takes a provider ("places", "search" or "details"), a day and requests (``meta_osm_id``, ``request``);
#: returns their ``meta_osm_id``, ``status`` and ``response``.
Answer = Callable[[str, dt.date, DataFrame], DataFrame]


def _written(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _queue(spark: SparkSession, link_rows: DataFrame, log: DataFrame, month: dt.date, path: str) -> DataFrame:
    """The link rows to be looked up when the month begins, with their place in the order in which worklists
    take them. Sorted by it, the rows of one day are read without the others."""
    if not _written(spark, path):
        rows = B.exclude_processed(link_rows, B.keys_this_month(log, month), ID)
        write_table(spark, B.ranked(rows, ID, "_place").repartitionByRange("_place").sortWithinPartitions("_place"), path)
    return spark.read.parquet(path)


def _within_reach(queue: DataFrame, work: DataFrame | None, last: int | None, remaining: float) -> DataFrame:
    """The rows that a worklist can take when ``remaining`` lookups are left: those of the last one,
    ``work``, of which some were refused, and so many of the rows behind ``last``, the highest id requested.

    Every refused row is still within the budget, since only answers to other rows of its worklist
    reduced it. So no earlier worklist left a row behind."""
    if work is None:
        return queue.where(F.col("_place") <= remaining).drop("_place")
    behind = queue.where(F.col(ID).isNotNull() if last is None else F.col(ID) > last)
    first = behind.agg(F.min("_place")).first()[0]
    again = work.select(*[c for c in queue.columns if c != "_place"])
    return again if first is None else again.union(behind.where(F.col("_place") < first + remaining).drop("_place"))


def lookup_month(spark: SparkSession, root: str, answer: Answer, month: dt.date, folder: str | None = None, link_rows: DataFrame | None = None) -> DataFrame:
    """How far the monthly budgets reach: one row per provider and day with requests.

    Every day at noon both worklists are drawn up from the logs as earlier days left them, ``answer``
    replies, and successful replies are appended. Answered searches with a hit are followed by their
    details. The logs begin with those of ``root``. Played again with the same ``folder``, the month goes
    on after the last batch of requests that was answered. A provider without a request on one day has
    none for the rest of the month, as neither its budget nor its worklist changes.

    The providers share no log and no budget, so their months are played side by side: ``answer`` is
    called from two threads."""
    folder = folder or run_folder(spark, "lookup_month")
    link_rows = write_table(spark, links(spark, root), f"{folder}/links") if link_rows is None else link_rows
    limit = B.default_limit(link_rows, ID)
    worklists = {"places": (places_worklist, PLACES_WORKLIST_COLUMNS, E.places_request_bodies, "body", "places", limit),
                 "reviews": (reviews_worklist, REVIEWS_WORKLIST_COLUMNS, E.reviews_request_urls, "search_url", "search", limit / 2)}

    def replied(log: str, day: dt.date, requests: DataFrame) -> DataFrame:
        """The replies of one day, made once."""
        path = f"{folder}/replies/{log}/{day}"
        if not _written(spark, path):
            return write_table(spark, answer(log, day, requests), path)
        return spark.read.parquet(path)

    def logged(log: str, day: dt.date, replies: DataFrame) -> DataFrame:
        at = ntz_literal(dt.datetime.combine(day, dt.time(12)))
        rows = E.successful(replies).select("meta_osm_id", "response", at.alias("created_at"))
        return append_responses(spark, rows, f"{folder}/{log}_log", batch_id=day.isoformat(), settled=True)

    def played(provider: str) -> list[tuple]:
        worklist, columns, build, request, log, budget = worklists[provider]
        new = ensure_response_log(spark, f"{folder}/{log}_log")
        before = read_log(spark, table_path(root, f"{log}_log"))
        queue = _queue(spark, link_rows.select(*columns), before, month, f"{folder}/queue/{log}")
        keys = B.keys_this_month(before, month).count()
        rows, work, last = [], None, None
        for day in (month.replace(day=d) for d in range(1, calendar.monthrange(month.year, month.month)[1] + 1)):
            path = f"{folder}/worklists/{log}/{day}"
            if not _written(spark, path):
                open_rows = _within_reach(queue, work, last, max(0.0, budget - keys))
                write_table(spark, worklist(spark, open_rows, before.union(read_log_table(spark, new)), limit, day), path)
            work = spark.read.parquet(path)
            # A refused venue may come alone after higher ids were answered.
            last = max((i for i in (last, work.agg(F.max(ID)).first()[0]) if i is not None), default=None)
            requests = build(work).withColumnRenamed(request, "request")
            n = requests.count()
            if not n:
                break
            found = logged(log, day, replied(log, day, requests))
            if provider == "reviews":
                details = E.details_request_urls(found).select("meta_osm_id", F.col("details_url").alias("request"))
                logged("details", day, replied("details", day, details))
            # No worklist has an id that was logged this month, so every answered one is new.
            answered, fresh = found.agg(F.count("*"), F.count_distinct("meta_osm_id")).first()
            keys += fresh
            rows.append((provider, day, n, answered, keys, max(0.0, float(budget - keys))))
        return rows

    with ThreadPoolExecutor(len(worklists)) as pool:
        months = [pool.submit(inheritable_thread_target(spark)(played), provider) for provider in worklists]
        rows = [row for played_month in months for row in played_month.result()]
    made = {log: read_log_table(spark, ensure_response_log(spark, f"{folder}/{log}_log")) for log in ("places", "search", "details")}
    upsert_payload_archive(spark, made, f"{folder}/payloads")
    return spark.createDataFrame(rows, "provider string, run_date date, requests bigint, answered bigint, keys_this_month bigint, remaining double")
