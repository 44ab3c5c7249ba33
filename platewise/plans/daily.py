"""The daily chain: load, gate, stage, link, budgeted lookups and mart, resumable.

Every step writes its output under one workspace folder and is skipped on a rerun when that
output was committed (Spark writes ``_SUCCESS`` when a job commits). Worklists are written
before any lookup, and each lookup batch is written under a batch id derived from the run
date, so resuming a stopped run neither picks different venues nor appends a batch twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ntz_literal
from ..operators import enrich as E
from ..operators import linkage as L
from ..operators import mart as M
from ..operators import quality as Q
from ..operators import staging as S
from ..session import run_folder
from ..sources import logs as LG
from ..sources import snapshots as SN
from ..sources.ledger import ask_once
from ..sources.tables import path_exists, read_logs, scan_snapshot, table_path
from .enrichment import places_worklist, reviews_worklist

Fetch = Callable[[str], tuple[int, str]]


class DailyRefresh:
    """One run of the daily chain for ``run_date`` in ``workspace``.

    ``places_fetch`` / ``search_fetch`` / ``details_fetch`` call the outside providers; when
    they are None the providers are replaced by recorded responses (``recorded`` logs)."""

    def __init__(self, spark: SparkSession, workspace: str, run_date: dt.date, *, limit: int | None = None,
                 enforce_gate: bool = True, places_fetch: Fetch | None = None, search_fetch: Fetch | None = None,
                 details_fetch: Fetch | None = None, recorded: dict[str, DataFrame] | None = None,
                 lookup_partitions: int = 8, run_at: dt.datetime | None = None):
        self.spark, self.ws, self.run_date = spark, workspace.rstrip("/"), run_date
        self.limit, self.enforce_gate = limit, enforce_gate
        self.places_fetch, self.search_fetch, self.details_fetch = places_fetch, search_fetch, details_fetch
        self.recorded = recorded or {}
        self.lookup_partitions = lookup_partitions
        self.run_at = run_at or dt.datetime.combine(run_date, dt.time(18, 0))
        self.batch = f"{run_date:%Y%m%d}"
        self.steps: list[tuple[str, str, int | None, str]] = []

    # -- helpers ---------------------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.ws, *parts])

    def day(self, *parts: str) -> str:
        """A path of this run date alone. Logs and archives are shared by all days."""
        return self.path("days", self.batch, *parts)

    def _done(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def _step(self, name: str, path: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` to ``path`` unless a committed copy exists; read it back."""
        status = "skipped"
        if not self._done(path):
            build().write.mode("overwrite").parquet(path)
            status = "done"
        out = self.spark.read.parquet(path)
        self.steps.append((name, status, out.count(), path))
        return out

    def log_path(self, name: str) -> str:
        return self.path("logs", f"{name}_log")

    def _append(self, name: str, rows: DataFrame) -> None:
        target = f"{self.log_path(name)}/batch={self.batch}"
        status = "skipped"
        if not self._done(target):
            LG.append_responses(self.spark, rows, self.log_path(name), batch_id=self.batch)
            status = "done"
        self.steps.append((f"append_{name}", status, self.spark.read.parquet(target).count(), target))

    def _lookup(self, name: str, requests: DataFrame, request_col: str, fetch: Fetch | None, recorded: DataFrame) -> DataFrame:
        if fetch is not None:
            answers = ask_once(requests, request_col, fetch, self.day("answers", name), partitions=self.lookup_partitions)
        else:
            answers = E.answer_from_recorded(requests.select("meta_osm_id"), E.recorded_answers(recorded))
        return E.successful(answers).select("meta_osm_id", "response", ntz_literal(self.run_at).alias("created_at"))

    # -- the chain ---------------------------------------------------------------------------
    def load(self, venues: DataFrame, inspections: DataFrame) -> tuple[DataFrame, DataFrame]:
        raw = {}
        for name, snapshot in (("venues", venues), ("inspections", inspections)):
            raw_path = self.day("raw", name)
            if not self._done(SN.snapshot_path(self.path("archive", name), self.run_date)) or not self._done(raw_path):
                SN.load_snapshot(self.spark, snapshot, name, self.path("archive", name), raw_path, self.run_date)
                status = "done"
            else:
                status = "skipped"
            raw[name] = self.spark.read.parquet(raw_path)
            self.steps.append((f"load_{name}", status, raw[name].count(), raw_path))
        return raw["venues"], raw["inspections"]

    def gate(self, venues: DataFrame, inspections: DataFrame) -> bool:
        rows = Q.quality_gate(Q.quality_report(venues, inspections), enforce=False)
        Q.report_frame(self.spark, rows).write.mode("overwrite").parquet(self.day("quality_report"))
        passed = all(r["passed"] for r in rows)
        self.steps.append(("quality_gate", "passed" if passed else "failed", sum(1 for r in rows if not r["passed"]),
                           self.day("quality_report")))
        return passed

    def seed_logs(self, logs: dict[str, DataFrame]) -> None:
        """Start the workspace logs from existing logs (one batch each, written once)."""
        for name, log in logs.items():
            target = f"{self.log_path(name)}/batch=seed"
            if not self._done(target):
                LG.append_responses(self.spark, log, self.log_path(name), batch_id="seed", settled=True)
            else:
                LG.ensure_response_log(self.spark, self.log_path(name))

    def run(self, venues: DataFrame, inspections: DataFrame) -> DataFrame:
        raw_v, raw_i = self.load(venues, inspections)
        if not self.gate(raw_v, raw_i) and self.enforce_gate:
            self.steps.append(("staging", "blocked", None, ""))
            return self.summary()
        staged_v = self._step("stage_venues", self.day("staged", "venues"), lambda: S.stage_venues(raw_v))
        staged_i = self._step("stage_inspections", self.day("staged", "inspections"), lambda: S.stage_inspections(raw_i))
        links = self._step("links", self.day("links"), lambda: L.link_inspections(
            S.prepare_venues(staged_v), S.prepare_inspections(staged_i)))

        for name in ("places", "search", "details"):
            LG.ensure_response_log(self.spark, self.log_path(name))
        logs = {name: LG.read_log_table(self.spark, self.log_path(name)) for name in ("places", "search", "details")}

        pw = self._step("places_worklist", self.day("worklists", "places"),
                        lambda: places_worklist(self.spark, links, logs["places"], self.limit, self.run_date))
        bodies = E.places_request_bodies(pw)
        self._append("places", self._lookup("places", bodies, "body", self.places_fetch, self.recorded.get("places", logs["places"])))

        rw = self._step("reviews_worklist", self.day("worklists", "reviews"),
                        lambda: reviews_worklist(self.spark, links, logs["search"], self.limit, self.run_date))
        urls = E.reviews_request_urls(rw)
        self._append("search", self._lookup("search", urls, "search_url", self.search_fetch, self.recorded.get("search", logs["search"])))
        searched = self.spark.read.parquet(f"{self.log_path('search')}/batch={self.batch}")
        detail_requests = E.details_request_urls(searched)
        if self.details_fetch is not None:
            details = self._lookup("details", detail_requests, "details_url", self.details_fetch, logs["details"])
        else:
            recorded = E.recorded_details(self.recorded.get("details", logs["details"]))
            hits = E.search_first_hits(searched).where(F.col("location_id").isNotNull())
            details = hits.join(recorded, ["meta_osm_id", "location_id"]).select(
                "meta_osm_id", "response", ntz_literal(self.run_at).alias("created_at"))
        self._append("details", details)

        logs = {name: LG.read_log_table(self.spark, self.log_path(name)) for name in ("places", "search", "details")}
        LG.upsert_payload_archive(self.spark, logs, self.path("payloads"))
        places = self._step("stage_places", self.day("staged", "places"), lambda: S.stage_places(logs["places"]))
        details_staged = self._step("stage_details", self.day("staged", "details"), lambda: S.stage_details(logs["details"]))
        self._step("mart", self.day("mart"), lambda: M.restaurant_mart(links, places, details_staged))
        return self.summary()

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame(self.steps, "step string, status string, rows bigint, path string")


def run_daily_refresh(spark: SparkSession, root: str, run_date=dt.date(2025, 1, 15), workspace: str | None = None,
                      enforce_gate: bool = False, limit: int | None = None) -> DataFrame:
    """The whole daily chain over the tables of ``root``, with the providers replaced by the
    recorded responses of its logs. Returns one row per step (step, status, rows, path);
    calling it again with the same ``workspace`` resumes and skips committed steps."""
    ws = workspace or run_folder(spark, "daily_refresh")
    logs = read_logs(spark, root)
    job = DailyRefresh(spark, ws, run_date, limit=limit, enforce_gate=enforce_gate, recorded=logs)
    job.seed_logs(logs)
    return job.run(scan_snapshot(spark, table_path(root, "venues")), scan_snapshot(spark, table_path(root, "inspections")))
