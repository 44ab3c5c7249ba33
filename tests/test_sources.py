import datetime as dt
import os

import pytest

from platewise.operators import quality as Q
from platewise.plans.daily import DailyRefresh
from platewise.schemas import LOG_SCHEMA
from platewise.sources import logs as LG
from platewise.sources import snapshots as SN
from platewise.sources.tables import MissingColumnsError
from platewise.streaming import logs as SL

from .fixtures import LOG_ROWS, log, raw_tables


def test_snapshot_load_is_idempotent_and_restorable(spark, scratch):
    venues, inspections = raw_tables(spark)
    archive, raw = f"{scratch}/archive", f"{scratch}/raw"
    first = SN.load_snapshot(spark, inspections, "inspections", archive, raw, "2025-01-15").collect()
    again = SN.load_snapshot(spark, inspections, "inspections", archive, raw, "2025-01-15").collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again)) and len(first) == 17
    SN.load_snapshot(spark, inspections.limit(0), "inspections", archive, raw, "2025-01-16")
    assert spark.read.parquet(raw).count() == 0
    restored = SN.restore_snapshot(spark, "inspections", archive, raw, "2025-01-15")
    assert restored.count() == 17
    assert spark.read.parquet(SN.snapshot_path(archive, "2025-01-15")).count() == 17
    with pytest.raises(MissingColumnsError):
        SN.load_snapshot(spark, inspections.drop("geores"), "inspections", archive, f"{scratch}/other", "2025-01-17")
    assert not os.path.exists(f"{scratch}/other")


def test_quality_checks(spark):
    venues, inspections = raw_tables(spark)
    rows = {(r.table, r.check): r for r in Q.quality_report(venues, inspections).collect()}
    assert rows[("venues", "row_count")].failures == 155_000 - 12
    assert rows[("venues", "between")].passed and rows[("venues", "point_type")].passed
    assert rows[("inspections", "length")].passed and rows[("inspections", "point_type")].passed
    small = (Q.Check("row_count", minimum=12), Q.Check("between", "stars", low=0, high=5))
    bad = spark.createDataFrame([("-1",), ("5",), ("x",), (None,), (" 5.5",)], "stars string")
    report = {r.check: r for r in Q.run_checks(bad, "venues", small).collect()}
    assert report["between"].failures == 2 and not report["between"].passed
    missing = Q.run_checks(bad, "venues", (Q.Check("point_type", "meta_geo_point"),)).first()
    assert missing.failures is None and missing.passed is False
    with pytest.raises(Q.QualityGateError):
        Q.quality_gate(Q.quality_report(venues, inspections))


def test_blocking_gate_stops_before_staging(spark, scratch):
    venues, inspections = raw_tables(spark)
    job = DailyRefresh(spark, scratch, dt.date(2024, 12, 15), enforce_gate=True)
    steps = {r.step: r.status for r in job.run(venues, inspections).collect()}
    assert steps["quality_gate"] == "failed" and steps["staging"] == "blocked"
    assert not os.path.exists(f"{scratch}/staged") and not os.path.exists(f"{scratch}/links")


def test_daily_chain_resumes_without_duplicates(spark, scratch):
    venues, inspections = raw_tables(spark)
    logs = {n: log(spark, n) for n in ("places", "search", "details")}
    first = DailyRefresh(spark, scratch, dt.date(2024, 12, 15), limit=6, enforce_gate=False, recorded=logs)
    first.seed_logs(logs)
    steps = {r.step: r for r in first.run(venues, inspections).collect()}
    assert steps["links"].rows == 8 and steps["mart"].status == "done"
    again = DailyRefresh(spark, scratch, dt.date(2024, 12, 15), limit=6, enforce_gate=False, recorded=logs)
    steps2 = {r.step: r for r in again.run(venues, inspections).collect()}
    assert steps2["links"].status == "skipped" and steps2["append_places"].status == "skipped"
    assert steps2["append_places"].rows == steps["append_places"].rows


def test_append_refuses_nulls(spark, scratch):
    rows = spark.createDataFrame([(1, "{}", None)], "meta_osm_id long, response string, created_at timestamp_ntz")
    with pytest.raises(LG.NullFieldError):
        LG.append_responses(spark, rows, f"{scratch}/log")
    assert not os.path.exists(f"{scratch}/log")
    assert LG.append_responses(spark, log(spark, "places"), f"{scratch}/log", batch_id="b1").count() == 3
    # Re-appending the same batch replaces it instead of adding its rows twice.
    LG.append_responses(spark, log(spark, "places"), f"{scratch}/log", batch_id="b1")
    assert LG.read_log_table(spark, f"{scratch}/log").count() == 3


def test_payload_archive_upsert(spark, scratch):
    logs = {n: log(spark, n) for n in ("places", "search", "details")}
    first = LG.upsert_payload_archive(spark, logs, f"{scratch}/arch").collect()
    again = LG.upsert_payload_archive(spark, logs, f"{scratch}/arch").collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again)) and len(first) == 5
    places = {r.meta_osm_id: r for r in first if r.log == "places"}
    assert places[1].created_at == dt.datetime(2024, 12, 1)


def test_payload_archive_is_smaller_than_its_text(spark, scratch):
    text = '{"places":[{"rating":4.5}]}' * 2000
    rows = spark.createDataFrame([(i, text, dt.datetime(2025, 1, 1)) for i in range(40)], "meta_osm_id long, response string, created_at timestamp_ntz")
    got = LG.upsert_payload_archive(spark, {"places": rows}, f"{scratch}/arch").collect()
    size = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(f"{scratch}/arch") for f in files)
    assert len(got) == 40 and {r.response for r in got} == {text} and size < 40 * len(text) / 10


def test_stream_archive_matches_batch_across_restarts(spark, scratch):
    rows = [(n, i, dt.datetime.fromisoformat(t), r) for n, i, t, r in LOG_ROWS]
    # Late arrival: the newest places row of venue 1 comes first, an older one after it.
    order = [1, 0, 2, 3, 4, 5, 6, 7, 1]
    for k, idx in enumerate(order):
        n, i, t, r = rows[idx]
        spark.createDataFrame([(i, r, t)], LOG_SCHEMA).write.parquet(f"{scratch}/src/{n}/part{k:02d}")
    target, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def streams():
        return {n: SL.log_stream(spark, f"{scratch}/src/{n}/*", files_per_batch=1) for n in ("places", "search", "details")}

    SL.start_payload_archive(spark, streams(), target, ckpt).awaitTermination()
    spark.createDataFrame([(2, '{"later":1}', dt.datetime(2025, 1, 2))], LOG_SCHEMA).write.parquet(f"{scratch}/src/places/part99")
    SL.start_payload_archive(spark, streams(), target, ckpt).awaitTermination()
    got = sorted(map(tuple, SL.read_payload_archive(spark, target).collect()))
    logs = {n: spark.read.parquet(f"{scratch}/src/{n}/*") for n in ("places", "search", "details")}
    expected = sorted(map(tuple, LG.latest_payloads(logs).collect()))
    assert got == expected and len(got) == 5

    SL.start_monthly_usage(spark, streams(), f"{scratch}/usage", f"{scratch}/uckpt").awaitTermination()
    usage = {(r.log, r.month_start): (r.distinct_keys, r.log_rows) for r in SL.read_monthly_usage(spark, f"{scratch}/usage").collect()}
    assert usage[("places", dt.datetime(2024, 11, 1))] == (2, 2)
    assert usage[("places", dt.datetime(2024, 12, 1))] == (1, 2)
    assert usage[("places", dt.datetime(2025, 1, 1))] == (1, 1)


def test_materialize_table_and_view(spark, scratch):
    from platewise.sources.catalog import materialize_table, materialize_view

    df = log(spark, "places")
    table = materialize_table(df, "staging", "places_log_copy", f"{scratch}/places")
    assert table.count() == 3 and spark.table("staging.places_log_copy").count() == 3
    materialize_table(df.limit(1), "staging", "places_log_copy", f"{scratch}/places")
    assert spark.table("staging.places_log_copy").count() == 1
    view = materialize_view(df.where("meta_osm_id = 1"), "places_of_one")
    assert view.count() == 2 and spark.sql("SELECT count(*) FROM places_of_one").first()[0] == 2


def test_stream_jobs_read_a_log_of_one_file_or_of_several(spark, scratch):
    from platewise.plans import streams

    places = spark.createDataFrame([(i % 3, "{}", dt.datetime(2024, 12, 1 + i)) for i in range(6)], LOG_SCHEMA)
    places.repartition(3).write.parquet(f"{scratch}/places_log.parquet")
    log(spark, "details").write.parquet(f"{scratch}/details_log.parquet")
    log(spark, "search").coalesce(1).write.parquet(f"{scratch}/parts")
    (part,) = (name for name in os.listdir(f"{scratch}/parts") if name.endswith(".parquet"))
    os.link(f"{scratch}/parts/{part}", f"{scratch}/search_log.parquet")
    usage = {(r.log, r.month_start): (r.distinct_keys, r.log_rows) for r in streams.run_stream_monthly_usage(spark, scratch).collect()}
    assert usage["places", dt.datetime(2024, 12, 1)] == (3, 6) and {name for name, _ in usage} == {"places", "search", "details"}
    assert sum(rows for (name, _), (_, rows) in usage.items() if name == "search") == log(spark, "search").count()
    archive = streams.run_stream_payload_archive(spark, scratch)
    assert archive.where("log = 'places'").count() == 3 and archive.select("log").distinct().count() == 3
