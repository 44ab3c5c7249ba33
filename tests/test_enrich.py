import datetime as dt
import json

from platewise.operators import enrich as E
from platewise.schemas import LOG_SCHEMA

from .fixtures import log


def test_call_provider_keeps_successes_only(spark):
    # A made-up provider: venue 2 fails, the others answer with their request echoed.
    def fetch(body):
        query = json.loads(body)["textQuery"]
        return (500, "") if "Deux" in query else (200, json.dumps({"places": [{"displayName": {"text": query}}]}))

    worklist = spark.createDataFrame(
        [("Chez A", 1, "1 RUE X", "75001", "Paris"), ("Aux Deux", 2, None, None, None), ("Chez A", 1, "1 RUE X", "75001", "Paris"),
         ("Sans id", None, None, None, None)],
        "osm_ffs__name string, osm_ffs__meta_osm_id long, ea__adresse_2_ua string, ea__code_postal string, ea__com_name string")
    bodies = E.places_request_bodies(worklist)
    answers = E.call_provider(bodies, "body", fetch, pause_s=0.0, partitions=2).collect()
    assert sorted((a.meta_osm_id, a.status) for a in answers) == [(1, 200), (1, 200), (2, 500)]
    ok = E.successful(E.call_provider(bodies, "body", fetch, pause_s=0.0)).collect()
    assert [json.loads(r.response)["places"][0]["displayName"]["text"] for r in ok] == ["Chez A 1 RUE X 75001 Paris"] * 2


def test_replayed_reviews_never_borrow_another_venues_hit(spark):
    worklist = spark.createDataFrame([(1,), (3,), (5,)], "osm_ffs__meta_osm_id long")
    # Made-up recorded details: two for venue 1 (only the one for its first hit counts) and
    # one for venue 3, whose latest search has no hit.
    details = spark.createDataFrame([
        (1, '{"location_id":"71","name":"Cafe","rating":"4.5"}', dt.datetime(2024, 12, 2, 18, 5, 1)),
        (1, '{"location_id":"72","name":"Other","rating":"1.0"}', dt.datetime(2024, 12, 3, 18, 5, 1)),
        (3, '{"location_id":"99","name":"Burger","rating":"3.0"}', dt.datetime(2024, 12, 2, 18, 6, 1)),
    ], LOG_SCHEMA)
    rows = E.replay_reviews_lookup(worklist, log(spark, "search"), details, "2024-12-20 10:00:00").collect()
    got = sorted((r.log, r.meta_osm_id) for r in rows)
    # Venue 3's latest search has no hit, venue 5 has no search: neither gets details.
    assert got == [("details", 1), ("search", 1), ("search", 3)]
    details = [r for r in rows if r.log == "details"][0]
    assert json.loads(details.response)["rating"] == "4.5"


def test_lookups_ask_once_and_not_again_in_the_same_month(spark, scratch, data_dir):
    from platewise.plans import enrichment

    calls = f"{scratch}/calls"

    def fetch(request):
        import os
        import uuid

        os.makedirs(calls, exist_ok=True)
        with open(f"{calls}/{uuid.uuid4().hex}", "w") as out:
            out.write(request)
        return 200, '{"places": []}'

    import os

    root = f"file:{data_dir}/sf0.001"
    links = enrichment._links_once(spark, root, "test_links")
    run = lambda limit: enrichment.places_enrichment(spark, root, fetch, limit, "2025-01-15", f"{scratch}/logs", 2, 0.0, links)
    before = enrichment.run_last_fetch_per_key(spark, root, "2025-01-15").where("log = 'places'").count()
    assert before > 0
    first = {r.meta_osm_id for r in run(before + 5).collect()}
    assert len(first) >= 5 and len(os.listdir(calls)) == spark.read.parquet(f"{scratch}/logs/places_log").where("response = '{\"places\": []}'").count()
    second = {r.meta_osm_id for r in run(before + 12).collect()}
    assert second and not first & second


class CountingProvider:
    """Made up: notes every request in a folder and fails for good after so many calls."""

    def __init__(self, folder, reply, calls=10**9):
        self.folder, self.reply, self.calls = folder, reply, calls

    def __call__(self, request):
        import os
        import uuid

        os.makedirs(self.folder, exist_ok=True)
        if len(os.listdir(self.folder)) >= self.calls:
            raise ConnectionError("the provider is gone")
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as out:
            out.write(request)
        return 200, self.reply

    def asked(self):
        import os

        return sorted(open(f"{self.folder}/{name}").read() for name in os.listdir(self.folder)) if os.path.exists(self.folder) else []


def test_a_stopped_lookup_goes_on_without_asking_twice(spark, scratch, data_dir):
    import pytest

    from platewise.plans import enrichment

    root = f"{data_dir}/sf0.001"
    links = enrichment._links_once(spark, root, "test_links")
    run = lambda provider: enrichment.places_enrichment(spark, root, provider, None, "2025-03-15", f"{scratch}/logs", 1, 0.0, links)
    with pytest.raises(Exception, match="the provider is gone"):
        run(CountingProvider(f"{scratch}/calls", '{"places": []}', calls=7))
    whole = CountingProvider(f"{scratch}/calls", '{"places": []}')
    assert len(whole.asked()) == 7
    rows = run(whole).collect()
    expected = enrichment.run_places_request_bodies(spark, root, as_of="2025-03-15").collect()
    assert sorted(r.body for r in expected) == whole.asked()
    assert sorted(r.meta_osm_id for r in rows) == sorted(r.meta_osm_id for r in expected) and len(rows) > 7


def test_a_log_that_was_not_finished_is_begun_again(spark, scratch, data_dir):
    from platewise.plans import enrichment
    from platewise.sources.logs import ensure_response_log, read_log_table

    # The log exists, but its first rows were never written.
    ensure_response_log(spark, f"{scratch}/places_log")
    path = enrichment._lookup_log(spark, f"{data_dir}/sf0.001", scratch, "places")
    rows = read_log_table(spark, path).count()
    assert rows == spark.read.parquet(f"{data_dir}/sf0.001/places_log.parquet").count()
    assert read_log_table(spark, enrichment._lookup_log(spark, f"{data_dir}/sf0.001", scratch, "places")).count() == rows


def test_searches_logged_before_a_stop_still_get_their_details(spark, scratch, data_dir):
    import pytest

    from platewise.plans import enrichment

    root = f"{data_dir}/sf0.001"
    links = enrichment._links_once(spark, root, "test_links")
    search = CountingProvider(f"{scratch}/searches", '{"data":[{"location_id":"12"}]}')
    run = lambda details: enrichment.reviews_enrichment(spark, root, search, details, None, "2025-03-15", f"{scratch}/logs", 2, 0.0, links)
    with pytest.raises(Exception, match="the provider is gone"):
        run(CountingProvider(f"{scratch}/details", "{}", calls=0))
    n = len(search.asked())
    details = CountingProvider(f"{scratch}/details", "{}")
    rows = run(details).collect()
    assert n > 0 and len(search.asked()) == len(details.asked()) == n
    assert sorted(r.meta_osm_id for r in rows if r.log == "search") == sorted(r.meta_osm_id for r in rows if r.log == "details")


def test_a_month_of_lookups_equals_a_plain_simulation(spark, scratch, data_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from platewise.plans import enrichment
    from platewise.plans.lookup_month import lookup_month

    root = f"{data_dir}/sf0.001"
    links = enrichment._links_once(spark, root, "test_links")

    # Made up: refuses ids that end in the digit of the day.
    def answer(log, day, requests):
        ok = F.lit(log == "details") | (F.col("meta_osm_id") % 10 != day.day)
        return requests.select("meta_osm_id", F.when(ok, 200).otherwise(503).alias("status"), F.lit('{"data":[{"location_id":"1"}]}').alias("response"))

    month = dt.date(2025, 3, 1)
    found = {(r.provider, r.run_date.day): tuple(r)[2:] for r in lookup_month(spark, root, answer, month, scratch, links).collect()}
    ids = sorted(r[0] for r in links.where("osm_ffs__meta_osm_id IS NOT NULL").select("osm_ffs__meta_osm_id").collect())
    expected = {}
    for provider, budget in (("places", len(set(ids)) // 2), ("reviews", len(set(ids)) // 2 / 2)):
        done = set()
        for day in range(1, 32):
            open_ = [i for i in ids if i not in done]
            requests = [i for i in open_ if open_.index(i) + 1 <= budget - len(done)]
            if requests:
                answered = [i for i in requests if i % 10 != day]
                done |= set(answered)
                expected[provider, day] = (len(requests), len(answered), len(done), max(0, budget - len(done)))
    assert found == expected and len(expected) > 2
    again = {(r.provider, r.run_date.day): tuple(r)[2:] for r in lookup_month(spark, root, None, month, scratch, links).collect()}
    assert again == found


def test_a_day_of_lookups_handles_only_links_within_its_budget(spark, scratch, monkeypatch):
    import datetime as dt

    from pyspark.sql import functions as F

    from platewise.plans import lookup_month as M

    for name in ("places", "search", "details"):
        M.ensure_response_log(spark, f"{scratch}/{name}_log.parquet")
    # Made up: 200 venues, every third one with three links, and two links without an id.
    ids = sorted(i for i in range(200) for _ in range(1 + 2 * (i % 3 == 0)))
    columns = sorted({*M.PLACES_WORKLIST_COLUMNS, *M.REVIEWS_WORKLIST_COLUMNS} - {M.ID})
    links = spark.createDataFrame([(i,) for i in [None, None, *ids]], f"{M.ID} long").select(M.ID, *[F.lit("1").alias(c) for c in columns])
    handled = []

    def watched(spark, rows, log, limit, day):
        handled.append(rows.count())
        return places_worklist(spark, rows, log, limit, day)

    def answer(log, day, requests):
        return requests.select("meta_osm_id", F.when(F.col("meta_osm_id") % 7 != day.day, 200).otherwise(503).alias("status"), F.lit("{}").alias("response"))

    places_worklist = M.places_worklist
    monkeypatch.setattr(M, "places_worklist", watched)
    found = [tuple(r)[1:] for r in M.lookup_month(spark, scratch, answer, dt.date(2025, 3, 1), f"{scratch}/run", links).orderBy("run_date").collect() if r.provider == "places"]
    done, expected = set(), []
    for day in range(1, 32):
        open_ids = [*([] if done else [None, None]), *(i for i in ids if i not in done)]
        requests = [i for i in open_ids if i is not None and open_ids.index(i) + 1 <= 100 - len(done)]
        if not requests:
            break
        answered = [i for i in requests if i % 7 != day]
        done |= set(answered)
        expected.append((dt.date(2025, 3, day), len(requests), len(answered), len(done), 100.0 - len(done)))
    assert found == expected and len(found) > 3
    # Each worklist is drawn up from the one before and as many links behind it as there are lookups left.
    assert handled[0] <= 102 and all(rows <= day[1] + day[4] + 4 for rows, day in zip(handled[1:], found, strict=False))


def test_each_day_uses_its_own_snapshot(spark, scratch, data_dir):
    import datetime as dt

    from platewise.plans.daily import DailyRefresh
    from platewise.sources.tables import read_logs

    root = f"{data_dir}/sf0.001"
    logs = read_logs(spark, root)
    venues, inspections = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("venues", "inspections"))
    counts = []
    for day, share in ((15, inspections.where("siret < '5'")), (16, inspections)):
        job = DailyRefresh(spark, f"{scratch}/daily", dt.date(2025, 1, day), limit=3, enforce_gate=False, recorded=logs)
        job.seed_logs(logs)
        counts.append({r.step: r.rows for r in job.run(venues, share).collect()})
    assert counts[0]["load_inspections"] < counts[1]["load_inspections"] and counts[0]["links"] < counts[1]["links"]
