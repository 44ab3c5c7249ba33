import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.operators import budget as B
from platewise.operators import linkage as L
from platewise.operators import staging as S
from platewise.plans.enrichment import places_worklist, reviews_worklist

from .fixtures import log, raw_tables

AS_OF = dt.date(2024, 12, 15)


def _links(spark):
    venues, inspections = raw_tables(spark)
    return L.link_inspections(S.prepare_venues(S.stage_venues(venues)), S.prepare_inspections(S.stage_inspections(inspections)))


def test_places_worklists(spark):
    links, places = _links(spark), log(spark, "places")
    for limit, ids, ranks in [(0, [], []), (2, [2], [1]), (4, [2, 3, 4, 4], [1, 2, 3, 3]),
                              (6, [2, 3, 4, 4, 8], [1, 2, 3, 3, 5])]:
        rows = sorted((r.osm_ffs__meta_osm_id, r.ranking) for r in places_worklist(spark, links, places, limit, AS_OF).collect())
        assert [i for i, _ in rows] == ids and [k for _, k in rows] == ranks


def test_reviews_worklist_half_budget(spark):
    rows = reviews_worklist(spark, _links(spark), log(spark, "search"), 7, AS_OF).collect()
    assert [(r.osm_ffs__meta_osm_id, r.ranking) for r in rows] == [(2, 1)]
    quota = B.split_quota(log(spark, "search"), log(spark, "search"), AS_OF, 7).first()
    assert quota.remaining == 1.5 and quota.first_keys == 2


def test_month_boundary(spark):
    quota = B.remaining_quota(log(spark, "places"), AS_OF, 2).first()
    assert (quota.month_start, quota.keys, quota.remaining) == (dt.datetime(2024, 12, 1), 1, 1)
    assert B.remaining_quota(log(spark, "places"), AS_OF, 0).first().remaining == 0
    empty = B.remaining_quota(log(spark, "places").limit(0), AS_OF, 5).first()
    assert (empty.keys, empty.remaining) == (0, 5)


def test_rank_within_budget_equals_rank_then_filter(spark):
    rng = random.Random(3)
    values = [rng.choice([None] + list(range(30))) for _ in range(400)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k long, i long")
    full = df.withColumn("ranking", F.rank().over(Window.orderBy(F.col("k").asc_nulls_first())))
    for budget in (0, 0.5, 1, 7, 7.5, 40, 1000):
        expected = sorted((r.i, r.ranking) for r in full.where(F.col("ranking") <= budget).collect())
        got = sorted((r.i, r.ranking) for r in B.rank_within_budget(df, "k", budget).collect())
        assert got == expected


def test_ranks_of_many_ids_do_not_depend_on_exchange_reuse(spark):
    ids = spark.range(300_000).select(((F.col("id") * 7919) % 300_007).alias("k"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        wrong = B.rank_within_budget(ids, "k", 150_000).join(
            ids.select("k", F.rank().over(Window.orderBy("k")).alias("expected")), "k").where("ranking != expected")
        assert wrong.count() == 0 and B.rank_within_budget(ids, "k", 150_000).count() == 150_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_null_ids_pass_only_when_nothing_was_logged(spark):
    rows = spark.createDataFrame([(None,), (5,)], "k long")
    done = spark.createDataFrame([(7,)], "meta_osm_id long")
    assert sorted(r.k for r in B.exclude_processed(rows, done, "k").collect()) == [5]
    assert sorted(r.k for r in B.exclude_processed(rows, done.limit(0), "k").collect() if r.k) == [5]
    assert B.exclude_processed(rows, done.limit(0), "k").count() == 2


def test_filter_by_scalar_and_order(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k long")
    limit = spark.createDataFrame([(2.5,)], "remaining double")
    assert sorted(r.k for r in B.filter_by_scalar(rows, "k", limit, "remaining").collect()) == [1, 2]
    assert [r.k for r in B.order_rows(rows, "k", descending=True).collect()] == [3, 2, 1, None]
