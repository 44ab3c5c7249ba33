import math
import random
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.functions.geo import (
    haversine_m,
    is_wkb_point,
    point_to_wkb,
    with_points_from_wkb,
    with_wkb_from_points,
    wkb_to_point,
)
from platewise.operators.spatial import distance_join

VECTOR = bytes.fromhex("0101000000a835cd3b4ed1024076e09c11a56d4840")


def test_known_vector(spark):
    df = spark.createDataFrame([(VECTOR,)], "b binary")
    row = df.select(wkb_to_point("b").alias("p")).select("p.lon", "p.lat", point_to_wkb("p").alias("w")).first()
    assert (row.lon, row.lat) == (2.3522, 48.8566)
    assert bytes(row.w) == VECTOR


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(allow_nan=False, allow_infinity=False),
                          st.floats(allow_nan=False, allow_infinity=False)), min_size=20, max_size=200))
def test_wkb_round_trip_is_exact(spark, points):
    points = points + [(0.0, -0.0), (5e-324, -2.2250738585072014e-308), (1.7976931348623157e308, 0.1)]
    rows = [(struct.pack("<BIdd", 1, 1, x, y),) for x, y in points] + [(struct.pack(">BIdd", 0, 1, 1.5, -2.25),)]
    df = spark.createDataFrame(rows, "b binary")
    decoded = with_points_from_wkb(df, {"p": "b"})
    out = with_wkb_from_points(decoded, {"w": "p"}).select("p.lon", "p.lat", "w").collect()
    for (b,), r in zip(rows[:-1], out[:-1]):
        x, y = struct.unpack("<dd", b[5:])
        assert struct.pack("<d", r.lon) == struct.pack("<d", x) and struct.pack("<d", r.lat) == struct.pack("<d", y)
        assert bytes(r.w) == b
    assert (out[-1].lon, out[-1].lat) == (1.5, -2.25)
    assert bytes(out[-1].w) == struct.pack("<BIdd", 1, 1, 1.5, -2.25)


def test_non_points(spark):
    df = spark.createDataFrame([(b"\x01\x02",), (None,), (struct.pack("<BIddd", 1, 1001, 1, 2, 3),)], "b binary")
    rows = df.select(wkb_to_point("b").alias("p"), is_wkb_point("b").alias("ok")).collect()
    assert [r.p for r in rows] == [None, None, None]
    assert [r.ok for r in rows] == [False, None, False]


def _haversine(a, b, r=6371008.8):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dp, dl = p2 - p1, math.radians(b[0] - a[0])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def _points(rng, n, centres):
    out = []
    for i in range(n):
        lon, lat = rng.choice(centres)
        out.append((i, lon + rng.uniform(-6e-4, 6e-4), lat + rng.uniform(-4e-4, 4e-4)))
    return out


def test_distance_join_equals_brute_force(spark):
    rng = random.Random(5)
    centres = [(2.35, 48.85), (0.0, 0.0), (179.9998, 10.0), (-179.9999, 10.0), (45.0, 89.9996), (-3.0, -45.0)]
    left = _points(rng, 300, centres)
    right = _points(rng, 300, centres) + [(999, 2.35, 48.85), (998, 2.35, 48.85)]
    left = left + [(997, 2.35, 48.85), (996, None, None)]
    lf = spark.createDataFrame(left, "lid long, lon double, lat double").select(
        "lid", F.when(F.col("lon").isNotNull(), F.struct("lon", "lat")).alias("lp"))
    rf = spark.createDataFrame(right, "rid long, lon double, lat double").select("rid", F.struct("lon", "lat").alias("rp"))
    expected = sorted((a[0], b[0]) for a in left if a[1] is not None for b in right
                      if _haversine(a[1:], b[1:]) <= 30.0)
    for hot in (None, 1, 2, 10**9):
        got = sorted((r.lid, r.rid) for r in distance_join(lf, rf, "lp", "rp", 30.0, pairs_per_task=hot).collect())
        assert got == expected
    assert (997, 999) in expected and len(expected) > 50


def test_repeated_rows_pair_in_full(spark):
    rows = [(1, 2.0, 48.0)] * 3
    lf = spark.createDataFrame(rows, "lid long, lon double, lat double").select("lid", F.struct("lon", "lat").alias("lp"))
    rf = spark.createDataFrame(rows * 2, "rid long, lon double, lat double").select("rid", F.struct("lon", "lat").alias("rp"))
    assert distance_join(lf, rf, "lp", "rp").count() == 18


def test_haversine_expression(spark):
    df = spark.createDataFrame([((2.0, 48.0), (2.0, 48.0 + math.degrees(30 / 6371008.8)))],
                               "a struct<lon:double,lat:double>, b struct<lon:double,lat:double>")
    assert abs(df.select(haversine_m("a", "b")).first()[0] - 30.0) < 1e-6


def test_hot_cube_of_copies_is_salted_without_changing_pairs(spark):
    # A third of the home side is one repeated row at a single spot.
    hot = [(i, 2.4017, 46.6123) for i in range(300)]
    spread = [(1000 + i, 2.0 + i * 1e-3, 47.0) for i in range(600)]
    near = [(1, 2.4017, 46.6124), (2, 2.4018, 46.6123), (3, 2.0, 47.0)]
    lf = spark.createDataFrame(near, "lid long, lon double, lat double").select("lid", F.struct("lon", "lat").alias("lp"))
    rf = spark.createDataFrame(hot + spread, "rid long, lon double, lat double").select("rid", F.struct("lon", "lat").alias("rp"))
    plain = sorted((r.lid, r.rid) for r in distance_join(lf, rf, "lp", "rp").collect())
    salted = distance_join(lf, rf, "lp", "rp", pairs_per_task=50)
    assert sorted((r.lid, r.rid) for r in salted.collect()) == plain
    assert len(plain) == 2 * 300 + 1


def test_a_spot_shared_by_both_sides_is_spread_evenly(spark):
    # Half of either side is one repeated row at a single spot: 90,000 pairs.
    rows = [(7, 2.4017, 46.6123)] * 300 + [(1000 + i, 2.0 + i * 1e-2, 47.0) for i in range(300)]
    side = lambda name: spark.createDataFrame(rows, f"{name}id long, lon double, lat double").select(f"{name}id", F.struct("lon", "lat").alias(f"{name}p"))
    pairs = distance_join(side("l"), side("r"), "lp", "rp", pairs_per_task=1500)
    assert pairs.count() == 300 * 300 + 300
    conf = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        found = [r["count"] for r in distance_join(side("l"), side("r"), "lp", "rp", pairs_per_task=1500).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(found) == 300 * 300 + 300 and max(found) < 0.1 * sum(found) and len(found) > 20
