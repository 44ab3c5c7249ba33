"""Relations that switch at once, quarantined rows and audited hits."""

import datetime as dt
import json
from collections import Counter

import pytest

from platewise.operators import hits as H
from platewise.operators import quality as Q
from platewise.operators import quarantine as QR
from platewise.operators import staging as S
from platewise.plans import enrichment, layers, loading
from platewise.plans.linkage import run_link_inspections
from platewise.sources.releases import PublishedMeanwhileError, Release, published, read_relation
from platewise.sources.tables import read_raw

from .fixtures import raw_tables


def test_layers_are_built_once_and_read_by_name(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {f"{r.layer}.{r.relation}": (r.row_count, r.column_count) for r in layers.run_build_layers(spark, root, scratch).collect()}
    assert set(found) == set(layers.RELATIONS)
    links = read_relation(spark, scratch, "intermediate.links")
    assert links.count() == run_link_inspections(spark, root).count() == found["intermediate.links"][0]
    assert spark.table("marts.restaurants").count() == found["marts.restaurants"][0]
    again = {f"{r.layer}.{r.relation}": (r.row_count, r.column_count) for r in layers.run_build_layers(spark, root, scratch).collect()}
    assert again == found
    mart = enrichment.run_restaurant_mart_latest(spark, root, link_rows=links)
    assert mart.count() == links.count()


def test_a_stopped_run_leaves_the_relations_before_it(spark, scratch, data_dir):
    first = Release(spark, scratch)
    first.write("a.x", spark.range(3))
    first.write("b.y", spark.range(4))
    assert published(spark, scratch) == {}
    first.publish()
    stopped, late = Release(spark, scratch), Release(spark, scratch)
    stopped.write("a.x", spark.range(100))
    assert read_relation(spark, scratch, "a.x").count() == 3 and stopped.read("a.x").count() == 100 and stopped.read("b.y").count() == 4
    with pytest.raises(Q.QualityGateError):
        layers.build_layers(spark, f"{data_dir}/sf0.001", scratch)
    assert set(published(spark, scratch)) == {"a.x", "b.y"}
    late.write("a.x", spark.range(5))
    late.publish()
    assert read_relation(spark, scratch, "a.x").count() == 5 and read_relation(spark, scratch, "b.y").count() == 4
    with pytest.raises(PublishedMeanwhileError):
        stopped.publish()


def test_every_row_is_clean_or_quarantined(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.01"
    found = loading.run_quarantine_snapshots(spark, root, scratch)
    failures = {(r.table, r.check, r.column): r.failures for r in loading.run_snapshot_quality_gate(spark, root).collect() if r.column}
    sums = Counter()
    for r in found.collect():
        sums[r.table, r.check, r.column] += r.rows
    assert dict(sums) == {k: n for k, n in failures.items() if n}
    for table in ("venues", "inspections"):
        raw = read_raw(spark, root, table)
        clean, bad = (read(spark, f"{scratch}/{table}", raw.schema) for read in (QR.clean_rows, QR.quarantined_rows))
        assert clean.columns == raw.columns and bad.where("size(failed) = 0").count() == 0
        assert Counter(map(repr, clean.union(bad.drop("failed")).collect())) == Counter(map(repr, raw.collect()))


def test_offending_values_are_kept_as_filed(spark, scratch):
    rows = spark.createDataFrame([("6", b"x", 1), (" 6 ", None, 2), ("6", None, 2), ("4F", None, 3), (None, None, 4), ("5", b"\x01", 5)], "stars string, point binary, n int")
    checks = (Q.Check("row_count", minimum=9), Q.Check("between", "stars", low=0, high=5), Q.Check("point_type", "point"))
    QR.split_rows(rows, checks, f"{scratch}/q")
    bad = QR.quarantined_rows(spark, f"{scratch}/q", rows.schema)
    assert sorted((r.n, r.failed) for r in bad.collect()) == [(1, ["between-stars", "point_type-point"]), (2, ["between-stars"]), (2, ["between-stars"]), (5, ["point_type-point"])]
    found = {(r.check, r.value): r.rows for r in QR.offending_values(bad, "t", checks).collect()}
    assert found == {("between", "6"): 2, ("between", " 6 "): 1, ("point_type", "78"): 1, ("point_type", "01"): 1}
    with pytest.raises(ValueError):
        QR.split_rows(rows.drop("stars"), checks, f"{scratch}/other")


def test_hits_are_held_against_the_venue(spark):
    venues = S.stage_venues(raw_tables(spark)[0])

    # Made-up responses: right place, place shared by two ids, no place, odd values, unknown venue.
    def hit(name, lat, lon, uri):
        return json.dumps({"places": [{"displayName": {"text": name}, "location": {"latitude": lat, "longitude": lon}, "googleMapsUri": uri}]})

    answers = [(1, hit("Cafe de l'Ete", 48.01, 2, "a")), (2, hit("Other", "48.02", "2.0", "b")), (3, hit("Burger Express", 48.9, 2, "b")), (4, "{}"),
               (5, hit({"fr": "x"}, "north", 2, None)), (99, hit("Chez Marcel", 48.02, 2, "b"))]
    latest = spark.createDataFrame([(i, r, dt.datetime(2025, 1, 1)) for i, r in answers], "meta_osm_id long, response string, created_at timestamp_ntz")
    found = {r.meta_osm_id: r for r in H.audit_hits(latest, venues, H.PLACES_HIT).collect()}
    assert {i: (r.agrees, r.shared_by, r.edits is None) for i, r in found.items()} == {
        1: (True, 0, False), 2: (False, 2, False), 3: (False, 2, False), 4: (None, 0, True), 5: (None, 0, True)}
    assert found[1].distance_m < 0.01 and found[2].distance_m < 0.01 and found[3].distance_m > 90_000
    assert found[5].hit_name is None and found[5].distance_m is None
