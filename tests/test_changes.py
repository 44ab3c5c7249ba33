"""Updated links, scored pairs and relocated inspections against plain versions."""

from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from platewise.functions.text import fold_to_alnum
from platewise.operators import linkage as L
from platewise.operators import staging as S
from platewise.operators.relocation import at_new_points, moves, relocate
from platewise.operators.scoring import limit_accuracy, match_probabilities, score_links
from platewise.plans.linkage import prepared_inspections, prepared_venues
from platewise.plans.links_update import update_links
from platewise.sources.releases import read_relation
from platewise.sources.tables import read_raw


def test_updated_links_equal_a_full_run(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.01"
    venues, inspections = read_raw(spark, root, "venues"), read_raw(spark, root, "inspections")
    old = venues.where("coalesce(meta_osm_id, '') NOT LIKE '%7'"), inspections.where("date_inspection IS NULL OR date_inspection < '2024-11-01'")
    new = venues.where("coalesce(meta_osm_id, '') NOT LIKE '%07'"), inspections.where("date_inspection IS NULL OR date_inspection >= '2023-01-20'")
    full = lambda v, e: {tuple(map(repr, (r[c] for c in L.LINK_KEY))): r for r in L.link_inspections(S.prepare_venues(S.stage_venues(v)), S.prepare_inspections(S.stage_inspections(e))).collect()}
    before, after = full(*old), full(*new)
    assert update_links(spark, *old, scratch).where("change != 'added'").count() == 0
    found = {tuple(map(repr, (r[c] for c in L.LINK_KEY))): r for r in update_links(spark, *new, scratch).collect()}
    expected = {k: "added" if k not in before else "removed" if k not in after else "changed" for k in {*before, *after} if before.get(k) != after.get(k)}
    assert {k: r.change for k, r in found.items()} == expected and set(expected.values()) == {"added", "removed", "changed"}
    for k, r in found.items():
        for name, column in (("date", L.DATE), ("grade", L.GRADE), ("inspections", L.COUNT)):
            assert (r[f"old_{name}"], r[f"new_{name}"]) == tuple(side[k][column] if k in side else None for side in (before, after))
    assert {tuple(map(repr, (r[c] for c in L.LINK_KEY))): r for r in read_relation(spark, scratch, "intermediate.links").collect()} == after
    assert update_links(spark, new[0].orderBy(F.rand(1)), new[1], scratch).count() == 0
    assert read_relation(spark, scratch, "changes.relinked").count() == 0


def test_probabilities_separate_two_classes():
    patterns = {(0, 1, 0): 900, (0, None, 0): 300, (1, 1, 0): 80, (2, 0, 1): 700, (2, None, 2): 2000, (2, 1, 0): 40, (0, 0, 2): 5}
    found = match_probabilities(patterns, {p: 0.9 if p[0] < 2 else 0.1 for p in patterns})
    assert found[0, 1, 0] > 0.99 and found[2, None, 2] < 0.01 and found[2, 1, 0] > found[2, 0, 1]


def test_scores_and_limits_equal_a_plain_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    venues, inspections = prepared_venues(spark, root), prepared_inspections(spark, root)
    pairs = [r for r in score_links(venues, inspections).collect()]
    assert len(pairs) == len({tuple(map(repr, r)) for r in pairs}) or Counter(map(repr, pairs)).most_common(1)[0][1] < 4
    assert all(0 <= r.match_probability <= 1 for r in pairs)
    number = lambda s: "".join((s or "").split()) if len("".join((s or "").split())) == 14 and "".join(s.split()).isdigit() else None
    carried = defaultdict(set)
    for r in venues.where("meta_osm_id IS NOT NULL AND name IS NOT NULL").select("siret", "meta_osm_id").collect():
        carried[number(r.siret)].add(r.meta_osm_id)
    telling = {i for i, ids in carried.items() if i and len(ids) == 1}
    filed = inspections.where("app_libelle_etablissement IS NOT NULL").select("app_libelle_etablissement", "siret", "geores_binary").distinct().collect()
    expected = sum(number(r.siret) in telling for r in filed)
    rows = {(r.max_distance_m, r.max_edits): r for r in limit_accuracy(venues, inspections).collect()}
    assert len(rows) == 30 and {r.expected for r in rows.values()} == {expected} and expected > 100
    # Pairs carry no point, so what is found is bounded by them and never falls with a limit.
    within = sum(r.edits <= 3 and r.distance_m <= 30 and number(r.venue_siret) == number(r.establishment_siret) in telling for r in pairs)
    assert 0 < rows[30, 3].found <= within
    for (d, n), r in rows.items():
        assert r.recall == pytest.approx(r.found / expected)
        assert all(rows[d2, n2].found >= r.found and rows[d2, n2].wrong >= r.wrong for d2, n2 in rows if d2 >= d and n2 >= n)


def test_relocated_inspections_equal_a_plain_version(spark, data_dir):
    inspections = prepared_inspections(spark, f"{data_dir}/sf0.01").withColumn("address", F.nullif(fold_to_alnum("full_address"), F.lit("")))
    rows = inspections.select("address", "geores_binary", "siret", "date_inspection").collect()
    addresses, filed = defaultdict(set), defaultdict(Counter)
    for r in rows:
        if r.geores_binary is not None:
            addresses[bytes(r.geores_binary)].add(r.address)
    catch_all = {p for p, a in addresses.items() if len(a - {None}) >= 3}
    for r in rows:
        if r.geores_binary is not None and r.address and bytes(r.geores_binary) not in catch_all:
            filed[r.address][bytes(r.geores_binary)] += 1
    new = {a: min((-n, p) for p, n in points.items())[1] for a, points in filed.items()}
    expected = Counter((r.siret, r.date_inspection, r.geores_binary and bytes(r.geores_binary), new.get(r.address)) for r in rows if r.geores_binary is None or bytes(r.geores_binary) in catch_all)
    relocated = relocate(inspections.drop("address"))
    found = moves(relocated).collect()
    assert Counter((r.siret, r.date_inspection, r.old_point and bytes(r.old_point), r.new_point and bytes(r.new_point)) for r in found) == expected
    assert any(r.moved_m for r in found) and all((r.moved_m is None) == (None in (r.old_point, r.new_point)) for r in found)
    ready = at_new_points(relocated)
    assert ready.columns == inspections.drop("address").columns and ready.count() == len(rows)
