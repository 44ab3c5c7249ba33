import json

from platewise.operators import linkage as L
from platewise.operators import staging as S

from .fixtures import EXPECTED_LINKS, INSPECTIONS, raw_tables

ROW_KEYS = {row: (date, code) for row, _s, _n, _name, _siret, date, code, _f in INSPECTIONS}


def _prepared(spark):
    venues, inspections = raw_tables(spark)
    return S.prepare_venues(S.stage_venues(venues)), S.prepare_inspections(S.stage_inspections(inspections))


def _candidates(spark):
    return L.linkage_candidates(*_prepared(spark))


def test_golden_links(spark):
    links = L.link_inspections(*_prepared(spark))
    assert tuple(links.columns) == L.LINK_COLUMNS
    got = sorted(
        (r[L.VENUE_ID], str(r[L.DATE]) if r[L.DATE] else None, r[L.GRADE], r[L.COUNT], len(r[L.HISTORY]))
        for r in links.collect()
    )
    expected = sorted((i, ROW_KEYS[row][0], ROW_KEYS[row][1], n, h) for i, row, n, h in EXPECTED_LINKS)
    assert got == expected


def test_history_entries_sorted_with_nulls_first(spark):
    links = L.link_inspections(*_prepared(spark)).where(f"{L.VENUE_ID} = 1").collect()
    entries = [json.loads(x) for x in links[0][L.HISTORY]]
    assert entries == [
        {"ea-date_inspection": None, "ea-app_code_synthese_eval_sanit": 3},
        {"ea-date_inspection": "2024-03-01", "ea-app_code_synthese_eval_sanit": 2},
        {"ea-date_inspection": "2024-09-01", "ea-app_code_synthese_eval_sanit": 1},
    ]


def test_history_groups_null_keys(spark):
    history = L.inspection_history(_candidates(spark))
    rows = {(r[L.LINK_KEY[0]], r[L.LINK_KEY[2]]): r for r in history.collect()}
    # Venue 6 has a NULL establishment name and venue 7 a NULL venue name: both still grouped.
    assert ("La Marée", None) in rows and (None, "SANS NOM") in rows
    assert rows[("Le Jumeau", "LE JUMEAU")][L.COUNT] == 2


def test_match_flags(spark):
    kept = L.match_filter(_candidates(spark))
    rows = {(r[L.VENUE_ID], r[L.EA + "siret"]): r for r in kept.collect()}
    assert rows[(3, "333")]["siret_equal"] is True and rows[(3, "333")]["within_edits"] is False
    assert rows[(6, "666")]["name_missing"] is True and rows[(6, "666")]["name_equal"] is None
    assert rows[(8, "888")]["within_edits"] is True
    assert rows[(12, "")]["siret_equal"] is True
    assert (4, "442") not in rows and (3, "399") not in rows


def test_plan_has_no_nested_loop_or_python(spark):
    plan = L.link_inspections(*_prepared(spark))._jdf.queryExecution().executedPlan().toString()
    for bad in ("NestedLoop", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_repeated_inspections_count_every_copy(spark):
    venues, inspections = raw_tables(spark)
    copies = inspections.where("agrement = 'a'")
    for _ in range(5):
        inspections = inspections.unionByName(copies)
    links = L.link_inspections(S.prepare_venues(S.stage_venues(venues)), S.prepare_inspections(S.stage_inspections(inspections)))
    row = links.where(f"{L.VENUE_ID} = 1").collect()[0]
    assert row[L.COUNT] == 2 + 5 and len(row[L.HISTORY]) == 3 + 5
    assert json.loads(row[L.HISTORY][-1])["ea-date_inspection"] == "2024-09-01"


def test_unlinked_inspections(spark):
    venues, inspections = raw_tables(spark)
    prepared = S.prepare_inspections(S.stage_inspections(inspections))
    cands = L.linkage_candidates(S.prepare_venues(S.stage_venues(venues)), prepared)
    left = {r.agrement for r in L.unlinked_inspections(prepared, cands).collect()}
    # e is 30.1 m away, g and i fail the match rule, k's venue is a bar, l and m have a
    # NULL name on one side; p is not a restaurant inspection.
    assert left == {"e", "g", "i", "k", "l", "m"}


def test_rows_of_a_name_and_point_move_once_before_they_are_paired(spark):
    from platewise.operators import linkage

    venues = spark.createDataFrame([], ", ".join(f"{c} {'struct<lon:double,lat:double>' if c == 'meta_geo_point' else 'string'}" for c in linkage.VENUE_LINK_COLUMNS))
    kinds = {"geores": "struct<lon:double,lat:double>", "date_inspection": "date", "app_code_synthese_eval_sanit": "bigint"}
    inspections = spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in linkage.INSPECTION_LINK_COLUMNS))
    for reduced in (linkage._reduced_venues(venues), linkage._reduced_inspections(inspections)):
        assert reduced._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
