"""Restaurants as components, against a plain union-find over the passing candidates."""

import datetime as dt

from platewise.operators import linkage as L
from platewise.operators import staging as S
from platewise.operators.components import connected_components
from platewise.operators.register import restaurant_register
from platewise.plans.linkage import prepared_inspections, prepared_venues
from platewise.schemas import INSPECTION_COLUMNS, VENUE_COLUMNS

from .fixtures import inspection_schema, north, raw_tables, site, venue_schema, wkb


def plain_register(candidates):
    root = {}

    def top(n):
        root.setdefault(n, n)
        while root[n] != n:
            n = root[n]
        return n

    rows = [r for r in candidates.where(L.passes_match()).collect() if None not in [r[c] for c in L.LINK_KEY]]
    venue, establishment = (lambda r: ("v", r[L.LINK_KEY[0]], bytes(r[L.LINK_KEY[1]]))), (lambda r: ("e", r[L.LINK_KEY[2]], bytes(r[L.LINK_KEY[3]])))
    for r in rows:
        for other in [establishment(r)] + ([("id", r[L.VENUE_ID])] if r[L.VENUE_ID] is not None else []):
            root[top(venue(r))] = top(other)
    groups = {}
    for r in rows:
        ids, names, filed, visits = groups.setdefault(top(venue(r)), (set(), set(), set(), set()))
        ids.add(r[L.VENUE_ID])
        names.add(r[L.LINK_KEY[0]])
        filed.add(r[L.LINK_KEY[2]])
        if r[L.DATE] is not None:
            visits.add((establishment(r), r[L.DATE], r[L.GRADE]))
    out = []
    for ids, names, filed, visits in groups.values():
        last = max((v[1] for v in visits), default=None)
        grades = [v[2] for v in visits if v[1] == last and v[2] is not None]
        out.append((sorted(ids - {None}), sorted(names), sorted(filed), len(visits), last, min(grades, default=None)))
    return sorted(out, key=repr)


def found_register(venues, inspections):
    return sorted((tuple(r) for r in restaurant_register(venues, inspections).collect()), key=repr)


def test_components_of_paths_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (2, 1), (2, 1), (300, 299)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 299: 299, 300: 299}


def test_register_equals_union_find(spark, data_dir):
    for venues, inspections in ((S.prepare_venues(S.stage_venues(v)), S.prepare_inspections(S.stage_inspections(e))) for v, e in [raw_tables(spark)]):
        assert found_register(venues, inspections) == plain_register(L.linkage_candidates(venues, inspections))
    root = f"{data_dir}/sf0.01"
    venues, inspections = prepared_venues(spark, root), prepared_inspections(spark, root)
    expected = plain_register(L.linkage_candidates(venues, inspections))
    assert found_register(venues, inspections) == expected and len(expected) > 100


def test_a_long_chain_is_one_restaurant(spark):
    # Made up: sites 25 m apart in a row, so each inspection lies within reach of two venues.
    venues, inspections = [], []
    for k in range(40):
        v, e = dict.fromkeys(VENUE_COLUMNS), dict.fromkeys(INSPECTION_COLUMNS)
        v.update(name="Chez Rose", type="restaurant", meta_osm_id=str(k), meta_geo_point=wkb(*north(site(1), 50 * k)))
        e.update(app_libelle_etablissement="CHEZ ROSE", filtre="Restaurants", geores=wkb(*north(site(1), 50 * k + 25)), app_code_synthese_eval_sanit=1 + k % 3,
                 date_inspection=dt.datetime(2024, 1, 1 + k % 28, 12, tzinfo=dt.timezone.utc))
        venues += [tuple(v[c] for c in VENUE_COLUMNS)] * (1 + k % 2)
        inspections.append(tuple(e[c] for c in INSPECTION_COLUMNS))
    staged = S.stage_venues(spark.createDataFrame(venues, venue_schema())), S.stage_inspections(spark.createDataFrame(inspections, inspection_schema()))
    found = found_register(S.prepare_venues(staged[0]), S.prepare_inspections(staged[1]))
    assert found == [(list(range(40)), ["Chez Rose"], ["CHEZ ROSE"], 40, dt.date(2024, 1, 28), 1)]
