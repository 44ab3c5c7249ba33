from platewise.operators import linkage as L
from platewise.operators import mart as M
from platewise.operators import staging as S

from .fixtures import log, raw_tables


def _links(spark):
    venues, inspections = raw_tables(spark)
    return L.link_inspections(S.prepare_venues(S.stage_venues(venues)), S.prepare_inspections(S.stage_inspections(inspections)))


def test_mart_multiplies_responses(spark):
    mart = M.restaurant_mart(_links(spark), S.stage_places(log(spark, "places")), S.stage_details(log(spark, "details")))
    assert len(mart.columns) == 45
    rows = mart.collect()
    assert len(rows) == 11
    assert sum(1 for r in rows if r.osm_ffs__meta_osm_id == 1) == 4
    assert {r.t_ld__name for r in rows if r.osm_ffs__meta_osm_id == 1} == {"Café", None}


def test_mart_latest_keeps_each_link_once(spark):
    mart = M.restaurant_mart_latest(_links(spark), log(spark, "places"), log(spark, "details"),
                                    S.stage_places, S.stage_details)
    rows = mart.collect()
    assert len(rows) == 8
    one = [r for r in rows if r.osm_ffs__meta_osm_id == 1][0]
    assert (one.gmp_pd__rating, one.gmp_pd__userRatingCount, one.gmp_pd__googleMapsUri) == ("4.3", "12", None)
    assert (one.t_ld__name, one.t_ld__rating, one.t_ld__num_reviews) == (None, "4.5", "9")
