import datetime as dt

from platewise.operators import insights as I
from platewise.operators import staging as S

D = dt.date


def test_grade_trend(spark):
    rows = [("Ain", 1, D(2024, 1, 5), 2), ("Ain", 1, D(2024, 1, 5), 1), ("Ain", 1, D(2024, 5, 1), 3), ("Ain", 2, D(2024, 5, 2), 4), ("Ain", 2, D(2024, 8, 2), 2),
            ("Ain", 2, D(2024, 8, 2), 2), ("Ain", 3, None, 1), ("Ain", 3, D(2024, 8, 3), 6), ("Ain", None, D(2024, 8, 3), 1), (None, 9, D(2023, 12, 31), 1)]
    table = spark.createDataFrame(rows, "osm_ffs__meta_name_dep string, osm_ffs__meta_osm_id long, ea__date_inspection date, ea__app_code_synthese_eval_sanit int")
    found = {tuple(r) for r in I.grade_trend(table).collect()}
    assert found == {(None, D(2023, 10, 1), 1, 0, 0, 0.0, 0.0), ("Ain", D(2024, 1, 1), 1, 0, 0, 0.0, 0.0),
                     ("Ain", D(2024, 4, 1), 2, 0, 1, 0.0, 0.5), ("Ain", D(2024, 7, 1), 2, 1, 0, 0.5, 0.0)}


def test_rating_periods(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    # Made-up responses.
    rows = [(1, '{"rating":"4"}', at(1)), (1, '{"rating":"4.0"}', at(3)), (1, '{"rating":"4.5"}', at(2)), (1, '{"rating":"4.0"}', at(3)), (1, '{"rating":"x"}', at(4)), (1, "{}", at(5)), (2, "{}", at(1))]
    found = I.rating_periods(spark.createDataFrame(rows, "meta_osm_id long, response string, created_at timestamp_ntz"), S.stage_details)
    assert {tuple(r) for r in found.collect()} == {
        (1, at(1), at(2), 4.0, 1, None), (1, at(2), at(3), 4.5, 1, 0.5), (1, at(3), at(4), 4.0, 1, -0.5), (1, at(4), None, None, 2, None), (2, at(1), None, None, 1, None)}


def test_town_guide(spark):
    day = D(2024, 3, 1)
    rows = [("A", 1, "x", day, 1, "4.5", "10"), ("A", 1, "x", D(2023, 3, 1), 4, "4.5", "10"), ("A", 2, "y", day, 1, "4.5", "10"), ("A", 3, "z", day, 1, "4.5", None),
            ("A", 4, "w", day, 2, "5", "9"), ("A", 5, "v", day, 1, "high", "9"), ("B", 6, "u", day, 1, "3", "1.5"), ("B", None, "t", day, 1, "5", "1")]
    names = ("meta_name_com string", "meta_osm_id long", "name string")
    table = spark.createDataFrame([("D", *r) for r in rows], ", ".join(f"osm_ffs__{n}" for n in ("meta_name_dep string", *names))
                                  + ", ea__date_inspection date, ea__app_code_synthese_eval_sanit int, gmp_pd__rating string, gmp_pd__userRatingCount string")
    found = {(r.town, r.meta_osm_id): (r.ranking, r.rating, r.rating_count) for r in I.town_guide(table).collect()}
    assert found == {("A", 1): (1, 4.5, 10), ("A", 2): (1, 4.5, 10), ("A", 3): (3, 4.5, None), ("B", 6): (1, 3.0, None)}
