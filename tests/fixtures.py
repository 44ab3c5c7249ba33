"""Small hand-built inputs: a linkage fixture with known links and lookup logs.

Every name, id and response here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import struct

from platewise.schemas import INSPECTION_COLUMNS, VENUE_COLUMNS

RADIUS = 6371008.8


def wkb(lon: float, lat: float) -> bytes:
    return struct.pack("<BIdd", 1, 1, lon, lat)


def site(s: int) -> tuple[float, float]:
    return 2.0, 48 + s / 100


def north(lon_lat, metres: float) -> tuple[float, float]:
    lon, lat = lon_lat
    return lon, lat + math.degrees(metres / RADIUS)


# (meta_osm_id, site, name, type, siret)
VENUES = [
    (1, 1, "Café de l'Été", "restaurant", None),
    (2, 2, "Chez Marcel", "restaurant", None),
    (3, 3, "Burger Express", "fast_food", "333"),
    (4, 4, "Trattoria Roma", "restaurant", None),
    (5, 5, "Le Zinc", "bar", None),
    (6, 6, "La Marée", "restaurant", "666"),
    (7, 7, None, "restaurant", "777"),
    (8, 8, "寿司", "restaurant", None),
    (9, 9, "Le Jumeau", "restaurant", None),
    (10, 9, "Le Jumeau", "restaurant", None),
    (11, 11, "Le Fournil", "restaurant", None),
    (12, 12, "Aux Deux Amis", "restaurant", ""),
]

# (row, site, north_m, name, siret, date, code, filtre)
INSPECTIONS = [
    ("a", 1, 5, "SARL CAFE DE L'ETE", "111", "2024-03-01", 2, "Restaurants"),
    ("b", 1, 5, "SARL CAFE DE L'ETE", "111", "2024-09-01", 1, "Restaurants"),
    ("c", 1, 5, "SARL CAFE DE L'ETE", "111", None, 3, "Restaurants"),
    ("d", 2, 29.9, "CHEZ MARCEL", "222", "2024-02-01", 2, "Restaurants"),
    ("e", 2, 30.1, "CHEZ MARCEL", "222", "2024-07-01", 1, "Restaurants"),
    ("f", 3, 10, "HOLDING DUPONT", "333", "2024-01-10", 3, "Restaurants"),
    ("g", 3, 10, "HOLDING DUPONT", "399", "2024-08-10", 1, "Restaurants"),
    ("h", 4, 10, "TRATTORIA ROMA 123", "441", "2024-04-01", 2, "Restaurants"),
    ("i", 4, 10, "TRATTORIA ROMA 1234", "442", "2024-04-02", 2, "Restaurants"),
    ("j", 4, 12, "TRATTORIA ROMA", "443", "2024-04-03", 1, "Restaurants"),
    ("k", 5, 0, "LE ZINC", "555", "2024-05-01", 1, "Restaurants"),
    ("l", 6, 0, None, "666", "2024-05-02", 2, "Restaurants"),
    ("m", 7, 0, "SANS NOM", "777", "2024-05-03", 2, "Restaurants"),
    ("n", 8, 20, "WOK", "888", "2024-05-04", 4, "Restaurants"),
    ("o", 9, 0, "LE JUMEAU", "999", "2024-05-05", 1, "Restaurants"),
    ("p", 11, 0, "LE FOURNIL", "110", "2024-05-06", 1, "Boulangerie"),
    ("q", 12, 0, "GROUPE MARTIN", "", "2024-05-07", 2, "Restaurants"),
]

# meta_osm_id -> (surviving row, inspection count, history size)
EXPECTED_LINKS = [
    (1, "b", 2, 3), (2, "d", 1, 1), (3, "f", 2, 2), (4, "h", 1, 1), (4, "j", 1, 1),
    (8, "n", 1, 1), (9, "o", 2, 2), (12, "q", 1, 1),
]


def venue_rows():
    rows = []
    for osm_id, s, name, typ, siret in VENUES:
        values = dict.fromkeys(VENUE_COLUMNS)
        values.update(name=name, type=typ, siret=siret, meta_osm_id=str(osm_id), meta_geo_point=wkb(*site(s)))
        rows.append(tuple(values[c] for c in VENUE_COLUMNS))
    return rows


def venue_schema():
    return ", ".join(f"{c} {'binary' if c == 'meta_geo_point' else 'string'}" for c in VENUE_COLUMNS)


def inspection_rows():
    rows = []
    for row, s, north_m, name, siret, date, code, filtre in INSPECTIONS:
        values = dict.fromkeys(INSPECTION_COLUMNS)
        values.update(
            app_libelle_etablissement=name, siret=siret, app_code_synthese_eval_sanit=code, filtre=filtre,
            geores=wkb(*north(site(s), north_m)), agrement=row,
            date_inspection=dt.datetime.fromisoformat(date + "T12:00:00+00:00") if date else None,
        )
        rows.append(tuple(values[c] for c in INSPECTION_COLUMNS))
    return rows


def inspection_schema():
    types = {"date_inspection": "timestamp", "app_code_synthese_eval_sanit": "bigint", "geores": "binary"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in INSPECTION_COLUMNS)


def raw_tables(spark):
    return (spark.createDataFrame(venue_rows(), venue_schema()),
            spark.createDataFrame(inspection_rows(), inspection_schema()))


# (log, meta_osm_id, created_at, response)
LOG_ROWS = [
    ("places", 1, "2024-11-20 18:00:00", '{"places":[{"rating":4.1,"userRatingCount":10,"googleMapsUri":"https://example.com/p/1","displayName":{"text":"Café"}}]}'),
    ("places", 1, "2024-12-01 00:00:00", '{"places":[{"rating":4.3,"userRatingCount":12},{"rating":1.5}]}'),
    ("places", 2, "2024-11-30 23:59:59", "{}"),
    ("search", 1, "2024-11-20 18:05:00", '{"data":[{"location_id":"71"}]}'),
    ("search", 1, "2024-12-02 18:05:00", '{"data":[{"location_id":"71"},{"location_id":"72"}]}'),
    ("search", 3, "2024-12-02 18:06:00", '{"data":[]}'),
    ("details", 1, "2024-11-20 18:05:01", '{"name":"Café","web_url":"https://example.com/r/71","rating":"4.0","num_reviews":"7"}'),
    ("details", 1, "2024-12-02 18:05:01", '{"name":{"fr":"Café"},"rating":"4.5","num_reviews":"9"}'),
]


def log(spark, name):
    from platewise.schemas import LOG_SCHEMA

    rows = [(i, r, dt.datetime.fromisoformat(t)) for n, i, t, r in LOG_ROWS if n == name]
    return spark.createDataFrame(rows, LOG_SCHEMA)
