-- Every staged venue and staged inspection (no category filter) whose points are within
-- 30 m by haversine, by a naive join, with the distance.
WITH
v AS (
    SELECT
        CASE WHEN regexp_matches(regexp_replace(meta_osm_id, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(meta_osm_id, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS BIGINT) END AS meta_osm_id,
        regexp_replace(name, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS name,
        ('0x' || substr(hex(meta_geo_point), 25, 2) || substr(hex(meta_geo_point), 23, 2) || substr(hex(meta_geo_point), 21, 2)
              || substr(hex(meta_geo_point), 19, 2) || substr(hex(meta_geo_point), 17, 2) || substr(hex(meta_geo_point), 15, 2)
              || substr(hex(meta_geo_point), 13, 2) || substr(hex(meta_geo_point), 11, 2))::UBIGINT AS xb,
        ('0x' || substr(hex(meta_geo_point), 41, 2) || substr(hex(meta_geo_point), 39, 2) || substr(hex(meta_geo_point), 37, 2)
              || substr(hex(meta_geo_point), 35, 2) || substr(hex(meta_geo_point), 33, 2) || substr(hex(meta_geo_point), 31, 2)
              || substr(hex(meta_geo_point), 29, 2) || substr(hex(meta_geo_point), 27, 2))::UBIGINT AS yb
    FROM venues
    WHERE octet_length(meta_geo_point) = 21 AND substr(hex(meta_geo_point), 1, 10) = '0101000000'
),
e AS (
    SELECT
        regexp_replace(siret, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS siret,
        regexp_replace(app_libelle_etablissement, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS app_libelle_etablissement,
        CAST(timezone('UTC', date_inspection) AS DATE) AS date_inspection,
        ('0x' || substr(hex(geores), 25, 2) || substr(hex(geores), 23, 2) || substr(hex(geores), 21, 2)
              || substr(hex(geores), 19, 2) || substr(hex(geores), 17, 2) || substr(hex(geores), 15, 2)
              || substr(hex(geores), 13, 2) || substr(hex(geores), 11, 2))::UBIGINT AS xb,
        ('0x' || substr(hex(geores), 41, 2) || substr(hex(geores), 39, 2) || substr(hex(geores), 37, 2)
              || substr(hex(geores), 35, 2) || substr(hex(geores), 33, 2) || substr(hex(geores), 31, 2)
              || substr(hex(geores), 29, 2) || substr(hex(geores), 27, 2))::UBIGINT AS yb
    FROM inspections
    WHERE octet_length(geores) = 21 AND substr(hex(geores), 1, 10) = '0101000000'
),
vp AS (
    SELECT meta_osm_id, name,
        (CASE WHEN xb >> 63 = 1 THEN -1.0 ELSE 1.0 END)
            * ((xb & 4503599627370495) + CASE WHEN (xb >> 52) & 2047 > 0 THEN 4503599627370496 ELSE 0 END)::DOUBLE
            * pow(2.0, greatest(((xb >> 52) & 2047)::INTEGER, 1) - 1075) AS lon,
        (CASE WHEN yb >> 63 = 1 THEN -1.0 ELSE 1.0 END)
            * ((yb & 4503599627370495) + CASE WHEN (yb >> 52) & 2047 > 0 THEN 4503599627370496 ELSE 0 END)::DOUBLE
            * pow(2.0, greatest(((yb >> 52) & 2047)::INTEGER, 1) - 1075) AS lat
    FROM v
),
ep AS (
    SELECT siret, app_libelle_etablissement, date_inspection,
        (CASE WHEN xb >> 63 = 1 THEN -1.0 ELSE 1.0 END)
            * ((xb & 4503599627370495) + CASE WHEN (xb >> 52) & 2047 > 0 THEN 4503599627370496 ELSE 0 END)::DOUBLE
            * pow(2.0, greatest(((xb >> 52) & 2047)::INTEGER, 1) - 1075) AS lon,
        (CASE WHEN yb >> 63 = 1 THEN -1.0 ELSE 1.0 END)
            * ((yb & 4503599627370495) + CASE WHEN (yb >> 52) & 2047 > 0 THEN 4503599627370496 ELSE 0 END)::DOUBLE
            * pow(2.0, greatest(((yb >> 52) & 2047)::INTEGER, 1) - 1075) AS lat
    FROM e
),
pairs AS (
    SELECT vp.meta_osm_id, vp.name, ep.siret, ep.app_libelle_etablissement, ep.date_inspection,
           2 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin(radians(ep.lat - vp.lat) / 2), 2)
               + cos(radians(vp.lat)) * cos(radians(ep.lat)) * pow(sin(radians(ep.lon - vp.lon) / 2), 2)))) AS distance_m
    FROM vp JOIN ep ON abs(vp.lat - ep.lat) < 0.001
)
SELECT * FROM pairs WHERE distance_m <= 30.0
