-- Prepared venue and restaurant-inspection pairs within 30 m (haversine), by a naive join,
-- with the edit distance of their matching keys. Points are decoded from little-endian WKB
-- through their IEEE-754 bits. Other linkage queries include this one's WITH list.
WITH
raw_v AS (
    SELECT *,
        regexp_replace(name, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS t_name,
        regexp_replace(type, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS t_type,
        regexp_replace(stars, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS t_stars,
        regexp_replace(meta_code_com, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS t_code_com,
        regexp_replace(meta_code_dep, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS t_code_dep,
        regexp_replace(meta_osm_id, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS t_osm_id,
        ('0x' || substr(hex(meta_geo_point), 25, 2) || substr(hex(meta_geo_point), 23, 2) || substr(hex(meta_geo_point), 21, 2)
              || substr(hex(meta_geo_point), 19, 2) || substr(hex(meta_geo_point), 17, 2) || substr(hex(meta_geo_point), 15, 2)
              || substr(hex(meta_geo_point), 13, 2) || substr(hex(meta_geo_point), 11, 2))::UBIGINT AS xb,
        ('0x' || substr(hex(meta_geo_point), 41, 2) || substr(hex(meta_geo_point), 39, 2) || substr(hex(meta_geo_point), 37, 2)
              || substr(hex(meta_geo_point), 35, 2) || substr(hex(meta_geo_point), 33, 2) || substr(hex(meta_geo_point), 31, 2)
              || substr(hex(meta_geo_point), 29, 2) || substr(hex(meta_geo_point), 27, 2))::UBIGINT AS yb
    FROM venues
    WHERE octet_length(meta_geo_point) = 21 AND substr(hex(meta_geo_point), 1, 10) = '0101000000'
),
v AS (
    SELECT
        t_name AS name, t_type AS type,
        CASE WHEN regexp_matches(t_stars, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(t_stars AS DOUBLE) END AS stars,
        regexp_replace(siret, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS siret,
        regexp_replace(meta_name_com, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS meta_name_com,
        CASE WHEN regexp_matches(t_code_com, '^[+-]?[0-9]+$') THEN TRY_CAST(t_code_com AS BIGINT) END AS meta_code_com,
        regexp_replace(meta_name_dep, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS meta_name_dep,
        CASE WHEN regexp_matches(t_code_dep, '^[+-]?[0-9]+$') THEN TRY_CAST(t_code_dep AS BIGINT) END AS meta_code_dep,
        regexp_replace(meta_name_reg, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS meta_name_reg,
        (CASE WHEN xb >> 63 = 1 THEN -1.0 ELSE 1.0 END)
            * ((xb & 4503599627370495) + CASE WHEN (xb >> 52) & 2047 > 0 THEN 4503599627370496 ELSE 0 END)::DOUBLE
            * pow(2.0, greatest(((xb >> 52) & 2047)::INTEGER, 1) - 1075) AS lon,
        (CASE WHEN yb >> 63 = 1 THEN -1.0 ELSE 1.0 END)
            * ((yb & 4503599627370495) + CASE WHEN (yb >> 52) & 2047 > 0 THEN 4503599627370496 ELSE 0 END)::DOUBLE
            * pow(2.0, greatest(((yb >> 52) & 2047)::INTEGER, 1) - 1075) AS lat,
        CASE WHEN regexp_matches(t_osm_id, '^[+-]?[0-9]+$') THEN TRY_CAST(t_osm_id AS BIGINT) END AS meta_osm_id,
        regexp_replace(lower(regexp_replace(strip_accents(t_name), '[^a-zA-Z0-9]', '', 'g')),
                       '(sarl|sas|eurl|scs|scop|sasu|scic)', '', 'g') AS normalized_name,
        meta_geo_point AS meta_geo_point_binary
    FROM raw_v
    WHERE t_type IN ('restaurant', 'fast_food')
),
raw_e AS (
    SELECT *,
        regexp_replace(app_libelle_etablissement, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS t_name,
        ('0x' || substr(hex(geores), 25, 2) || substr(hex(geores), 23, 2) || substr(hex(geores), 21, 2)
              || substr(hex(geores), 19, 2) || substr(hex(geores), 17, 2) || substr(hex(geores), 15, 2)
              || substr(hex(geores), 13, 2) || substr(hex(geores), 11, 2))::UBIGINT AS xb,
        ('0x' || substr(hex(geores), 41, 2) || substr(hex(geores), 39, 2) || substr(hex(geores), 37, 2)
              || substr(hex(geores), 35, 2) || substr(hex(geores), 33, 2) || substr(hex(geores), 31, 2)
              || substr(hex(geores), 29, 2) || substr(hex(geores), 27, 2))::UBIGINT AS yb
    FROM inspections
    WHERE octet_length(geores) = 21 AND substr(hex(geores), 1, 10) = '0101000000'
      AND regexp_replace(filtre, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') = 'Restaurants'
),
e AS (
    SELECT
        t_name AS app_libelle_etablissement,
        regexp_replace(siret, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS siret,
        regexp_replace(adresse_2_ua, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS adresse_2_ua,
        regexp_replace(code_postal, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS code_postal,
        regexp_replace(libelle_commune, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS libelle_commune,
        CAST(timezone('UTC', date_inspection) AS DATE) AS date_inspection,
        regexp_replace(synthese_eval_sanit, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS synthese_eval_sanit,
        CAST(app_code_synthese_eval_sanit AS BIGINT) AS app_code_synthese_eval_sanit,
        (CASE WHEN xb >> 63 = 1 THEN -1.0 ELSE 1.0 END)
            * ((xb & 4503599627370495) + CASE WHEN (xb >> 52) & 2047 > 0 THEN 4503599627370496 ELSE 0 END)::DOUBLE
            * pow(2.0, greatest(((xb >> 52) & 2047)::INTEGER, 1) - 1075) AS lon,
        (CASE WHEN yb >> 63 = 1 THEN -1.0 ELSE 1.0 END)
            * ((yb & 4503599627370495) + CASE WHEN (yb >> 52) & 2047 > 0 THEN 4503599627370496 ELSE 0 END)::DOUBLE
            * pow(2.0, greatest(((yb >> 52) & 2047)::INTEGER, 1) - 1075) AS lat,
        regexp_replace(reg_name, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS reg_name,
        regexp_replace(dep_name, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS dep_name,
        regexp_replace(dep_code, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS dep_code,
        regexp_replace(com_name, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS com_name,
        regexp_replace(com_code, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS com_code,
        regexp_replace(lower(regexp_replace(strip_accents(t_name), '[^a-zA-Z0-9]', '', 'g')),
                       '(sarl|sas|eurl|scs|scop|sasu|scic)', '', 'g') AS normalized_app_libelle_etablissement,
        geores AS geores_binary
    FROM raw_e
),
cand AS (
    SELECT
        v.name AS osm_ffs__name, v.type AS osm_ffs__type, v.stars AS osm_ffs__stars, v.siret AS osm_ffs__siret,
        v.meta_name_com AS osm_ffs__meta_name_com, v.meta_code_com AS osm_ffs__meta_code_com,
        v.meta_name_dep AS osm_ffs__meta_name_dep, v.meta_code_dep AS osm_ffs__meta_code_dep,
        v.meta_name_reg AS osm_ffs__meta_name_reg, {'lon': v.lon, 'lat': v.lat} AS osm_ffs__meta_geo_point,
        v.meta_osm_id AS osm_ffs__meta_osm_id, v.normalized_name AS osm_ffs__normalized_name,
        round(v.lat, 4) AS osm_ffs__meta_geo_point_latitude, round(v.lon, 4) AS osm_ffs__meta_geo_point_longitude,
        v.meta_geo_point_binary AS osm_ffs__meta_geo_point_binary,
        e.app_libelle_etablissement AS ea__app_libelle_etablissement, e.siret AS ea__siret,
        e.adresse_2_ua AS ea__adresse_2_ua, e.code_postal AS ea__code_postal, e.libelle_commune AS ea__libelle_commune,
        e.date_inspection AS ea__date_inspection, e.synthese_eval_sanit AS ea__synthese_eval_sanit,
        e.app_code_synthese_eval_sanit AS ea__app_code_synthese_eval_sanit, {'lon': e.lon, 'lat': e.lat} AS ea__geores,
        e.reg_name AS ea__reg_name, e.dep_name AS ea__dep_name, e.dep_code AS ea__dep_code, e.com_name AS ea__com_name,
        e.com_code AS ea__com_code, e.normalized_app_libelle_etablissement AS ea__normalized_app_libelle_etablissement,
        e.adresse_2_ua || ', ' || e.code_postal || ', ' || e.libelle_commune AS ea__full_address,
        round(e.lat, 4) AS ea__geores_latitude, round(e.lon, 4) AS ea__geores_longitude, e.geores_binary AS ea__geores_binary,
        CAST(levenshtein(v.normalized_name, e.normalized_app_libelle_etablissement) AS INTEGER)
            AS edit_distance__osm_ffs_nn__ea_nale
    FROM v JOIN e
      ON abs(v.lat - e.lat) < 0.001
     AND 2 * 6371008.8 * asin(sqrt(least(1.0,
             pow(sin(radians(e.lat - v.lat) / 2), 2)
             + cos(radians(v.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.lon - v.lon) / 2), 2)))) <= 30.0
)
SELECT * FROM cand
