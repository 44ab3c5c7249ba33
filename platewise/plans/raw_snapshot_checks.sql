-- The seven data-quality checks over the raw venue and inspection snapshots.
WITH v AS (
    SELECT
        count(*) AS n,
        count(*) FILTER (WHERE regexp_matches(regexp_replace(stars, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g'),
                                              '^[+-]?[0-9]+(\.[0-9]+)?$')
                         AND NOT (TRY_CAST(regexp_replace(stars, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g')
                                  AS DOUBLE) BETWEEN 0 AND 5)) AS bad_stars,
        count(*) FILTER (WHERE meta_geo_point IS NOT NULL AND NOT (octet_length(meta_geo_point) = 21
                         AND substr(hex(meta_geo_point), 1, 10) IN ('0101000000', '0000000001'))) AS bad_point
    FROM venues
), i AS (
    SELECT
        count(*) AS n,
        count(*) FILTER (WHERE length(code_postal) <> 5) AS bad_postcode,
        count(*) FILTER (WHERE NOT (app_code_synthese_eval_sanit BETWEEN 1 AND 5)) AS bad_grade,
        count(*) FILTER (WHERE geores IS NOT NULL AND NOT (octet_length(geores) = 21
                         AND substr(hex(geores), 1, 10) IN ('0101000000', '0000000001'))) AS bad_point
    FROM inspections
), report AS (
    SELECT 'venues' AS "table", 'row_count' AS "check", CAST(NULL AS VARCHAR) AS "column", greatest(0, 155000 - n) AS failures FROM v
    UNION ALL SELECT 'venues', 'between', 'stars', bad_stars FROM v
    UNION ALL SELECT 'venues', 'point_type', 'meta_geo_point', bad_point FROM v
    UNION ALL SELECT 'inspections', 'row_count', NULL, greatest(0, 40000 - n) FROM i
    UNION ALL SELECT 'inspections', 'length', 'code_postal', bad_postcode FROM i
    UNION ALL SELECT 'inspections', 'between', 'app_code_synthese_eval_sanit', bad_grade FROM i
    UNION ALL SELECT 'inspections', 'point_type', 'geores', bad_point FROM i
)
SELECT "table", "check", "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM report
