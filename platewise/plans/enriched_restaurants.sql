-- The analysis table: every link with the fields of every logged places response and every
-- logged details response of its venue id (left joins, so several responses multiply).
-- include restaurant_inspection_links
, places AS (
    SELECT meta_osm_id,
        CASE WHEN json_type(response, '$.places[0].rating') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(response, '$.places[0].rating') END AS rating,
        CASE WHEN json_type(response, '$.places[0].googleMapsUri') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(response, '$.places[0].googleMapsUri') END AS googleMapsUri,
        CASE WHEN json_type(response, '$.places[0].userRatingCount') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(response, '$.places[0].userRatingCount') END AS userRatingCount,
        CASE WHEN json_type(response, '$.places[0].displayName.text') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(response, '$.places[0].displayName.text') END AS displayName
    FROM places_log
), details AS (
    SELECT meta_osm_id,
        CASE WHEN json_type(response, '$.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(response, '$.name') END AS name,
        CASE WHEN json_type(response, '$.web_url') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(response, '$.web_url') END AS web_url,
        CASE WHEN json_type(response, '$.rating') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(response, '$.rating') END AS rating,
        CASE WHEN json_type(response, '$.num_reviews') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(response, '$.num_reviews') END AS num_reviews
    FROM details_log
), mart AS (
    SELECT links.*,
           p.rating AS gmp_pd__rating, p.googleMapsUri AS gmp_pd__googleMapsUri,
           p.userRatingCount AS gmp_pd__userRatingCount, p.displayName AS gmp_pd__displayName,
           d.name AS t_ld__name, d.web_url AS t_ld__web_url, d.rating AS t_ld__rating, d.num_reviews AS t_ld__num_reviews
    FROM links
    LEFT JOIN places p ON links.osm_ffs__meta_osm_id = p.meta_osm_id
    LEFT JOIN details d ON links.osm_ffs__meta_osm_id = d.meta_osm_id
)
SELECT * FROM mart
