-- Rating, map link, rating count and display name of the first place of each logged places
-- response, as text; objects, arrays and JSON null give NULL.
SELECT meta_osm_id, created_at,
    CASE WHEN json_type(response, '$.places[0].rating') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
         ELSE json_extract_string(response, '$.places[0].rating') END AS rating,
    CASE WHEN json_type(response, '$.places[0].googleMapsUri') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
         ELSE json_extract_string(response, '$.places[0].googleMapsUri') END AS googleMapsUri,
    CASE WHEN json_type(response, '$.places[0].userRatingCount') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
         ELSE json_extract_string(response, '$.places[0].userRatingCount') END AS userRatingCount,
    CASE WHEN json_type(response, '$.places[0].displayName.text') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
         ELSE json_extract_string(response, '$.places[0].displayName.text') END AS displayName
FROM places_log
