-- Name, web link, rating and review count of each logged details response, as text;
-- objects, arrays and JSON null give NULL.
SELECT meta_osm_id, created_at,
    CASE WHEN json_type(response, '$.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
         ELSE json_extract_string(response, '$.name') END AS name,
    CASE WHEN json_type(response, '$.web_url') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
         ELSE json_extract_string(response, '$.web_url') END AS web_url,
    CASE WHEN json_type(response, '$.rating') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
         ELSE json_extract_string(response, '$.rating') END AS rating,
    CASE WHEN json_type(response, '$.num_reviews') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
         ELSE json_extract_string(response, '$.num_reviews') END AS num_reviews
FROM details_log
