-- The location id of the first hit of each logged search, as text; later hits never count.
SELECT meta_osm_id, created_at,
    CASE WHEN json_type(response, '$.data[0].location_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
         ELSE json_extract_string(response, '$.data[0].location_id') END AS location_id
FROM search_log
