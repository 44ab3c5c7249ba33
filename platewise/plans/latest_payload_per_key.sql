-- The latest logged response per provider log and venue id (greatest time, then greatest
-- response text).
WITH rows AS (
    SELECT 'places' AS log, meta_osm_id, response, created_at FROM places_log
    UNION ALL SELECT 'search', meta_osm_id, response, created_at FROM search_log
    UNION ALL SELECT 'details', meta_osm_id, response, created_at FROM details_log
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY log, meta_osm_id ORDER BY created_at DESC, response DESC) AS rn
    FROM rows
)
SELECT log, meta_osm_id, response, created_at FROM ranked WHERE rn = 1
