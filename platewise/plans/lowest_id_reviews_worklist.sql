-- Reviews worklist as of 2025-01-15: as the places worklist, against the search log, with
-- half the limit by true division.
-- include restaurant_inspection_links
, done AS (
    SELECT DISTINCT meta_osm_id FROM search_log WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
), budget AS (
    SELECT greatest(0.0, ((SELECT count(DISTINCT osm_ffs__meta_osm_id) FROM links) // 2) / 2.0
                         - (SELECT count(*) FROM done)) AS remaining
), ranked AS (
    SELECT osm_ffs__name, osm_ffs__meta_geo_point_latitude, osm_ffs__meta_geo_point_longitude, osm_ffs__meta_osm_id,
           CAST(rank() OVER (ORDER BY osm_ffs__meta_osm_id ASC NULLS FIRST) AS INTEGER) AS ranking
    FROM links
    WHERE osm_ffs__meta_osm_id NOT IN (SELECT meta_osm_id FROM done)
)
SELECT ranked.* FROM ranked, budget WHERE ranking <= remaining
