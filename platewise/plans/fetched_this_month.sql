-- Venue ids fetched this month (as of 2025-01-15) per provider log, with the latest fetch.
SELECT 'places' AS log, meta_osm_id, max(created_at) AS last_created_at
FROM places_log WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY meta_osm_id
UNION ALL
SELECT 'search', meta_osm_id, max(created_at)
FROM search_log WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY meta_osm_id
UNION ALL
SELECT 'details', meta_osm_id, max(created_at)
FROM details_log WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY meta_osm_id
