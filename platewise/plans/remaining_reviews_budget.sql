-- Reviews lookups left this month (as of 2025-01-15) under half the limit, by true
-- division; the limit is the number of distinct venue ids over the whole search log.
WITH month_keys AS (
    SELECT count(DISTINCT meta_osm_id) AS n FROM search_log WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
), total AS (
    SELECT count(DISTINCT meta_osm_id) AS l FROM search_log
)
SELECT TIMESTAMP '2025-01-01 00:00:00' AS month_start,
       month_keys.n AS search_keys,
       greatest(0.0, total.l / 2.0 - month_keys.n) AS remaining
FROM month_keys, total
