-- Places lookups left this month (as of 2025-01-15): the limit is the number of distinct
-- venue ids over the whole places log.
WITH month_keys AS (
    SELECT count(DISTINCT meta_osm_id) AS n FROM places_log WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
), total AS (
    SELECT count(DISTINCT meta_osm_id) AS l FROM places_log
)
SELECT TIMESTAMP '2025-01-01 00:00:00' AS month_start,
       month_keys.n AS keys_this_month,
       greatest(0, total.l - month_keys.n) AS remaining
FROM month_keys, total
