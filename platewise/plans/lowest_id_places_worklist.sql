-- Places worklist as of 2025-01-15: link rows whose venue id was not logged this month,
-- ranked by id (NULL first, ties share a rank), kept while the rank fits the remaining
-- budget. The limit is half the distinct linked venue ids, rounded down.
-- include restaurant_inspection_links
, done AS (
    SELECT DISTINCT meta_osm_id FROM places_log WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
), budget AS (
    SELECT greatest(0, (SELECT count(DISTINCT osm_ffs__meta_osm_id) FROM links) // 2 - (SELECT count(*) FROM done)) AS remaining
), ranked AS (
    SELECT osm_ffs__name, osm_ffs__meta_osm_id, ea__adresse_2_ua, ea__code_postal, ea__com_name,
           CAST(rank() OVER (ORDER BY osm_ffs__meta_osm_id ASC NULLS FIRST) AS INTEGER) AS ranking
    FROM links
    WHERE osm_ffs__meta_osm_id NOT IN (SELECT meta_osm_id FROM done)
)
SELECT ranked.* FROM ranked, budget WHERE ranking <= remaining
