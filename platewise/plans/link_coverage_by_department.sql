-- Per venue department: located restaurant venues, how many link to an inspection, and the
-- linked share.
-- include restaurant_inspection_links
, located AS (
    SELECT meta_name_dep AS department, count(DISTINCT meta_osm_id) AS venues FROM v GROUP BY 1
), linked AS (
    SELECT osm_ffs__meta_name_dep AS department, count(DISTINCT osm_ffs__meta_osm_id) AS linked_venues FROM passing GROUP BY 1
)
SELECT located.department, located.venues, coalesce(linked.linked_venues, 0) AS linked_venues,
       CASE WHEN located.venues > 0 THEN coalesce(linked.linked_venues, 0) / located.venues END AS linked_share
FROM located LEFT JOIN linked ON located.department IS NOT DISTINCT FROM linked.department
