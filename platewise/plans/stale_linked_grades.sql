-- Linked venues whose latest linked inspection is older than 18 months before 2025-01-15
-- (or undated), with the whole months since that inspection.
-- include restaurant_inspection_links
, per_venue AS (
    SELECT osm_ffs__meta_osm_id AS meta_osm_id, min(osm_ffs__name) AS name, max(ea__date_inspection) AS latest_inspection
    FROM passing WHERE osm_ffs__meta_osm_id IS NOT NULL GROUP BY 1
)
SELECT meta_osm_id, name, latest_inspection,
       CAST(floor(datediff('month', latest_inspection, DATE '2025-01-15')
                  - CASE WHEN day(latest_inspection) > 15 THEN 1 ELSE 0 END) AS INTEGER) AS months_since
FROM per_venue
WHERE latest_inspection IS NULL OR latest_inspection < DATE '2023-07-15'
