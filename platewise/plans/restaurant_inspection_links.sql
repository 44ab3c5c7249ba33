-- Links of restaurant venues to food-safety inspections, written as a naive join: every
-- prepared venue against every prepared restaurant inspection, kept when the haversine
-- distance is at most 30 m; then count and history per link key over all candidates, and
-- the latest candidate passing the match rule. Points are decoded from little-endian WKB
-- through their IEEE-754 bits.
-- include linkage_candidate_pairs
, history AS (
    SELECT osm_ffs__name, osm_ffs__meta_geo_point_binary, ea__app_libelle_etablissement, ea__geores_binary,
           count(ea__date_inspection) AS nombre_controles_sanitaires,
           list(to_json({'ea-date_inspection': ea__date_inspection,
                         'ea-app_code_synthese_eval_sanit': ea__app_code_synthese_eval_sanit})::VARCHAR
                ORDER BY ea__date_inspection NULLS FIRST, ea__app_code_synthese_eval_sanit NULLS FIRST)
               AS controles_sanitaires
    FROM cand
    GROUP BY ALL
),
passing AS (
    SELECT *, row_number() OVER (
        PARTITION BY osm_ffs__name, osm_ffs__meta_geo_point_binary, ea__app_libelle_etablissement, ea__geores_binary
        ORDER BY ea__date_inspection DESC NULLS LAST, osm_ffs__meta_osm_id NULLS FIRST,
                 ea__app_code_synthese_eval_sanit NULLS FIRST, osm_ffs__type NULLS FIRST, osm_ffs__stars NULLS FIRST,
                 osm_ffs__siret NULLS FIRST, osm_ffs__meta_name_com NULLS FIRST, osm_ffs__meta_code_com NULLS FIRST,
                 osm_ffs__meta_name_dep NULLS FIRST, osm_ffs__meta_code_dep NULLS FIRST, osm_ffs__meta_name_reg NULLS FIRST,
                 ea__siret NULLS FIRST, ea__adresse_2_ua NULLS FIRST, ea__code_postal NULLS FIRST,
                 ea__libelle_commune NULLS FIRST, ea__synthese_eval_sanit NULLS FIRST, ea__reg_name NULLS FIRST,
                 ea__dep_name NULLS FIRST, ea__dep_code NULLS FIRST, ea__com_name NULLS FIRST, ea__com_code NULLS FIRST
    ) AS rn
    FROM cand
    WHERE osm_ffs__name IS NOT NULL AND ea__app_libelle_etablissement IS NOT NULL
      AND (osm_ffs__normalized_name = ea__normalized_app_libelle_etablissement
           OR osm_ffs__siret = ea__siret
           OR ea__normalized_app_libelle_etablissement IS NULL
           OR edit_distance__osm_ffs_nn__ea_nale <= 3)
),
links AS (
    SELECT p.* EXCLUDE (rn), h.nombre_controles_sanitaires, h.controles_sanitaires
    FROM passing p
    JOIN history h USING (osm_ffs__name, osm_ffs__meta_geo_point_binary, ea__app_libelle_etablissement, ea__geores_binary)
    WHERE p.rn = 1
)
SELECT * FROM links
