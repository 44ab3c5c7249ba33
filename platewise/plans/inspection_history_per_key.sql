-- Per link key (NULL parts grouped together): dated candidates and the sorted history of
-- every candidate's date and grade.
-- include linkage_candidate_pairs
SELECT osm_ffs__name, osm_ffs__meta_geo_point_binary, ea__app_libelle_etablissement, ea__geores_binary,
       count(ea__date_inspection) AS nombre_controles_sanitaires,
       list(to_json({'ea-date_inspection': ea__date_inspection,
                     'ea-app_code_synthese_eval_sanit': ea__app_code_synthese_eval_sanit})::VARCHAR
            ORDER BY ea__date_inspection NULLS FIRST, ea__app_code_synthese_eval_sanit NULLS FIRST)
           AS controles_sanitaires
FROM cand
GROUP BY ALL
