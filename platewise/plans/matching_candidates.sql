-- Candidate pairs passing at least one match rule, with each rule's three-valued flag.
-- include linkage_candidate_pairs
SELECT osm_ffs__meta_osm_id, osm_ffs__name, ea__app_libelle_etablissement, ea__siret, ea__date_inspection,
       name_equal, siret_equal, name_missing, within_edits
FROM (
    SELECT *,
           osm_ffs__normalized_name = ea__normalized_app_libelle_etablissement AS name_equal,
           osm_ffs__siret = ea__siret AS siret_equal,
           ea__normalized_app_libelle_etablissement IS NULL AS name_missing,
           edit_distance__osm_ffs_nn__ea_nale <= 3 AS within_edits
    FROM cand
)
WHERE coalesce(name_equal OR siret_equal OR name_missing OR within_edits, false)
