-- Per inspection department: restaurant inspections of the 365 days up to 2025-01-15 and
-- how many contribute to no link (no passing candidate with a complete link key).
-- include linkage_candidate_pairs
, recent AS (
    SELECT
        regexp_replace(app_libelle_etablissement, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS name,
        regexp_replace(siret, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS siret,
        regexp_replace(adresse_2_ua, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS adresse_2_ua,
        regexp_replace(code_postal, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS code_postal,
        regexp_replace(libelle_commune, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS libelle_commune,
        CAST(timezone('UTC', date_inspection) AS DATE) AS date_inspection,
        regexp_replace(synthese_eval_sanit, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS synthese_eval_sanit,
        CAST(app_code_synthese_eval_sanit AS BIGINT) AS grade,
        CASE WHEN octet_length(geores) = 21 AND substr(hex(geores), 1, 10) = '0101000000' THEN geores END AS point,
        regexp_replace(reg_name, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS reg_name,
        regexp_replace(dep_name, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS dep_name,
        regexp_replace(dep_code, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS dep_code,
        regexp_replace(com_name, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS com_name,
        regexp_replace(com_code, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS com_code
    FROM inspections
    WHERE regexp_replace(filtre, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') = 'Restaurants'
      AND CAST(timezone('UTC', date_inspection) AS DATE) > DATE '2024-01-16'
      AND CAST(timezone('UTC', date_inspection) AS DATE) <= DATE '2025-01-15'
), linked AS (
    SELECT DISTINCT ea__app_libelle_etablissement, ea__siret, ea__adresse_2_ua, ea__code_postal, ea__libelle_commune,
           ea__date_inspection, ea__synthese_eval_sanit, ea__app_code_synthese_eval_sanit, ea__geores_binary,
           ea__reg_name, ea__dep_name, ea__dep_code, ea__com_name, ea__com_code
    FROM cand
    WHERE osm_ffs__name IS NOT NULL AND ea__app_libelle_etablissement IS NOT NULL
      AND (osm_ffs__normalized_name = ea__normalized_app_libelle_etablissement
           OR osm_ffs__siret = ea__siret
           OR ea__normalized_app_libelle_etablissement IS NULL
           OR edit_distance__osm_ffs_nn__ea_nale <= 3)
), flagged AS (
    SELECT recent.dep_name,
           NOT EXISTS (
               SELECT 1 FROM linked l
               WHERE l.ea__app_libelle_etablissement IS NOT DISTINCT FROM recent.name
                 AND l.ea__siret IS NOT DISTINCT FROM recent.siret
                 AND l.ea__adresse_2_ua IS NOT DISTINCT FROM recent.adresse_2_ua
                 AND l.ea__code_postal IS NOT DISTINCT FROM recent.code_postal
                 AND l.ea__libelle_commune IS NOT DISTINCT FROM recent.libelle_commune
                 AND l.ea__date_inspection IS NOT DISTINCT FROM recent.date_inspection
                 AND l.ea__synthese_eval_sanit IS NOT DISTINCT FROM recent.synthese_eval_sanit
                 AND l.ea__app_code_synthese_eval_sanit IS NOT DISTINCT FROM recent.grade
                 AND l.ea__geores_binary IS NOT DISTINCT FROM recent.point
                 AND l.ea__reg_name IS NOT DISTINCT FROM recent.reg_name
                 AND l.ea__dep_name IS NOT DISTINCT FROM recent.dep_name
                 AND l.ea__dep_code IS NOT DISTINCT FROM recent.dep_code
                 AND l.ea__com_name IS NOT DISTINCT FROM recent.com_name
                 AND l.ea__com_code IS NOT DISTINCT FROM recent.com_code
           ) AS unlinked
    FROM recent
)
SELECT dep_name AS department, count(*) AS inspections, count(*) FILTER (WHERE unlinked) AS unlinked_inspections,
       count(*) FILTER (WHERE unlinked) / count(*) AS unlinked_share
FROM flagged
GROUP BY dep_name
