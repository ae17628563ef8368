-- The fiches mirrored from the CSV export by publisher id, with the action taken on each.
WITH latest AS (
    SELECT * EXCLUDE (line_id)
    FROM csv_standard
    WHERE id_fiche IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id_fiche)
),
changes AS (
    SELECT l.*, f.numero_fiche AS previous_number,
           f.activites_visees, f.capacites_attestees, f.secteurs_activite, f.type_emploi_accessibles,
           f.reglementations_activites, f.objectifs_contexte, f.prerequis_entree_formation,
           CASE WHEN f.numero_fiche IS NULL THEN 'insert' ELSE 'update' END AS action
    FROM latest l
    LEFT JOIN fiches f ON f.id_fiche = l.id_fiche
    UNION ALL BY NAME
    SELECT f.*, f.numero_fiche AS previous_number, 'delete' AS action
    FROM fiches f
    ANTI JOIN latest l ON f.id_fiche = l.id_fiche
)
SELECT id_fiche, numero_fiche, intitule, abrege_libelle, abrege_intitule, nomenclature_europe_niveau,
       nomenclature_europe_intitule, accessible_nouvelle_caledonie, accessible_polynesie_francaise, date_dernier_jo,
       date_decision, date_fin_enregistrement, date_effet, type_enregistrement, validation_partielle, actif,
       activites_visees, capacites_attestees, secteurs_activite, type_emploi_accessibles, reglementations_activites,
       objectifs_contexte, prerequis_entree_formation, previous_number, action
FROM changes
