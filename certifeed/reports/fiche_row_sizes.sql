-- The size in bytes of each fiche's base and detail columns, and the largest of them.
WITH measured AS (
    SELECT numero_fiche, to_json(struct_pack(
               numero_fiche, id_fiche, intitule, abrege_libelle, abrege_intitule, nomenclature_europe_niveau,
               nomenclature_europe_intitule, accessible_nouvelle_caledonie, accessible_polynesie_francaise,
               date_dernier_jo, date_decision, date_fin_enregistrement, date_effet, type_enregistrement,
               validation_partielle, actif, activites_visees, capacites_attestees, secteurs_activite,
               type_emploi_accessibles, reglementations_activites, objectifs_contexte, prerequis_entree_formation
           )) AS cells
    FROM fiches
),
sizes AS (
    SELECT numero_fiche, place, name, coalesce(strlen(cells ->> name), 4) AS bytes
    FROM measured, unnest(json_keys(cells)) WITH ORDINALITY AS listed(name, place)
)
SELECT numero_fiche, sum(bytes)::BIGINT AS size_bytes,
       first(name ORDER BY bytes DESC, place) AS largest_column, max(bytes) AS largest_bytes
FROM sizes
GROUP BY numero_fiche
