-- One row per fiche with its certifiers, block labels and occupations as joined lists.
SELECT f.numero_fiche, f.intitule, f.actif, f.nomenclature_europe_niveau AS niveau,
       (SELECT string_agg(DISTINCT nom_certificateur, ' | ' ORDER BY nom_certificateur)
        FROM certificateurs c WHERE c.numero_fiche = f.numero_fiche) AS certifier_names,
       (SELECT string_agg(bloc_competences_libelle, ' | ' ORDER BY id)
        FROM bloc_competences b WHERE b.numero_fiche = f.numero_fiche) AS block_labels,
       (SELECT string_agg(DISTINCT entry.code, ' | ' ORDER BY entry.code)
        FROM unnest(f.codes_rome) AS listed(entry)) AS rome_codes,
       (SELECT count(*) FROM partenaires p WHERE p.numero_fiche = f.numero_fiche) AS partner_count
FROM fiches f
