-- The fiches whose publisher id the CSV export lacks, and the children that go with each.
SELECT f.numero_fiche, f.id_fiche,
       (SELECT count(*) FROM certificateurs c WHERE c.numero_fiche = f.numero_fiche) AS certifier_count,
       (SELECT count(*) FROM partenaires p WHERE p.numero_fiche = f.numero_fiche) AS partner_count,
       (SELECT count(*) FROM bloc_competences b WHERE b.numero_fiche = f.numero_fiche) AS block_count
FROM fiches f
WHERE NOT EXISTS (SELECT 1 FROM csv_standard s WHERE s.id_fiche = f.id_fiche)
