-- The partners whose SIRET digits start with 012, with the title and status of their fiche.
SELECT p.id, p.numero_fiche, p.nom_partenaire, p.siret_partenaire,
       regexp_replace(p.siret_partenaire, '[^0-9]', '', 'g') AS siret_digits,
       p.habilitation_partenaire, f.intitule, f.actif
FROM partenaires p
LEFT JOIN fiches f ON f.numero_fiche = p.numero_fiche
WHERE starts_with(siret_digits, '012')
