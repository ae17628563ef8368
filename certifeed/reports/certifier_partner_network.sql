-- The active fiches that each certifier shares with each partner, and their share of its offer.
WITH delivered AS (
    SELECT DISTINCT numero_fiche, regexp_replace(siret_partenaire, '[^0-9]', '', 'g') AS siret
    FROM partenaires
    WHERE length(siret) = 14
),
certified AS (
    SELECT DISTINCT numero_fiche, regexp_replace(siret_certificateur, '[^0-9]', '', 'g') AS siret
    FROM certificateurs
    JOIN fiches USING (numero_fiche)
    WHERE length(siret) = 14 AND actif = 'ACTIVE'
),
offers AS (SELECT *, count(*) OVER (PARTITION BY siret) AS offer_size FROM certified)
SELECT o.siret AS certifier_siret, d.siret AS partner_siret,
       count(*) AS shared_fiches, count(*) / o.offer_size AS offer_share
FROM offers o
JOIN delivered d USING (numero_fiche)
GROUP BY o.siret, d.siret, o.offer_size
