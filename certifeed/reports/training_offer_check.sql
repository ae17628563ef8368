-- Whether the stored registry entitles the establishment of each partner line to deliver its certification.
WITH claims AS (
    SELECT line_id, numero_fiche, CASE WHEN length(digits) = 14 THEN digits END AS siret
    FROM (SELECT *, regexp_replace(siret_partenaire, '[^0-9]', '', 'g') AS digits FROM csv_partenaires)
),
listed AS (
    SELECT *
    FROM (
        SELECT numero_fiche AS number, regexp_replace(siret_partenaire, '[^0-9]', '', 'g') AS digits,
               true AS is_partner, habilitation_partenaire AS granted
        FROM partenaires
        UNION ALL
        SELECT numero_fiche, regexp_replace(siret_certificateur, '[^0-9]', '', 'g'), false, NULL FROM certificateurs
    )
    WHERE length(digits) = 14
),
judged AS (
    SELECT claims.*,
           CASE WHEN fiches.numero_fiche IS NULL THEN 'unknown_fiche'
                WHEN actif IS DISTINCT FROM 'ACTIVE' THEN 'not_active'
                WHEN siret IS NULL THEN 'bad_siret'
                WHEN siret IN (SELECT digits FROM listed WHERE number = claims.numero_fiche AND is_partner)
                    THEN 'partner'
                WHEN siret IN (SELECT digits FROM listed WHERE number = claims.numero_fiche) THEN 'certifier'
                WHEN siret[:9] IN (SELECT digits[:9] FROM listed WHERE number = claims.numero_fiche) THEN 'same_company'
                ELSE 'not_listed' END AS verdict
    FROM claims
    LEFT JOIN fiches ON fiches.numero_fiche = claims.numero_fiche
)
SELECT *,
       (SELECT string_agg(DISTINCT granted, ',' ORDER BY granted)
        FROM listed
        WHERE number = numero_fiche AND digits = siret AND verdict = 'partner') AS habilitations
FROM judged
