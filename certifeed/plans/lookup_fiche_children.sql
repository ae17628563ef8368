-- All certifiers, partners and skill blocks of two fiches.
SELECT *
FROM (
    SELECT 'certificateurs' AS table_name, numero_fiche, siret_certificateur AS child_key,
           siret_certificateur AS code, nom_certificateur AS label
    FROM certificateurs
    UNION ALL
    SELECT 'partenaires', numero_fiche, id::VARCHAR, siret_partenaire, nom_partenaire FROM partenaires
    UNION ALL
    SELECT 'bloc_competences', numero_fiche, id::VARCHAR, bloc_competences_code, bloc_competences_libelle
    FROM bloc_competences
)
WHERE numero_fiche IN ('RNCP37395', 'RS5000')
