"""Names and schemas of the store's tables and their upstream landing tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FICHES = "fiches"
CERTIFIERS = "certificateurs"
PARTNERS = "partenaires"
BLOCKS = "bloc_competences"
RUN_LOG = "sync_status"

CHILD_TABLES = (CERTIFIERS, PARTNERS, BLOCKS)
DATA_TABLES = (FICHES, *CHILD_TABLES)
STORE_TABLES = (*DATA_TABLES, RUN_LOG)

# The certification number: primary key of `fiches` and foreign key in its child tables.
NUMBER = "numero_fiche"
LEVEL = "nomenclature_europe_niveau"
ACTIVE, INACTIVE = "ACTIVE", "INACTIVE"

BASE_COLUMNS = (
    NUMBER,
    "id_fiche",
    "intitule",
    "abrege_libelle",
    "abrege_intitule",
    LEVEL,
    "nomenclature_europe_intitule",
    "accessible_nouvelle_caledonie",
    "accessible_polynesie_francaise",
    "date_dernier_jo",
    "date_decision",
    "date_fin_enregistrement",
    "date_effet",
    "type_enregistrement",
    "validation_partielle",
    "actif",
)
# Long text columns available only in the XML export.
DETAIL_COLUMNS = (
    "activites_visees",
    "capacites_attestees",
    "secteurs_activite",
    "type_emploi_accessibles",
    "reglementations_activites",
    "objectifs_contexte",
    "prerequis_entree_formation",
)
REGISTRATION_COLUMNS = (
    "date_limite_delivrance",
    "duree_enregistrement",
    "lien_url_description",
)
TEXT_COLUMNS = (*BASE_COLUMNS, *DETAIL_COLUMNS, *REGISTRATION_COLUMNS)
NESTED_COLUMNS = (
    "voies_acces",
    "statistiques",
    "codes_rome",
    "correspondances",
    "publications_jo",
)

# Access routes to a certification: initial training, apprenticeship, continuing training, work-study
# agreement, individual application and recognition of experience.
ACCESS_ROUTES = ("fi", "ca", "fc", "cq", "cl", "vae")

CERTIFIER_KEY = (NUMBER, "siret_certificateur")
PARTNER_COLUMNS = (
    NUMBER,
    "nom_partenaire",
    "siret_partenaire",
    "habilitation_partenaire",
)
BLOCK_COLUMNS = (
    NUMBER,
    "bloc_competences_code",
    "bloc_competences_libelle",
    "liste_competences",
    "modalites_evaluation",
)

PRIMARY_KEYS = {
    FICHES: (NUMBER,),
    CERTIFIERS: CERTIFIER_KEY,
    PARTNERS: ("id",),
    BLOCKS: ("id",),
    RUN_LOG: ("id",),
}


def _struct(*fields: str | tuple[str, DataType]) -> StructType:
    """Build a struct of nullable fields in the given order. Fields without a type default to string."""
    return StructType(
        [
            (
                StructField(field, StringType())
                if isinstance(field, str)
                else StructField(*field)
            )
            for field in fields
        ]
    )


def _bigint_fields(*names: str) -> list[tuple[str, DataType]]:
    return [(name, LongType()) for name in names]


_STATISTICS_SCHEMA = _struct(
    "annee",
    *_bigint_fields("certifies", "certifies_vae", "insertion_6mois", "insertion_2ans"),
)

SCHEMAS = {
    FICHES: _struct(
        *BASE_COLUMNS,
        *DETAIL_COLUMNS,
        ("voies_acces", _struct(*[(route, BooleanType()) for route in ACCESS_ROUTES])),
        "composition_jury",
        ("statistiques", ArrayType(_STATISTICS_SCHEMA)),
        ("codes_rome", ArrayType(_struct("code", "libelle"))),
        ("correspondances", ArrayType(StringType())),
        ("publications_jo", ArrayType(_struct("titre", "date"))),
        *REGISTRATION_COLUMNS,
    ),
    CERTIFIERS: _struct(*CERTIFIER_KEY, "nom_certificateur", "site_internet"),
    PARTNERS: _struct(("id", LongType()), *PARTNER_COLUMNS),
    BLOCKS: _struct(("id", LongType()), *BLOCK_COLUMNS),
    RUN_LOG: _struct(
        ("id", LongType()),
        ("synced_at", TimestampType()),
        *_bigint_fields("fiches", "certificateurs", "partenaires", "blocs"),
        ("duration_seconds", IntegerType()),
        "source",
    ),
    "feed_records": _struct(
        ("record_id", LongType()),
        ("snapshot_date", DateType()),
        "registry",
        "file_name",
        ("received_at", TimestampType()),
        "xml",
    ),
    "snapshot_manifests": _struct(
        ("snapshot_date", DateType()),
        ("record_count", LongType()),
        ("completed_at", TimestampType()),
    ),
    "export_manifests": _struct(
        "registry",
        ("snapshot_date", DateType()),
        ("record_count", LongType()),
        ("completed_at", TimestampType()),
    ),
    "landed_files": _struct(
        ("file_id", LongType()),
        "url",
        "path",
        ("landed_at", TimestampType()),
        ("content", BinaryType()),
    ),
    "catalog_responses": _struct(
        ("response_id", LongType()),
        ("fetched_at", TimestampType()),
        ("http_status", IntegerType()),
        "body",
    ),
    "csv_standard": _struct(("line_id", LongType()), *BASE_COLUMNS),
    "csv_certificateurs": _struct(
        ("line_id", LongType()), *CERTIFIER_KEY, "nom_certificateur"
    ),
    "csv_partenaires": _struct(("line_id", LongType()), *PARTNER_COLUMNS),
    "csv_blocs": _struct(
        ("line_id", LongType()),
        NUMBER,
        "bloc_competences_code",
        "bloc_competences_libelle",
    ),
}
