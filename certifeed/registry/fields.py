"""The schema of a `FICHE` record and the columns extracted from it.

Each column declares the tags it needs, so Spark parses only the parts of the record
required by the requested columns.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    get,
    struct,
    transform,
    when,
)

from certifeed.functions.dates import iso_to_dmy
from certifeed.functions.lists import (
    concat_lists,
    distinct_in_order,
    deduplicate_by_key,
    length_of,
    null_if_empty,
    sort_array_stable_desc,
    bind_once,
)
from certifeed.functions.text import digits_to_int, map_with_passthrough, null_to_empty
from certifeed.functions.xml import (
    TEXT,
    get_children_of_first,
    get_children_of_all,
    group,
    raw_value,
    value,
)
from certifeed.registry.schema import (
    ACCESS_ROUTES,
    ACTIVE,
    BLOCKS,
    CERTIFIERS,
    DETAIL_COLUMNS,
    INACTIVE,
    LEVEL,
    NUMBER,
    PARTNERS,
    TEXT_COLUMNS,
)

YES, NO = "Oui", "Non"
# Maps the export's active flag to the stored status.
STATUS_MAPPING = {YES: ACTIVE, NO: INACTIVE}

DATE_COLUMNS = (
    "date_dernier_jo",
    "date_decision",
    "date_fin_enregistrement",
    "date_effet",
    "date_limite_delivrance",
)
# Text columns come from the tag of the same name in upper case, except for these.
NESTED_TAG_PATHS = {
    "abrege_libelle": ("ABREGE", "CODE"),
    "abrege_intitule": ("ABREGE", "LIBELLE"),
    LEVEL: ("NOMENCLATURE_EUROPE", "NIVEAU"),
    "nomenclature_europe_intitule": ("NOMENCLATURE_EUROPE", "LIBELLE"),
}
ROUTE_TAGS = tuple(f"SI_JURY_{route.upper()}" for route in ACCESS_ROUTES)
# The three lists of official notices, in concatenation order.
NOTICE_TAGS = (
    "PUBLICATION_DECRET_GENERAL",
    "PUBLICATION_DECRET_CREATION",
    "PUBLICATION_DECRET_AUTRE",
)

# Source XML tag for each field of a list entry.
STATISTICS_TAGS = {
    "certifies": "NOMBRE_CERTIFIES",
    "certifies_vae": "NOMBRE_CERTIFIES_VAE",
    "insertion_6mois": "TAUX_INSERTION_GLOBAL_6MOIS",
    "insertion_2ans": "TAUX_INSERTION_METIER_2ANS",
}
CERTIFIER_TAGS = {
    "nom_certificateur": "NOM_CERTIFICATEUR",
    "site_internet": "SITE_INTERNET",
}
PARTNER_TAGS = {
    "nom_partenaire": "NOM_PARTENAIRE",
    "siret_partenaire": "SIRET_PARTENAIRE",
    "habilitation_partenaire": "HABILITATION_PARTENAIRE",
}
BLOCK_TAGS = {
    "bloc_competences_code": "CODE",
    "bloc_competences_libelle": "LIBELLE",
    "liste_competences": "LISTE_COMPETENCES",
    "modalites_evaluation": "MODALITES_EVALUATION",
}

RECORD_SCHEMA = {
    **{name.upper(): TEXT for name in TEXT_COLUMNS if name not in NESTED_TAG_PATHS},
    "ABREGE": group("CODE", "LIBELLE"),
    "NOMENCLATURE_EUROPE": group("NIVEAU", "LIBELLE"),
    **dict.fromkeys(ROUTE_TAGS, group("ACTIF", "COMPOSITION")),
    "STATISTIQUES_PROMOTIONS": group(
        STATISTIQUES_PROMOTION=group("ANNEE", *STATISTICS_TAGS.values())
    ),
    "CODES_ROME": group(ROME=group("CODE", "LIBELLE")),
    "CODES_NSF": group(NSF=group("CODE", "INTITULE")),
    "CORRESPONDANCES": group(CORRESPONDANCE=group(DESTINATION=group("NUMERO_FICHE"))),
    **dict.fromkeys(
        NOTICE_TAGS, group(PUBLICATION_JO=group("TITRE", "DATE_PUBLICATION_JO"))
    ),
    "CERTIFICATEURS": group(
        CERTIFICATEUR=group("SIRET_CERTIFICATEUR", *CERTIFIER_TAGS.values())
    ),
    "PARTENAIRES": group(PARTENAIRE=group(*PARTNER_TAGS.values())),
    "BLOCS_COMPETENCES": group(BLOC_COMPETENCES=group(*BLOCK_TAGS.values())),
}


class Field(NamedTuple):
    """A column extracted from a record. `build` receives the occurrences of each top-level tag in `tags`."""

    tags: tuple[str, ...]
    build: Callable[..., Column]


def _extract_values(entry: Column, tags: Mapping[str, str]) -> list[Column]:
    return [value(entry[tag]).alias(name) for name, tag in tags.items()]


def _filter_entries_with_field(
    required_field: str, entries: Column, build_fields: Callable[[Column], list[Column]]
) -> Column:
    structs = transform(entries, lambda entry: struct(*build_fields(entry)))
    return F.filter(structs, lambda entry: entry[required_field].isNotNull())


def access_flags(*routes: Column) -> Column:
    """Return a struct with one boolean flag per access route, or null if no route is active."""
    flags = transform(
        array(*routes),
        lambda route: value(get_children_of_first(route, "ACTIF")).eqNullSafe(YES),
    )

    def to_struct(active_flags: Column) -> Column:
        fields = [
            active_flags[index].alias(route)
            for index, route in enumerate(ACCESS_ROUTES)
        ]
        return when(array_contains(active_flags, True), struct(*fields))

    return bind_once(flags, to_struct)


def first_composition(*routes: Column) -> Column:
    """Return the first non-null jury composition across all routes, including inactive ones."""
    return get(
        array_compact(
            transform(
                array(*routes),
                lambda route: value(get_children_of_first(route, "COMPOSITION")),
            )
        ),
        0,
    )


def statistics_array(promotions: Column) -> Column:
    """Return the yearly statistics sorted by year descending, dropping entries without a year."""

    def build_fields(entry: Column) -> list[Column]:
        metrics = [
            digits_to_int(value(entry[tag])).alias(name)
            for name, tag in STATISTICS_TAGS.items()
        ]
        return [value(entry["ANNEE"]).alias("annee"), *metrics]

    yearly_stats = _filter_entries_with_field(
        "annee",
        get_children_of_first(promotions, "STATISTIQUES_PROMOTION"),
        build_fields,
    )
    return null_if_empty(sort_array_stable_desc(yearly_stats, "annee"))


def code_label_array(codes: Column) -> Column:
    """Return the occupations that have a code, keeping duplicates."""
    tags = {"code": "CODE", "libelle": "LIBELLE"}
    return null_if_empty(
        _filter_entries_with_field(
            "code",
            get_children_of_first(codes, "ROME"),
            lambda entry: _extract_values(entry, tags),
        )
    )


def linked_numbers(links: Column) -> Column:
    """Return the distinct fiche numbers that the record links to, in source order."""
    numbers = transform(
        get_children_of_first(links, "CORRESPONDANCE"),
        lambda link: value(get_children_of_first(link["DESTINATION"], "NUMERO_FICHE")),
    )
    return null_if_empty(distinct_in_order(numbers))


def concat_publications(*lists: Column) -> Column:
    """Concatenate the lists of official notices, dropping notices without a title."""

    def build_fields(entry: Column) -> list[Column]:
        return [
            value(entry["TITRE"]).alias("titre"),
            iso_to_dmy(value(entry["DATE_PUBLICATION_JO"])).alias("date"),
        ]

    notices = concat_lists(
        *[get_children_of_first(notices, "PUBLICATION_JO") for notices in lists]
    )
    return null_if_empty(_filter_entries_with_field("titre", notices, build_fields))


def _extract_certifiers(listed: Column) -> Column:
    """Deduplicate certifiers by SIRET, keeping the entire first entry. A missing SIRET is treated as ''."""

    def to_struct(entry: Column) -> Column:
        siret = null_to_empty(value(entry["SIRET_CERTIFICATEUR"]))
        return struct(
            siret.alias("siret_certificateur"), *_extract_values(entry, CERTIFIER_TAGS)
        )

    return deduplicate_by_key(
        transform(get_children_of_first(listed, "CERTIFICATEUR"), to_struct),
        "siret_certificateur",
    )


def _count_certifiers(listed: Column) -> Column:
    return length_of(
        array_distinct(
            transform(
                get_children_of_first(listed, "CERTIFICATEUR")["SIRET_CERTIFICATEUR"],
                value,
            )
        )
    )


def _struct_array_field(
    list_tag: str, entry_tag: str, tags: Mapping[str, str]
) -> Field:
    return Field(
        (list_tag,),
        lambda listed: transform(
            get_children_of_first(listed, entry_tag),
            lambda entry: struct(*_extract_values(entry, tags)),
        ),
    )


def _raw_codes_field(list_tag: str, entry_tag: str, label_tag: str) -> Field:
    def to_struct(entry: Column) -> Column:
        return struct(
            raw_value(entry["CODE"]).alias("code"),
            raw_value(entry[label_tag]).alias("label"),
        )

    return Field(
        (list_tag,),
        lambda lists: transform(get_children_of_all(lists, entry_tag), to_struct),
    )


def _text_field(name: str) -> Field:
    if name in NESTED_TAG_PATHS:
        parent, tag = NESTED_TAG_PATHS[name]
        return Field(
            (parent,), lambda elements: value(get_children_of_first(elements, tag))
        )
    if name in DATE_COLUMNS:
        return Field((name.upper(),), lambda elements: iso_to_dmy(value(elements)))
    if name == "actif":
        return Field(
            ("ACTIF",),
            lambda elements: map_with_passthrough(value(elements), STATUS_MAPPING),
        )
    return Field((name.upper(),), value)


# Fields persisted by the sync: the 32 columns of `fiches`, plus one array of rows per child table.
STORED_FIELDS = {
    **{name: _text_field(name) for name in TEXT_COLUMNS},
    "voies_acces": Field(ROUTE_TAGS, access_flags),
    "composition_jury": Field(ROUTE_TAGS, first_composition),
    "statistiques": Field(("STATISTIQUES_PROMOTIONS",), statistics_array),
    "codes_rome": Field(("CODES_ROME",), code_label_array),
    "correspondances": Field(("CORRESPONDANCES",), linked_numbers),
    "publications_jo": Field(NOTICE_TAGS, concat_publications),
    CERTIFIERS: Field(("CERTIFICATEURS",), _extract_certifiers),
    PARTNERS: _struct_array_field("PARTENAIRES", "PARTENAIRE", PARTNER_TAGS),
    BLOCKS: _struct_array_field("BLOCS_COMPETENCES", "BLOC_COMPETENCES", BLOCK_TAGS),
}

# Fields used for enrichment and inspection: raw source values with whitespace preserved.
RAW_FIELDS = {
    **{
        name: Field((name.upper(),), raw_value)
        for name in (NUMBER, "intitule", *DETAIL_COLUMNS)
    },
    "rome_codes": _raw_codes_field("CODES_ROME", "ROME", "LIBELLE"),
    "nsf_codes": _raw_codes_field("CODES_NSF", "NSF", "INTITULE"),
}

# Number of rows a record contributes to each child table.
CHILD_COUNT_FIELDS = {
    "certifier_count": Field(("CERTIFICATEURS",), _count_certifiers),
    "partner_count": Field(
        ("PARTENAIRES",),
        lambda listed: length_of(get_children_of_first(listed, "PARTENAIRE")),
    ),
    "block_count": Field(
        ("BLOCS_COMPETENCES",),
        lambda listed: length_of(get_children_of_first(listed, "BLOC_COMPETENCES")),
    ),
}


def stored(*names: str) -> dict[str, Field]:
    return {name: STORED_FIELDS[name] for name in names}


def raw(*names: str) -> dict[str, Field]:
    return {name: RAW_FIELDS[name] for name in names}


def build_unconverted_fields(*names: str) -> dict[str, Field]:
    """Build fields that trim top-level values without converting dates or statuses."""
    return {name: Field((name.upper(),), value) for name in names}
