"""Physical layout of the registry tables, chosen to reduce the data scanned by merges and common lookups.

Fiches are bucketed by fiche number; certifiers and blocks are sorted by it. Partners are looked up by both
fiche number and SIRET prefix, so they are Z-ordered to support both lookups with a single copy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from certifeed.functions.text import digits_only, null_to_empty
from certifeed.operators.skew import materialize_unless_scan
from certifeed.operators.z_order import with_z_order
from certifeed.registry.schema import (
    BLOCKS,
    CERTIFIERS,
    CERTIFIER_KEY,
    FICHES,
    NUMBER,
    PARTNERS,
    SCHEMAS,
    STORE_TABLES,
)
from certifeed.sinks.buckets import replace_in_buckets
from certifeed.sinks.store import Draft, Version, read_folders

# These two columns are written to the partner data files but are not part of the table schema.
SIRET_DIGITS, _CURVE = "siret_digits", "z_order"

CLUSTERING_KEYS = {
    CERTIFIERS: CERTIFIER_KEY,
    PARTNERS: (_CURVE, NUMBER, "id"),
    BLOCKS: (NUMBER, "id"),
}

# Older stores have a second copy of the partner table, which is dropped as soon as a write would make it stale.
LEGACY_PARTNER_TABLE = "partenaires_by_siret"


def ensure_tables(draft: Draft, table_names: Sequence[str] = STORE_TABLES) -> None:
    """Create any missing tables, empty and with their declared schemas. Existing tables are unchanged."""
    for name in table_names:
        if name not in draft:
            draft.create(name, SCHEMAS[name])


def _apply_write_layout(draft: Draft, name: str, rows: DataFrame) -> DataFrame:
    if name != PARTNERS:
        return rows
    draft.drop(LEGACY_PARTNER_TABLE)
    keyed_df = materialize_unless_scan(rows).withColumn(
        SIRET_DIGITS, null_to_empty(digits_only("siret_partenaire"))
    )
    return with_z_order(keyed_df, [NUMBER, SIRET_DIGITS], _CURVE)


def stage_table(draft: Draft, name: str, rows: DataFrame) -> None:
    """Stage a full overwrite of a table, applying its bucketing or clustering."""
    if name == FICHES:
        replace_in_buckets(draft, name, NUMBER, rows)
    else:
        draft.replace(
            name, _apply_write_layout(draft, name, rows), CLUSTERING_KEYS.get(name, ())
        )
        draft.register(name, draft.paths(name), rows.schema)


def stage_changes(draft: Draft, name: str, changes_df: DataFrame) -> DataFrame:
    """Stage the result of applying a change set to a table, and return the written change set.

    Child tables keep their layout. Fiche numbers may have changed, so `fiches` is rebucketed on its next merge.
    """
    return draft.apply(
        name,
        _apply_write_layout(draft, name, changes_df),
        CLUSTERING_KEYS.get(name, ()),
    ).select(*changes_df.columns)


def read_partners_by_prefix(version: Version, prefix: str) -> DataFrame:
    """Read the partners whose `siret_digits` start with `prefix`, skipping row groups with no matches.

    Files written without this layout return null for that column and are scanned in full.
    """
    schema = StructType(
        [*version.schema(PARTNERS), StructField(SIRET_DIGITS, StringType())]
    )
    partners = read_folders(version.spark, schema, version.paths(PARTNERS))
    siret_digits = col(SIRET_DIGITS)
    candidates_df = partners.where(
        siret_digits.startswith(prefix) | siret_digits.isNull()
    )
    return candidates_df.withColumn(
        SIRET_DIGITS, digits_only("siret_partenaire")
    ).where(siret_digits.startswith(prefix))
