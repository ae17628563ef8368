"""Point lookups of certifications and establishments in a raw export or in the store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, contains, explode, lit, transform

from certifeed.functions.lists import join_items
from certifeed.functions.text import stringify_null
from certifeed.operators.columns import union_all
from certifeed.operators.skew import skew_join
from certifeed.registry.fields import raw
from certifeed.registry.layout import read_partners_by_prefix, stage_table
from certifeed.registry.records import WELL_FORMED, read_fields
from certifeed.registry.schema import (
    BLOCKS,
    CERTIFIERS,
    CHILD_TABLES,
    DETAIL_COLUMNS,
    FICHES,
    NUMBER,
    PARTNERS,
)
from certifeed.session import run_concurrently
from certifeed.sinks.buckets import read_matching_buckets
from certifeed.sinks.store import Store, Version
from certifeed.sources.feed import LOAD_ORDER, read_latest_snapshot
from certifeed.sources.tables import shallow_clone_store

# The (key, code, label) columns returned for each child table.
_CHILD_VIEW_COLUMNS = {
    CERTIFIERS: ("siret_certificateur", "siret_certificateur", "nom_certificateur"),
    PARTNERS: ("id", "siret_partenaire", "nom_partenaire"),
    BLOCKS: ("id", "bloc_competences_code", "bloc_competences_libelle"),
}


def _format_codes(column: str) -> Column:
    items = transform(
        column,
        lambda entry: concat_ws(
            ": ", stringify_null(entry["code"]), stringify_null(entry["label"])
        ),
    )
    return join_items(items)


def may_have_number(number: str | None) -> Column:
    """Return a prefilter on unparsed `xml`: true if it contains `number` or its number element is not plain text."""
    return contains("xml", lit(number)) | col("xml").rlike(
        rf"<{NUMBER.upper()}(?!>[^<&\r]*+</)"
    )


def filter_by_number(records: DataFrame, number: str | None) -> DataFrame:
    """Return the records whose raw fiche number exactly matches `number`."""
    parsed = read_fields(records.where(may_have_number(number)), raw(NUMBER))
    return parsed.where(col(NUMBER) == lit(number)).select(*records.columns)


def project_raw_fields(records: DataFrame) -> DataFrame:
    """Replace each record's XML with its untrimmed number, title, detail columns and codes."""
    parsed = read_fields(
        records, raw(NUMBER, "intitule", *DETAIL_COLUMNS, "rome_codes", "nsf_codes")
    )
    return parsed.withColumns(
        {name: _format_codes(name) for name in ("rome_codes", "nsf_codes")}
    ).drop("xml", WELL_FORMED)


def lookup_by_key(
    records: DataFrame, number: str, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the raw title, detail columns and codes of the first record that exactly matches `number`."""
    return project_raw_fields(
        filter_by_number(records.select(*order, "xml"), number).orderBy(*order).limit(1)
    ).drop(NUMBER)


def cluster_children(store: Store, tables: Sequence[str] = CHILD_TABLES) -> Version:
    """Rewrite child tables clustered for lookups. Tables written by a sync are already clustered."""
    draft = store.begin()
    run_concurrently(
        store.spark,
        *[partial(stage_table, draft, table, draft.table(table)) for table in tables],
    )
    return draft.publish()


def lookup_fiches(version: Version, numbers: Sequence[str]) -> DataFrame:
    """Return the stored fiches with the given numbers, using bucket pruning to skip unrelated files."""
    lookup_keys = version.spark.range(1).select(
        explode(lit(list(numbers)).cast("array<string>")).alias(NUMBER)
    )
    return read_matching_buckets(version, FICHES, NUMBER, lookup_keys).where(
        col(NUMBER).isin(list(numbers))
    )


def lookup_children(version: Version, numbers: Sequence[str]) -> DataFrame:
    """Return all certifiers, partners and blocks of the given fiches."""
    return union_all(
        version.table(table)
        .where(col(NUMBER).isin(list(numbers)))
        .selectExpr(
            f"'{table}' AS table_name",
            NUMBER,
            f"string({key}) AS child_key",
            f"{code} AS code",
            f"{label} AS label",
        )
        for table, (key, code, label) in _CHILD_VIEW_COLUMNS.items()
    )


def lookup_partners_by_siret_prefix(version: Version, prefix: str) -> DataFrame:
    """Return the partners whose SIRET starts with the digits of `prefix`, with their fiche's title and status."""
    digits = "".join(char for char in prefix if char in "0123456789")
    matches = read_partners_by_prefix(version, digits)
    titles = read_matching_buckets(version, FICHES, NUMBER, matches).select(
        NUMBER, "intitule", "actif"
    )
    return skew_join(matches, titles, [NUMBER], "left").select(
        "id",
        NUMBER,
        "nom_partenaire",
        "siret_partenaire",
        "siret_digits",
        "habilitation_partenaire",
        "intitule",
        "actif",
    )


def lookup_feed_record(
    spark: SparkSession, data_dir: str, number: str = "RNCP37395"
) -> DataFrame:
    """Look up one certification in the latest snapshot and return its raw values."""
    return lookup_by_key(read_latest_snapshot(spark, data_dir), number).drop("registry")


def lookup_fiche_children(
    spark: SparkSession, data_dir: str, numbers: Sequence[str] = ("RNCP37395", "RS5000")
) -> DataFrame:
    """Cluster the child tables for lookups by number, and return all child rows of the given fiches."""
    return lookup_children(
        cluster_children(shallow_clone_store(spark, data_dir)), numbers
    )


def partner_siret_prefix_search(
    spark: SparkSession, data_dir: str, prefix: str = "012"
) -> DataFrame:
    """Cluster partners for SIRET search and return those matching `prefix`, ignoring punctuation."""
    return lookup_partners_by_siret_prefix(
        cluster_children(shallow_clone_store(spark, data_dir), [PARTNERS]), prefix
    )
