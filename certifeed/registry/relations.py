"""Column expressions and aggregations shared across jobs and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    lit,
)

from certifeed.functions.siret import usable_siret
from certifeed.operators.columns import prevent_inlining, union_all
from certifeed.registry.schema import (
    ACTIVE,
    CHILD_TABLES,
    FICHES,
    LEVEL,
    NUMBER,
    PARTNERS,
)
from certifeed.sinks.store import Version

UNKNOWN = "unknown"
CHILD_COUNT_COLUMNS = ("certifier_count", "partner_count", "block_count")


def is_active() -> Column:
    """Return whether a fiche is active. The result is never null."""
    return col("actif").eqNullSafe(ACTIVE)


def level_or_unknown() -> Column:
    return coalesce(LEVEL, lit(UNKNOWN)).alias("niveau")


def occupation_codes() -> Column:
    """Return a fiche's distinct occupation codes."""
    return array_distinct(array_compact(col("codes_rome")["code"]))


def extract_establishments(df: DataFrame, siret_column: str) -> DataFrame:
    """Return the fiche number and 14-digit `siret` of each child row that has both, keeping duplicates."""
    return df.select(
        NUMBER, prevent_inlining(usable_siret(siret_column)).alias("siret")
    ).dropna()


def with_child_counts(
    fiches: DataFrame, certifiers: DataFrame, partners: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Add certifier, partner and block counts to each fiche. Child rows are aggregated before the join."""
    children_df = union_all(
        df.select(NUMBER, lit(index).alias("kind"))
        for index, df in enumerate([certifiers, partners, blocks])
    )
    counts_df = children_df.groupBy(NUMBER).agg(
        *[
            expr(f"count_if(kind = {index}) AS {name}")
            for index, name in enumerate(CHILD_COUNT_COLUMNS)
        ]
    )
    return fiches.join(counts_df, NUMBER, "left").fillna(0, list(CHILD_COUNT_COLUMNS))


def build_fiche_overview(version: Version, *extra_columns: str) -> DataFrame:
    """Return each published fiche's number, title, status, `extra_columns` and child counts."""
    fiches = version.table(FICHES).select(NUMBER, "intitule", "actif", *extra_columns)
    return with_child_counts(fiches, *map(version.table, CHILD_TABLES))


def with_first_partner_id(fiches: DataFrame, version: Version) -> DataFrame:
    """Add the minimum id of each fiche's published partners, which indicates the fiche's position in load order."""
    min_ids_df = (
        version.table(PARTNERS)
        .groupBy(NUMBER)
        .agg(F.min("id").alias("first_partner_id"))
    )
    return fiches.join(min_ids_df, NUMBER, "left")
