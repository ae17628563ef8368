"""Table maintenance: initialize, check, truncate and compact the tables of a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from certifeed.operators.columns import union_all
from certifeed.operators.constraints import count_table_rows
from certifeed.registry.layout import LEGACY_PARTNER_TABLE, ensure_tables, stage_table
from certifeed.registry.schema import (
    CERTIFIERS,
    DATA_TABLES,
    FICHES,
    PARTNERS,
    STORE_TABLES,
)
from certifeed.sinks.store import Store, Version
from certifeed.sources.tables import discover_tables, shallow_clone_store

# Legacy stores also had one table per registry.
CHECKED_TABLES = ("rs", "rncp", *DATA_TABLES)
RELOADED_TABLES = (FICHES, CERTIFIERS, PARTNERS)


def set_up(store: Store, seed_version: Version | None = None) -> Version:
    """Create the four data tables and the run log if they don't exist. Idempotent.

    Missing tables that exist in `seed_version` are seeded from it without copying data.
    """
    draft = store.begin()
    for name in seed_version.names() if seed_version else []:
        if name not in draft:
            draft.share(name, seed_version)
    ensure_tables(draft)
    return draft.publish()


def get_table_status(
    version: Version, names: Sequence[str] = CHECKED_TABLES
) -> DataFrame:
    """Return whether each table exists, its row count and whether it has data."""
    missing_names = lit([name for name in names if name not in version]).cast(
        "array<string>"
    )
    counts = [
        count_table_rows({name: version.table(name)})
        for name in names
        if name in version
    ]
    missing_tables = version.spark.range(1).select(
        explode(missing_names).alias("table_name"),
        lit(None).cast("bigint").alias("row_count"),
    )
    return union_all([*counts, missing_tables]).selectExpr(
        "table_name",
        "row_count IS NOT NULL AS table_exists",
        "row_count",
        "coalesce(row_count > 0, false) AS has_data",
    )


def truncate_tables(store: Store, names: Sequence[str]) -> Version:
    """Truncate the tables atomically, preserving their schemas. If any is missing, none is truncated."""
    draft = store.begin()
    if missing := [name for name in names if name not in draft]:
        raise LookupError(f"the store has no table {', '.join(missing)}")
    if PARTNERS in names:
        draft.drop(LEGACY_PARTNER_TABLE)
    for name in names:
        draft.create(name, draft.schema(name))
    return draft.publish()


def compact_table(store: Store, name: str) -> Version:
    """Compact a table into well-sized files in its standard layout. Use after many appends or after importing it."""
    draft = store.begin()
    stage_table(draft, name, draft.table(name).hint("rebalance"))
    return draft.publish()


def store_table_status(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CHECKED_TABLES
) -> DataFrame:
    """Run a preflight check reporting which tables exist, their row counts and whether they have data."""
    return get_table_status(discover_tables(spark, data_dir, names), names)


def truncate_store_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = RELOADED_TABLES
) -> DataFrame:
    """Truncate tables for a full reload, and return every table's columns and row counts before and after."""
    store = shallow_clone_store(spark, data_dir)
    before = store.current()
    after = truncate_tables(store, names)

    def summarize_table(name: str) -> DataFrame:
        rows = (
            before.table(name)
            .selectExpr("true AS old")
            .unionByName(after.table(name).selectExpr("false AS old"))
        )
        return rows.agg(
            lit(name).alias("table_name"),
            expr("count_if(old) AS rows_before"),
            expr("count_if(NOT old) AS rows_after"),
            lit(",".join(after.table(name).columns)).alias("column_names"),
        )

    return union_all(map(summarize_table, STORE_TABLES))
