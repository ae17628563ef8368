"""Reports on registry changes between snapshots, and between the feed and the store.

Each report first deduplicates to one row per fiche number and snapshot. Downstream window partitions
and arrays are therefore bounded by the snapshot count, however many duplicates a fiche number has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from certifeed.functions.lists import concat_lists, distinct_in_order
from certifeed.functions.siret import usable_siret
from certifeed.registry.records import explode_children, parse_valid_records
from certifeed.registry.relations import with_child_counts
from certifeed.registry.schema import (
    DATA_TABLES,
    DETAIL_COLUMNS,
    LEVEL,
    NUMBER,
    PARTNERS,
    PARTNER_COLUMNS,
    TEXT_COLUMNS,
)
from certifeed.sinks.outputs import write_output
from certifeed.sources.feed import (
    LOAD_ORDER,
    read_all_snapshots,
    read_latest_snapshot,
    list_snapshot_dates,
)
from certifeed.sources.tables import read_table, read_tables

# Sentinel added to every partner set, so that a fiche without partners still counts as present in the snapshot.
_PRESENCE_MARKER = ""


class _SnapshotIndex:
    """Maps snapshot dates to a consecutive 1-based index (`step`), regardless of gaps between dates."""

    def __init__(self, days: Sequence[date]):
        self.last_step = len(days)
        self._days = lit(list(days)).cast("array<date>")

    def with_step(self, records: DataFrame) -> DataFrame:
        return records.withColumn(
            "step", array_position(self._days, col("snapshot_date")).cast("int")
        )

    def day(self, step: Column) -> Column:
        """Return the snapshot date for `step`, or null if it is past the last snapshot."""
        return get(self._days, step - 1)


def _read_indexed_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, _SnapshotIndex]:
    snapshot_index = _SnapshotIndex(list_snapshot_dates(spark, data_dir))
    return snapshot_index.with_step(read_all_snapshots(spark, data_dir)), snapshot_index


def _with_adjacent_states(states: DataFrame) -> DataFrame:
    """Add each fiche's state in the previous snapshot (`before`) and whether it is in the next (`listed_next`)."""
    fiche_window = Window.partitionBy(NUMBER).orderBy("step")
    step = col("step")
    return states.withColumns(
        {
            "before": when(
                lag("step").over(fiche_window) == step - 1,
                lag("state").over(fiche_window),
            ),
            "listed_next": lead("step").over(fiche_window).eqNullSafe(step + 1),
        }
    )


def _get_latest_states(records: DataFrame, state: Column) -> DataFrame:
    return records.groupBy(NUMBER, "step").agg(
        max_by(state, struct(*LOAD_ORDER)).alias("state")
    )


def _comparison_column(name: str) -> Column:
    """Return a column for comparison only, hashing long detail values to reduce shuffle size."""
    if name not in DETAIL_COLUMNS:
        return col(name)
    return expr(f"if(octet_length({name}) < 64, {name}, sha2({name}, 256)) AS {name}")


def snapshot_fiche_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full snapshots into a change feed of added, removed and changed certifications."""
    feed, snapshot_index = _read_indexed_snapshots(spark, data_dir)
    compare_columns = sorted(set(TEXT_COLUMNS) - {NUMBER})
    states = _with_adjacent_states(
        _get_latest_states(
            parse_valid_records(feed, *compare_columns),
            struct(*map(_comparison_column, compare_columns)),
        )
    )
    changed_columns_sql = ", ".join(
        f"if(state.{name} <=> before.{name}, NULL, '{name}')"
        for name in compare_columns
    )
    # Each row emits up to two events: an addition or change in this snapshot, and a removal in the next.
    events_sql = f"""stack(2,
        step, CASE WHEN before IS NULL AND step > 1 THEN 'added' WHEN before != state THEN 'changed' END,
              if(before IS NULL, NULL, concat_ws(',', {changed_columns_sql})),
        step + 1, if(NOT listed_next AND step < {snapshot_index.last_step}, 'removed', NULL), string(NULL)
    ) AS (step, change_type, changed_columns)"""
    changes = states.selectExpr(NUMBER, events_sql).where("change_type IS NOT NULL")
    return changes.select(
        snapshot_index.day(col("step")).alias("snapshot_date"),
        NUMBER,
        "change_type",
        "changed_columns",
    )


def fiche_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each certification's title, level and status.

    `valid_to` is the date of the first snapshot without the version, or null for a current version.
    A version also closes when the certification is missing from a snapshot.
    """
    feed, snapshot_index = _read_indexed_snapshots(spark, data_dir)
    state = struct("intitule", col(LEVEL).alias("niveau"), "actif")
    states = _with_adjacent_states(
        _get_latest_states(parse_valid_records(feed, "intitule", LEVEL, "actif"), state)
    )
    is_new_version = ~col("before").eqNullSafe(col("state"))
    version_no = count_if(is_new_version).over(
        Window.partitionBy(NUMBER).orderBy("step")
    )
    versions = (
        states.withColumn("version_no", version_no.cast("int"))
        .groupBy(NUMBER, "version_no", "state")
        .agg(
            snapshot_index.day(F.min("step")).alias("valid_from"),
            snapshot_index.day(F.max("step") + 1).alias("valid_to"),
        )
    )
    return write_output(
        versions.select(NUMBER, "version_no", "valid_from", "valid_to", "state.*"),
        output,
    )


def partner_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each certification's gained, lost and retained establishments between consecutive snapshots."""
    feed, snapshot_index = _read_indexed_snapshots(spark, data_dir)
    sirets = transform(col(PARTNERS)["siret_partenaire"], usable_siret)
    members = distinct_in_order(concat_lists(array(lit(_PRESENCE_MARKER)), sirets))
    # Explode partner sets into rows keyed by fiche number and SIRET, so large sets are distributed across tasks.
    presence = (
        parse_valid_records(feed, PARTNERS)
        .select(NUMBER, "step", explode(members).alias("siret"))
        .groupBy(NUMBER, "siret")
        .agg(collect_set("step").alias("steps"))
    )
    # Evaluate each SIRET in every snapshot that contains it, and in the following one to detect removals.
    candidate_steps = presence.selectExpr(
        "*", "explode(array_union(steps, transform(steps, step -> step + 1))) AS step"
    )
    transitions = candidate_steps.selectExpr(
        NUMBER,
        "step",
        f"siret != '{_PRESENCE_MARKER}' AS partner",
        "array_contains(steps, step - 1) AS was",
        "array_contains(steps, step) AS now",
    )
    churn = transitions.groupBy(NUMBER, "step").agg(
        expr("count_if(partner AND now AND NOT was) AS gained"),
        expr("count_if(partner AND was AND NOT now) AS lost"),
        expr("count_if(partner AND was AND now) AS kept"),
        expr("bool_or(NOT partner AND was AND now) AS listed_in_both"),
    )
    changes = churn.where("listed_in_both AND gained + lost > 0")
    return changes.select(
        snapshot_index.day(col("step")).alias("snapshot_date"),
        NUMBER,
        "gained",
        "lost",
        "kept",
    )


def partner_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next rebuild's changes to the partner table, ignoring IDs because they change on every rebuild."""
    incoming = explode_children(
        parse_valid_records(read_latest_snapshot(spark, data_dir), PARTNERS), PARTNERS
    )
    stored = read_table(spark, data_dir, PARTNERS)
    combined = stored.selectExpr(*PARTNER_COLUMNS, "true AS stored").unionByName(
        incoming.selectExpr(*PARTNER_COLUMNS, "false AS stored")
    )
    row_counts = combined.groupBy(*PARTNER_COLUMNS).agg(
        expr("count_if(stored) AS stored_copies"),
        expr("count_if(NOT stored) AS incoming_copies"),
    )
    return row_counts.where("stored_copies != incoming_copies")


def stale_fiches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored certifications no longer in the feed, and count their child rows that the next sync will delete."""
    fiches, *children = read_tables(spark, data_dir, *DATA_TABLES)
    latest_date = max(list_snapshot_dates(spark, data_dir), default=None)
    records = parse_valid_records(read_all_snapshots(spark, data_dir))
    last_seen_dates = records.groupBy(NUMBER).agg(
        F.max("snapshot_date").alias("last_seen")
    )
    with_last_seen = fiches.select(NUMBER, "intitule", "actif").join(
        last_seen_dates, NUMBER, "left"
    )
    return with_child_counts(
        with_last_seen.where(
            col("last_seen").isNull() | (col("last_seen") < lit(latest_date))
        ),
        *children,
    )
