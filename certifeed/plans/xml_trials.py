"""Run the XML sync or its individual steps on a scratch copy of a data directory's store to preview the results."""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from certifeed.operators.columns import union_all
from certifeed.operators.constraints import count_table_rows
from certifeed.operators.merge import ACTION, INSERT, KEEP, UPDATE
from certifeed.plans.maintenance import set_up
from certifeed.plans.refusal import reporting_refusal
from certifeed.plans.run_log import VOLUMES, append_sync_status, total_by
from certifeed.plans.xml_runs import RUN, count_rows_after_runs, sync_runs
from certifeed.plans.xml_sync import (
    normalise,
    parse_export,
    publish_export,
    stage_children,
    stage_export,
    stage_fiches,
    stage_rejects,
    sync_latest_exports,
)
from certifeed.registry.fields import CHILD_COUNT_FIELDS, stored
from certifeed.registry.records import (
    filter_required_key,
    parse_valid_records,
    read_fields,
)
from certifeed.registry.relations import CHILD_COUNT_COLUMNS, build_fiche_overview
from certifeed.registry.schema import (
    BLOCKS,
    CERTIFIERS,
    DATA_TABLES,
    FICHES,
    NUMBER,
    PARTNERS,
    RUN_LOG,
    SCHEMAS,
    STORE_TABLES,
    TEXT_COLUMNS,
)
from certifeed.session import run_concurrently
from certifeed.sinks.store import Store, Version
from certifeed.sources.feed import (
    LOAD_ORDER,
    read_all_snapshots,
    read_latest_snapshot,
    read_earliest_snapshot,
    list_snapshot_dates,
)
from certifeed.sources.files import parent_dir, landed_files
from certifeed.sources.large_xml import scan_xml_files
from certifeed.sources.tables import (
    create_scratch_store,
    read_table,
    shallow_clone_store,
)
from certifeed.workspace import materialize, temporary_tables

_UPSERT_COUNT_COLUMNS = {INSERT: "inserted", UPDATE: "updated", KEEP: "kept"}


def _count_rows(version: Version, table_names: Sequence[str]) -> DataFrame:
    return count_table_rows({name: version.table(name) for name in table_names})


def sync_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the latest exports listed in the catalog and return the resulting fiches with their child counts.

    If the run is rejected, the result reflects the unchanged store.
    """
    store = shallow_clone_store(spark, data_dir)
    with reporting_refusal():
        sync_latest_exports(
            store,
            read_table(spark, data_dir, "catalog_responses"),
            landed_files(spark, data_dir),
        )
    return build_fiche_overview(store.current())


def sync_from_xml_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dry-run each folder of landed XML files separately and return each run's outcome and resulting row counts.

    If `output` is given, the run tables are persisted to a new store at that location.
    """
    files_df = landed_files(spark, data_dir).where(col("path").endswith(".xml"))
    store = shallow_clone_store(spark, data_dir, output)
    with temporary_tables(spark):
        version = sync_runs(
            store,
            scan_xml_files(
                files_df.select("file_id", parent_dir("path").alias(RUN), "content")
            ),
        )
    return count_rows_after_runs(version).selectExpr(
        f"{RUN} AS folder",
        "document_count AS file_count",
        "refusal IS NULL AS published",
        "fiche_count",
        *CHILD_COUNT_COLUMNS,
    )


def sync_fiches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into `fiches` and return each fiche's text columns and merge action."""
    draft = shallow_clone_store(spark, data_dir).begin()
    with temporary_tables(spark):
        parsed_df = materialize(
            normalise(
                read_latest_snapshot(spark, data_dir), stored(*SCHEMAS[FICHES].names)
            )
        )
        changes_df, _ = run_concurrently(
            spark,
            partial(stage_fiches, draft, filter_required_key(parsed_df), LOAD_ORDER),
            partial(stage_rejects, draft, parsed_df, LOAD_ORDER),
        )
    draft.publish()
    return changes_df.select(*TEXT_COLUMNS, ACTION)


def sync_fiches_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all snapshots, oldest first, and count the inserted, updated and untouched fiches per snapshot.

    The first upsert buckets the `fiches` table, so later snapshots shuffle only their incoming records.
    """
    store = shallow_clone_store(spark, data_dir)
    log_table = "upsert_log"
    count_exprs = [
        count_if(col(ACTION) == action).alias(name)
        for action, name in _UPSERT_COUNT_COLUMNS.items()
    ]
    column_defs = [
        "snapshot_date date",
        *(f"{name} bigint" for name in _UPSERT_COUNT_COLUMNS.values()),
    ]
    draft = store.begin()
    draft.create(log_table, StructType.fromDDL(", ".join(column_defs)))
    draft.publish()
    with temporary_tables(spark):
        parsed_df = parse_valid_records(
            read_all_snapshots(spark, data_dir), *SCHEMAS[FICHES].names
        )
        records = materialize(parsed_df, split_by="snapshot_date")
        for snapshot_date in list_snapshot_dates(spark, data_dir):
            draft = store.begin()
            changes_df = stage_fiches(
                draft, records.where(col("snapshot_date") == snapshot_date), LOAD_ORDER
            )
            draft.append(
                log_table,
                changes_df.agg(lit(snapshot_date).alias("snapshot_date"), *count_exprs),
            )
            draft.publish()
    return store.table(log_table)


def _rebuild_child_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    draft = shallow_clone_store(spark, data_dir).begin()
    with temporary_tables(spark):
        records = materialize(
            parse_valid_records(
                read_latest_snapshot(spark, data_dir).select(*LOAD_ORDER, "xml"), table
            )
        )
        stage_children(draft, table, records, LOAD_ORDER)
    return draft.publish().table(table)


def sync_certificateurs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the certifier table from the latest snapshot, merging duplicate certifiers."""
    return _rebuild_child_table(spark, data_dir, CERTIFIERS)


def sync_partenaires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the partner table from the latest snapshot, with sequential ids in load order."""
    return _rebuild_child_table(spark, data_dir, PARTNERS)


def sync_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the skill-block table from the latest snapshot, with sequential ids in load order."""
    return _rebuild_child_table(spark, data_dir, BLOCKS)


def export_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, certifiers, partners and skill blocks that the latest snapshot would load."""
    return total_by(
        read_fields(
            read_latest_snapshot(spark, data_dir),
            {**stored(NUMBER), **CHILD_COUNT_FIELDS},
        )
    )


def sync_status_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest snapshot's parsed row counts to the run log and return the counts of every logged run."""
    start_time = time.monotonic()
    draft = shallow_clone_store(spark, data_dir).begin()
    append_sync_status(
        draft, export_volumes(spark, data_dir).first().asDict(), start_time
    )
    return draft.publish().table(RUN_LOG).select("id", *VOLUMES)


def sync_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up an empty store, load the earliest snapshot, and compare parsed and stored row counts."""
    store = create_scratch_store(spark)
    set_up(store)
    with temporary_tables(spark):
        export = parse_export(read_earliest_snapshot(spark, data_dir))
        with reporting_refusal():
            publish_export(store, export)
    version = set_up(store)
    return union_all(
        version.table(name).selectExpr(
            f"'{name}' AS table_name",
            f"{export.volumes[volume_key]}L AS parsed_rows",
            "count(*) AS stored_rows",
        )
        for name, volume_key in zip(DATA_TABLES, VOLUMES)
    )


def sync_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a sync before it publishes, restart it, rerun it, and count published rows per phase."""
    root = shallow_clone_store(spark, data_dir).root
    interrupted_sync = None
    phase_counts = []
    for phase in ("stopped", "restarted", "repeated"):
        with temporary_tables(spark), reporting_refusal():
            store, export = Store(spark, root), parse_export(
                read_latest_snapshot(spark, data_dir)
            )
            if phase == "stopped":
                interrupted_sync = stage_export(store, export)
            else:
                publish_export(store, export, stopped=interrupted_sync)
        phase_counts.append(
            _count_rows(Store(spark, root).current(), STORE_TABLES).select(
                lit(phase).alias("phase"), "*"
            )
        )
    return union_all(phase_counts)
