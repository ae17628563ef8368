"""Dry-run multiple XML syncs against one store, to compare deliveries before choosing one to apply.

A `run` column is part of every key, so a single set of Spark jobs parses, merges and writes any number of
runs. Results are written to separate tables alongside the store's main tables, range-partitioned by `run`.
These hold each accepted run's child rows, log row and upserted fiches. Fiches that a run does not touch
are not copied.
"""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)

from certifeed.operators.columns import union_all
from certifeed.operators.constraints import count_table_rows
from certifeed.operators.dedupe import dedupe_last
from certifeed.operators.merge import ACTION, INSERT, UPDATE, greatest_id
from certifeed.operators.skew import skew_join
from certifeed.plans.refusal import SyncRefused
from certifeed.plans.run_log import (
    DEFAULT_SOURCE,
    VOLUMES,
    append_sync_status,
    total_by,
)
from certifeed.plans.xml_sync import (
    REJECTED_RECORDS,
    normalise,
    rejects_of,
    stage_fiches,
)
from certifeed.registry.layout import ensure_tables, stage_table
from certifeed.registry.records import CHILD_BUILDERS, filter_required_key
from certifeed.registry.relations import CHILD_COUNT_COLUMNS
from certifeed.registry.schema import (
    CHILD_TABLES,
    DATA_TABLES,
    FICHES,
    NUMBER,
    PRIMARY_KEYS,
    RUN_LOG,
    SCHEMAS,
)
from certifeed.session import run_concurrently
from certifeed.sinks.store import Draft, Store, Version
from certifeed.sources.documents import (
    DOCUMENT_ORDER,
    ILL_FORMED,
    NO_RECORDS,
    rejection_reason,
    is_record,
)
from certifeed.sources.files import parent_dir
from certifeed.sources.large_xml import scan_xml_records
from certifeed.sources.long_records import (
    CHUNK_COLUMN,
    chunk_and_repartition,
    count_numbered_records,
)
from certifeed.workspace import materialize, temporary_tables

RUN = "run"
# One row per run, with its `document_count`, parsed row counts and `refusal` reason (null if accepted).
OUTCOMES_TABLE = "run_outcomes"


def _run_table_name(table: str) -> str:
    return f"run_{table}"


def _upsert_fiches(
    target_df: DataFrame, records: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the latest record per run and fiche number, with its merge action and any target-only columns."""
    incoming_df = records.select(RUN, *SCHEMAS[FICHES].names, *order)
    latest_df = dedupe_last(incoming_df, [RUN, NUMBER], order).drop(*order)
    target_only_columns = [
        name for name in target_df.columns if name not in latest_df.columns
    ]
    existing_df = target_df.select(
        NUMBER, *target_only_columns, lit(UPDATE).alias(ACTION)
    )
    return skew_join(latest_df, existing_df, [NUMBER], "left").fillna({ACTION: INSERT})


def _stage_table(
    draft: Draft, table: str, records: DataFrame, order: Sequence[str]
) -> None:
    if table == FICHES:
        df = _upsert_fiches(draft.table(FICHES), records, order)
    else:
        df = CHILD_BUILDERS[table](records, order, within=[RUN])
    draft.replace(_run_table_name(table), df, cluster_by=[RUN, *PRIMARY_KEYS[table]])


def sync_runs(
    store: Store,
    documents: DataFrame,
    order: Sequence[str] = DOCUMENT_ORDER,
    source: str = DEFAULT_SOURCE,
) -> Version:
    """Sync each `run` in a document scan independently, without modifying the store's main tables.

    As in `sync_xml`, a run is rejected if any of its documents is invalid or no record has a fiche number.
    The tables and log rows of all accepted runs are published atomically, replacing any earlier runs.
    """
    start_time = time.monotonic()
    draft = store.begin()
    ensure_tables(draft)
    with temporary_tables(store.spark):
        parsed_df, order = materialize(normalise(chunk_and_repartition(documents))), [
            *order,
            CHUNK_COLUMN,
        ]
        document_error = F.min(rejection_reason(unparsed=col("reason") == ILL_FORMED))
        refusal = coalesce(document_error, when(count(NUMBER) == 0, NO_RECORDS))
        outcomes_df = total_by(
            parsed_df,
            RUN,
            fiches=count_numbered_records(),
            document_count=count("status"),
            refusal=refusal,
        )
        draft.replace(OUTCOMES_TABLE, outcomes_df)
        accepted_runs = draft.table(OUTCOMES_TABLE).where("refusal IS NULL")
        records = skew_join(
            parsed_df.where(is_record()), accepted_runs.select(RUN), [RUN], "left_semi"
        )
        *_, last_id = run_concurrently(
            store.spark,
            *[
                partial(_stage_table, draft, table, filter_required_key(records), order)
                for table in DATA_TABLES
            ],
            partial(
                draft.replace,
                _run_table_name(REJECTED_RECORDS),
                rejects_of(records, [RUN, *order]),
            ),
            partial(greatest_id, draft.table(RUN_LOG)),
        )
    audit_columns = {
        "id": lit(last_id + 1).cast("bigint"),
        "synced_at": current_timestamp(),
        "duration_seconds": lit(int(time.monotonic() - start_time)),
        "source": lit(source),
    }
    draft.replace(
        _run_table_name(RUN_LOG),
        accepted_runs.select(RUN, *VOLUMES).withColumns(audit_columns),
    )
    return draft.publish()


def dry_run_folders(store: Store, paths: Sequence[str]) -> Version:
    """Run `sync_runs` on XML files or ZIP archives of any size, with one run per folder and files in the given order."""
    with temporary_tables(store.spark):
        return sync_runs(
            store,
            scan_xml_records(store.spark, paths).withColumn(RUN, parent_dir("path")),
        )


def _get_run_outcome(version: Version, run: str) -> Row:
    outcome = (
        version.table(OUTCOMES_TABLE).where(col(RUN) == run).first()
        if OUTCOMES_TABLE in version
        else None
    )
    if outcome is None:
        raise LookupError(f"there was no run {run!r}")
    return outcome


def _read_run_rows(version: Version, table: str, run: str) -> DataFrame:
    return (
        version.table(_run_table_name(table)).where(col(RUN) == run).drop(RUN, ACTION)
    )


def choose_run(store: Store, run: str, source: str = DEFAULT_SOURCE) -> Version:
    """Apply one of the latest dry runs to the store's main tables, without rereading its source files."""
    start_time = time.monotonic()
    draft = store.begin()
    if (outcome := _get_run_outcome(draft, run)).refusal:
        raise SyncRefused(f"run {run!r} was refused: {outcome.refusal}")
    dfs_by_table = {
        table: _read_run_rows(draft, table, run)
        for table in (*CHILD_TABLES, REJECTED_RECORDS)
    }
    run_concurrently(
        store.spark,
        partial(
            stage_fiches,
            draft,
            _read_run_rows(draft, FICHES, run).withColumn(RUN, lit(run)),
            [RUN],
        ),
        *[partial(stage_table, draft, *item) for item in dfs_by_table.items()],
    )
    append_sync_status(draft, outcome.asDict(), start_time, source)
    return draft.publish()


def read_table_after_run(version: Version, table: str, run: str) -> DataFrame:
    """Return a data table or the run log as it would be after `run`. A rejected run leaves it unchanged."""
    base_df = version.table(table)
    run_df = _read_run_rows(version, table, run)
    if _get_run_outcome(version, run).refusal:
        return base_df
    if table in CHILD_TABLES:
        return run_df
    return union_all(
        [base_df.join(run_df, list(PRIMARY_KEYS[table]), "left_anti"), run_df]
    )


def count_rows_after_runs(version: Version) -> DataFrame:
    """Return `OUTCOMES_TABLE` with the row count of each data table after each run."""
    base_counts = dict(
        count_table_rows(
            {table: version.table(table) for table in DATA_TABLES}
        ).collect()
    )
    inserts_by_table = {
        table: version.table(_run_table_name(table)) for table in DATA_TABLES
    }
    inserts_by_table[FICHES] = inserts_by_table[FICHES].where(col(ACTION) == INSERT)
    inserts_df = union_all(
        df.select(RUN, lit(table).alias("table"))
        for table, df in inserts_by_table.items()
    )
    count_columns = dict(zip(DATA_TABLES, ("fiche_count", *CHILD_COUNT_COLUMNS)))
    counts_df = inserts_df.groupBy(RUN).agg(
        *[
            (
                count_if(col("table") == table)
                + (base_counts[table] if table == FICHES else 0)
            ).alias(column)
            for table, column in count_columns.items()
        ]
    )
    # A run with no counts was either rejected or had no new fiches and no child rows.
    is_rejected = col("refusal").isNotNull()
    return (
        version.table(OUTCOMES_TABLE)
        .join(counts_df, RUN, "left")
        .withColumns(
            {
                column: coalesce(
                    column,
                    when(
                        is_rejected | lit(table == FICHES), base_counts[table]
                    ).otherwise(0),
                )
                for table, column in count_columns.items()
            }
        )
    )
