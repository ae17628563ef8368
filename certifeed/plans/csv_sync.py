"""CSV sync job: reconcile the store with the flat export, which has no detail columns or nested values.

Fiches (keyed by publisher id) and certifiers mirror the export. Partners and skill blocks are only
upserted and keep their ids. Deleting a fiche cascades to its child rows. Lines that can't be
loaded are quarantined in a `rejected_<table>` table with a rejection reason.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from certifeed.functions.siret import UNKNOWN_SIRET
from certifeed.functions.text import fill_then_strip, null_to_empty
from certifeed.operators.columns import conform_columns, union_all
from certifeed.operators.constraints import count_table_rows
from certifeed.operators.merge import (
    ACTION,
    DELETE,
    INSERT,
    KEEP,
    UPDATE,
    cascade_delete,
    delete_missing,
    greatest_id,
    split_by_existence,
    sync_additive,
    sync_mirror,
    upsert,
)
from certifeed.operators.skew import skew_join
from certifeed.plans.refusal import SyncRefused, reporting_refusal
from certifeed.registry.layout import ensure_tables, stage_changes, stage_table
from certifeed.registry.relations import with_child_counts
from certifeed.registry.schema import (
    BLOCKS,
    CERTIFIERS,
    CERTIFIER_KEY,
    CHILD_TABLES,
    DATA_TABLES,
    DETAIL_COLUMNS,
    FICHES,
    NUMBER,
    PARTNERS,
    SCHEMAS,
)
from certifeed.session import run_concurrently
from certifeed.sinks.buckets import rewrite_near
from certifeed.sinks.store import Draft, Store
from certifeed.sources.archives import OK
from certifeed.sources.csv_files import (
    HEADERS,
    LINE_ORDER,
    CsvFile,
    check_csv_files,
    read_csv_files,
    route_csv_files,
    read_csv_segments,
)
from certifeed.sources.files import landed_files, list_files, create_segments_df
from certifeed.sources.tables import read_table, shallow_clone_store
from certifeed.workspace import (
    materialize_with_count,
    materialize_with_metrics,
    temporary_tables,
)

# Maps each store table to the landing table that holds its parsed CSV lines.
CSV_SOURCE_TABLES = {
    FICHES: "csv_standard",
    CERTIFIERS: "csv_certificateurs",
    PARTNERS: "csv_partenaires",
    BLOCKS: "csv_blocs",
}

PARTNER_KEY = (NUMBER, "siret_partenaire", "nom_partenaire")
BLOCK_KEY = (NUMBER, "bloc_competences_code")


def _get_export_columns(table: str) -> list[str]:
    return [name.lower() for name in HEADERS[table]]


def rejected_table_name(table: str) -> str:
    return f"rejected_{table}"


def validate_lines(
    table: str, lines: DataFrame, fiches: DataFrame | None = None
) -> DataFrame:
    """Add a rejection `reason` column, null for valid lines. If `fiches` is given, also reject orphan lines."""
    if table == FICHES:
        return lines.withColumn("reason", when(col("id_fiche").isNull(), "no_id"))
    reason = when(col(NUMBER).isNull(), "no_number")
    if fiches is None:
        return lines.withColumn("reason", reason)
    joined = skew_join(
        lines,
        fiches.select(NUMBER, lit(True).alias("_known")).distinct(),
        [NUMBER],
        "left",
    )
    return joined.select(
        *lines.columns,
        reason.when(col("_known").isNull(), "unknown_fiche").alias("reason"),
    )


def merge_lines(
    table: str,
    target: DataFrame,
    lines: DataFrame,
    order: Sequence[str],
    max_id: int | None = None,
) -> DataFrame:
    """Return the change set from merging valid lines into a table. For fiches, it includes `previous_number`."""
    if table == FICHES:
        return sync_mirror(
            target.withColumn("previous_number", col(NUMBER)),
            lines,
            ["id_fiche"],
            order,
        )
    if table == CERTIFIERS:
        lines = lines.withColumn(
            "siret_certificateur", null_to_empty("siret_certificateur")
        )
        return upsert(target, lines, CERTIFIER_KEY, order, unmatched=DELETE)
    if table == PARTNERS:
        lines = lines.withColumn(
            "siret_partenaire", fill_then_strip("siret_partenaire", UNKNOWN_SIRET)
        )
        return sync_additive(target, lines, PARTNER_KEY, order, max_id)
    return sync_additive(target, lines, BLOCK_KEY, order, max_id)


def _build_change_set(
    table: str,
    target: DataFrame,
    screened: DataFrame | None,
    order: Sequence[str],
    removed: DataFrame | None,
) -> DataFrame:
    changes, remaining = [], target
    if removed is not None:
        orphaned, remaining = split_by_existence(target, removed, [NUMBER])
        changes.append(orphaned.withColumn(ACTION, lit(DELETE)))
    if screened is None:
        return union_all([*changes, remaining.withColumn(ACTION, lit(KEEP))])
    # Take the max id before the cascade delete so that the ids of deleted rows are not reused.
    max_id = greatest_id(target) if table in (PARTNERS, BLOCKS) else None
    valid_lines = screened.where("reason IS NULL").drop("reason")
    return union_all(
        [*changes, merge_lines(table, remaining, valid_lines, order, max_id)]
    )


def _stage_rejected(draft: Draft, table: str, screened: DataFrame | None) -> None:
    if screened is None:
        draft.drop(rejected_table_name(table))
    else:
        draft.replace(rejected_table_name(table), screened.where("reason IS NOT NULL"))


def _stage_lines(
    draft: Draft,
    table: str,
    screened: DataFrame | None,
    order: Sequence[str],
    removed: DataFrame | None = None,
) -> DataFrame:
    """Cascade deletes from the `removed` fiches, merge the valid lines, stage the table and return the change set.

    If both `screened` and `removed` are None, the table's files are not rewritten.
    """

    def stage() -> DataFrame:
        changes = _build_change_set(table, draft.table(table), screened, order, removed)
        return (
            changes
            if screened is None and removed is None
            else stage_changes(draft, table, changes)
        )

    return run_concurrently(
        draft.spark, stage, partial(_stage_rejected, draft, table, screened)
    )[0]


def _sync_table(
    draft: Draft,
    table: str,
    lines: DataFrame | None,
    order: Sequence[str],
    removed: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate and merge one table's lines, if any. Return its change set and a one-row summary."""
    screened, lines_read, lines_rejected = None, 0, 0
    if lines is not None:
        screened = validate_lines(table, lines, draft.table(FICHES))
        screened, metrics = materialize_with_metrics(
            screened, read=count("*"), rejected=count("reason")
        )
        lines_read = metrics["read"]
        lines_rejected = metrics["rejected"]
    changes = _stage_lines(draft, table, screened, order, removed)
    return changes, changes.selectExpr(
        f"'{table}' AS table_name",
        f"{lines_read}L AS lines_read",
        f"{lines_rejected}L AS lines_rejected",
        f"count_if({ACTION} = '{INSERT}') AS rows_inserted",
        f"count_if({ACTION} = '{UPDATE}') AS rows_updated",
        f"count_if({ACTION} = '{DELETE}') AS rows_deleted",
        f"count_if({ACTION} != '{DELETE}') AS rows_after",
    )


def sync_lines(
    store: Store, lines: Mapping[str, DataFrame], order: Sequence[str]
) -> DataFrame:
    """Reconcile all four tables with their input lines, publish them atomically and return change counts.

    A table with no input (as opposed to an empty file) is only affected by cascade deletes. Export
    columns missing from the input are filled with null, and extra columns are ignored.
    """
    lines = {
        table: conform_columns(df, _get_export_columns(table), keep=order)
        for table, df in lines.items()
    }
    spark, draft = store.spark, store.begin()
    ensure_tables(draft, DATA_TABLES)
    with temporary_tables(spark):
        fiche_changes, fiche_summary = _sync_table(
            draft, FICHES, lines.get(FICHES), order
        )
        deleted_keys = (
            fiche_changes.where(col(ACTION) == DELETE).select(NUMBER).dropna()
        )
        removed = None if deleted_keys.isEmpty() else deleted_keys
        tasks = [
            partial(_sync_table, draft, table, lines.get(table), order, removed)
            for table in CHILD_TABLES
        ]
        summaries = [summary for _, summary in run_concurrently(spark, *tasks)]
    draft.publish()
    return union_all([fiche_summary, *summaries])


def sync_landed_csv(store: Store, files: DataFrame) -> DataFrame:
    """Route landed CSV files to their tables by file name and sync them. Later files take precedence."""
    routed = route_csv_files(files)
    targets = [
        row.target for row in routed.select("target").dropna().distinct().collect()
    ]
    lines = {
        table: read_csv_files(routed.where(col("target") == table), HEADERS[table])
        for table in targets
    }
    return sync_lines(store, lines, LINE_ORDER)


def validate_csv_batch(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[CsvFile]]:
    """Route the files and validate each routed one with a full scan. Return them grouped by table, in order."""
    files = list_files(spark, paths)
    targets = dict(
        route_csv_files(create_segments_df(spark, files))
        .select("file_id", "target")
        .dropna()
        .collect()
    )
    routed = [file for file in files if file.file_id in targets]
    batch = {}
    for file, csv_file in zip(routed, check_csv_files(spark, routed)):
        batch.setdefault(targets[file.file_id], []).append(csv_file)
    return batch


def _sync_csv_batch(store: Store, batch: Mapping[str, Sequence[CsvFile]]) -> DataFrame:
    if errors := [
        f"{file.path}: {file.status}"
        for files in batch.values()
        for file in files
        if file.status != OK
    ]:
        raise SyncRefused(f"{len(errors)} file(s) can't be loaded: {'; '.join(errors)}")
    lines = {
        table: read_csv_segments(store.spark, files, HEADERS[table])
        for table, files in batch.items()
    }
    return sync_lines(store, lines, LINE_ORDER)


def sync_csv(store: Store, paths: Sequence[str]) -> DataFrame:
    """Sync the given CSV files, of any size and in any table order, and return change counts per table.

    A file that has no header or ends inside a quoted field was truncated in transit. Mirroring it would
    delete rows that are still in the export, so the whole run is refused. A header-only file is valid.
    """
    return _sync_csv_batch(store, validate_csv_batch(store.spark, paths))


def attempt_csv_sync(store: Store, paths: Sequence[str]) -> DataFrame:
    """Sync like `sync_csv`, but log `SyncRefused` instead of raising it. Return one report row per routed file.

    Each row has the file's `path`, `target`, `status` and `line_count`, whether the run was `published`, and
    `stored_rows`, the target table's row count as seen by readers after the run.
    """
    batch, published = validate_csv_batch(store.spark, paths), False
    with reporting_refusal():
        _sync_csv_batch(store, batch)
        published = True
    version = store.current()
    tables = {table: version.table(table) for table in batch if table in version}
    row_counts = dict(count_table_rows(tables).collect()) if tables else {}
    report_rows = [
        (
            file.path,
            table,
            file.status,
            file.line_count,
            published,
            row_counts.get(table, 0),
        )
        for table, files in batch.items()
        for file in files
    ]
    return store.spark.createDataFrame(
        report_rows,
        "path string, target string, status string, line_count bigint, published boolean, stored_rows bigint",
    )


def remove_unlisted_fiches(store: Store, lines: DataFrame) -> DataFrame:
    """Cascade-delete the fiches whose publisher id is not in `lines`, and return them with their child counts.

    Only buckets containing a deleted fiche are rewritten. If nothing is deleted, no table is rewritten.
    """
    draft = store.begin()
    ensure_tables(draft, DATA_TABLES)
    fiches = draft.table(FICHES)
    children = {table: draft.table(table) for table in CHILD_TABLES}
    source = lines.where(col("id_fiche").isNotNull())
    _, unmatched = split_by_existence(
        fiches.select(NUMBER, "id_fiche"), source, ["id_fiche"]
    )
    removed, removed_count = materialize_with_count(unmatched)
    if removed_count:
        remaining = {
            table: cascade_delete(df, removed, [NUMBER])
            for table, df in children.items()
        }
        delete_unmatched = partial(delete_missing, source=source, keys=["id_fiche"])
        run_concurrently(
            store.spark,
            partial(rewrite_near, draft, FICHES, NUMBER, removed, delete_unmatched),
            *[partial(stage_table, draft, *item) for item in remaining.items()],
        )
    draft.publish()
    return with_child_counts(removed, *children.values())


def csv_sync_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all landed CSV files and return line and change counts per table."""
    return sync_landed_csv(
        shallow_clone_store(spark, data_dir), landed_files(spark, data_dir)
    )


def csv_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the fiches no longer in the CSV export, and count the child rows deleted with each."""
    return remove_unlisted_fiches(
        shallow_clone_store(spark, data_dir),
        read_table(spark, data_dir, CSV_SOURCE_TABLES[FICHES]),
    )


def _sync_one_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    draft = shallow_clone_store(spark, data_dir).begin()
    ensure_tables(draft, [table])
    with temporary_tables(spark):
        changes = _stage_lines(
            draft,
            table,
            validate_lines(
                table, read_table(spark, data_dir, CSV_SOURCE_TABLES[table])
            ),
            ["line_id"],
        )
    draft.publish()
    return changes


def csv_sync_fiches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the CSV export into fiches by publisher id, preserving detail columns. Return the change set."""
    changes = _sync_one_table(spark, data_dir, FICHES)
    return changes.select(
        *_get_export_columns(FICHES), *DETAIL_COLUMNS, "previous_number", ACTION
    )


def csv_sync_certificateurs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the CSV export into certifiers by number and SIRET, preserving websites. Return the change set."""
    return _sync_one_table(spark, data_dir, CERTIFIERS).select(
        *SCHEMAS[CERTIFIERS].names, ACTION
    )


def csv_sync_partenaires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV export into partners by number, SIRET and name, without deletes. Return the change set."""
    return _sync_one_table(spark, data_dir, PARTNERS).select(
        *SCHEMAS[PARTNERS].names, ACTION
    )


def csv_sync_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV export into skill blocks by number and code, without deletes. Return the change set."""
    return _sync_one_table(spark, data_dir, BLOCKS).select(
        *SCHEMAS[BLOCKS].names, ACTION
    )
