"""Exactly-once streaming writes to a store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from certifeed.operators.columns import create_empty_table, union_all
from certifeed.operators.dedupe import dedupe_last
from certifeed.sinks.store import Draft, Store, Version
from certifeed.workspace import new_scratch_path, temporary_tables

# Compact a table once batches have appended this many parts.
MAX_PARTS = 16


def _query_id(spark: SparkSession) -> str | None:
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def is_stopping(spark: SparkSession) -> bool:
    """Return whether the query whose batch this thread is writing has been asked to stop."""
    query_id = _query_id(spark)
    return query_id is not None and not any(
        query.id == query_id and query.isActive for query in spark.streams.active
    )


def start_store_sink(
    stream: DataFrame,
    store: Store,
    checkpoint: str,
    process_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
    after: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that stages each micro-batch with `process_batch` and commits the batch ID with its tables.

    Writes are idempotent: a batch that Spark replays after a restart is recognised by its ID and not rewritten.
    A batch with no changes creates no version. The `after` callback runs after every batch, including replays.
    If `every` sets a trigger interval, such as '5 minutes', the query keeps running.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"last_batch_of_{_query_id(store.spark)}"
        draft = store.begin()
        if batch_id > draft.marks.get(last_batch_key, -1):
            with temporary_tables(store.spark):
                process_batch(draft, batch_df)
            if draft.has_changes():
                draft.publish(**{last_batch_key: batch_id})
            draft.abandon()
        else:
            # Force evaluation, because Spark saves a batch's state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        if after:
            after()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def append_batch(draft: Draft, name: str, rows: DataFrame) -> None:
    """Add rows to an append-only table, compacting it to keep the number of parts bounded."""
    draft.append(name, rows)
    draft.consolidate(name, MAX_PARTS)


def run_to_completion(
    start: Callable[[Store, str], StreamingQuery], store: Store
) -> Version:
    """Run a stream over all available input with a new scratch checkpoint, and return the store's current version."""
    start(store, new_scratch_path(store.spark, "checkpoint")).awaitTermination()
    return store.current()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read store table with one row per key. Each batch appends only the rows it changed."""

    name: str
    keys: Sequence[str]
    columns: str

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        return dedupe_last(changelog_df, self.keys, ["_version"]).where(
            "NOT _withdrawn"
        )

    def upsert(
        self, draft: Draft, rows: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        """Stage upserts for `rows` and tombstones for `deleted_keys`."""
        changes = [rows.withColumn("_withdrawn", lit(False))]
        if deleted_keys is not None:
            changes.append(
                deleted_keys.select(*self.keys, lit(True).alias("_withdrawn"))
            )
        versioned_df = union_all(changes).withColumn("_version", lit(draft.number))
        if len(draft.paths(self.name)) < MAX_PARTS:
            draft.append(self.name, versioned_df)
        else:
            draft.replace(
                self.name,
                self._latest(union_all([versioned_df, draft.table(self.name)])),
            )

    def staged(self, draft: Draft) -> DataFrame:
        """Return the rows that were upserted into this draft."""
        return (
            draft.table(self.name)
            .where(f"_version = {draft.number} AND NOT _withdrawn")
            .drop("_version", "_withdrawn")
        )

    def read(self, version: Version, key_filter: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those whose leading key columns match a row of `key_filter`."""
        schema = StructType.fromDDL(self.columns)
        if self.name not in version:
            return create_empty_table(version.spark, schema)
        changelog_df = version.table(self.name)
        if key_filter is not None:
            changelog_df = changelog_df.join(
                key_filter, key_filter.columns, "left_semi"
            )
        current_df = (
            self._latest(changelog_df)
            if len(version.paths(self.name)) > 1
            else changelog_df.where("NOT _withdrawn")
        )
        return current_df.select(*schema.names)
