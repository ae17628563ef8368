"""Buffer records in a store until their delivery is complete.

A sync rebuilds the child tables from its input alone, so a partial delivery would delete the child rows of the
missing records. Records are therefore parsed on arrival and staged in one *inbox* table per delivery. A
*manifest* holds a delivery's record count and completion time. Manifests are a second source of the same
query, so one that lands after the last record triggers its own micro-batch. A batch only increments a
running count; an inbox is read once that count indicates that it may be complete.

A third source, the *heartbeat*, triggers a batch when nothing has landed, and reports the time up to which the
other two have been listed. Jobs use that timestamp to measure how long they have waited.
"""

import time
from collections import Counter
from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, when

from certifeed.operators.columns import create_empty_table, union_all
from certifeed.operators.dedupe import dedupe_first
from certifeed.plans.run_log import VOLUMES, total_by
from certifeed.plans.xml_sync import Export, normalise
from certifeed.registry.schema import SCHEMAS
from certifeed.sinks.store import Draft, Store
from certifeed.sources.feed import LOAD_ORDER
from certifeed.sources.tables import read_table, stream_files
from certifeed.workspace import materialize, new_scratch_path

# Key of the store mark that holds an upper bound on each inbox's distinct record count.
_INBOX_RECORDS = "inbox_records"
_NO_INBOX = "manifests"
# Heartbeats are encoded as manifests with this sentinel record count.
_HEARTBEAT = -1

# Timestamps are microseconds since the Unix epoch.
MICROSECOND = timedelta(microseconds=1)
# Default time a job waits for the records declared in a manifest.
DELIVERY_TIMEOUT = timedelta(hours=1)


class Manifest(NamedTuple):
    """A completed delivery, in types that can be serialized in a store mark. `completed_at` is in epoch microseconds."""

    completed_at: int
    day: str
    record_count: int
    registry: str


def build_manifests(records: DataFrame, *keys: str) -> DataFrame:
    """Aggregate complete deliveries into manifests with a `record_count` and a `completed_at` timestamp."""
    return records.groupBy(*keys).agg(
        F.count("*").alias("record_count"), F.max("received_at").alias("completed_at")
    )


def replay_manifests(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    """Stream the manifests of a recorded feed, assuming all of its deliveries are complete."""
    landing_dir = new_scratch_path(spark, "landing")
    build_manifests(read_table(spark, folder, "feed_records"), *keys).write.parquet(
        f"{landing_dir}/export_manifests.parquet"
    )
    return stream_files(spark, landing_dir, "export_manifests")


def union_with_manifests(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Union both streams with the heartbeat, dropping manifests that lack a date, a timestamp or a non-negative count."""
    heartbeat = records.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).selectExpr(
        "current_date() AS snapshot_date",
        f"{_HEARTBEAT}L AS record_count",
        "current_timestamp() AS completed_at",
    )
    valid_manifests = manifests.where("record_count >= 0").dropna(
        subset=["snapshot_date", "completed_at"]
    )
    return union_all([records, valid_manifests, heartbeat])


def stage_batch(
    draft: Draft, batch: DataFrame, inbox: Column
) -> tuple[list[Manifest], list[int]]:
    """Append each record of a `union_with_manifests` batch to the table named by `inbox`, or drop it if that is null.

    Returns the batch's manifests in completion order, and its heartbeat timestamp, if any. The number of
    manifests is bounded by the number of calendar days.
    """
    routed = batch.withColumn(
        "inbox", when(col("completed_at").isNotNull(), _NO_INBOX).otherwise(inbox)
    )
    written = draft.append_routed(normalise(routed.where("inbox IS NOT NULL")), "inbox")
    draft.drop(_NO_INBOX)
    manifest_expr = "struct(unix_micros(completed_at), string(snapshot_date), record_count, coalesce(registry, ''))"
    batch_summary = (
        written.groupBy(
            "inbox", expr(f"if(inbox = '{_NO_INBOX}', {manifest_expr}, NULL)")
        )
        .count()
        .collect()
    )
    counts = Counter(
        {name: count for name, _, count in batch_summary if name != _NO_INBOX}
    )
    draft.marks[_INBOX_RECORDS] = dict(
        Counter(draft.marks.get(_INBOX_RECORDS)) + counts
    )
    manifests = sorted(
        Manifest(*manifest) for name, manifest, _ in batch_summary if name == _NO_INBOX
    )
    heartbeat_times = [
        manifest.completed_at
        for manifest in manifests
        if manifest.record_count == _HEARTBEAT
    ]
    return [
        manifest for manifest in manifests if manifest.record_count != _HEARTBEAT
    ], heartbeat_times


def read_complete_export(
    store: Store, expected_counts: Mapping[str, int]
) -> Export | None:
    """Return the records of the given inboxes as one export, or None if any inbox is below its expected count.

    Redelivered records are deduplicated, keeping the earliest delivery.
    """
    start_time = time.monotonic()
    draft = store.begin()
    staged_counts = draft.marks.get(_INBOX_RECORDS, {})
    if any(
        staged_counts.get(name, 0) < count for name, count in expected_counts.items()
    ):
        return None
    inboxes = [
        draft.table(name).withColumn("inbox", lit(name))
        for name in expected_counts
        if name in draft
    ]
    if not inboxes:
        return Export(
            create_empty_table(store.spark, SCHEMAS["feed_records"]),
            LOAD_ORDER,
            dict.fromkeys(VOLUMES, 0),
            start_time,
        )
    rows = union_all(inboxes)
    totals = total_by(
        rows, "inbox", deliveries=F.count("*"), unique=count_distinct("record_id")
    ).collect()
    if incomplete_counts := {
        row.inbox: row.unique
        for row in totals
        if row.unique < expected_counts[row.inbox]
    }:
        draft.publish(**{_INBOX_RECORDS: staged_counts | incomplete_counts})
        return None
    if any(row.deliveries > row.unique for row in totals):
        rows = materialize(dedupe_first(rows, ["inbox", "record_id"], ["received_at"]))
        totals = total_by(rows).collect()
    return Export(
        rows,
        LOAD_ORDER,
        {name: sum(row[name] for row in totals) for name in VOLUMES},
        start_time,
    )


def drop_inbox(draft: Draft, inbox: str) -> None:
    """Drop an inbox table and its record count from the next version."""
    draft.drop(inbox)
    draft.marks[_INBOX_RECORDS] = {
        name: count
        for name, count in draft.marks.get(_INBOX_RECORDS, {}).items()
        if name != inbox
    }
