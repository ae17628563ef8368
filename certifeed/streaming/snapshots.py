"""Sync the store from a record stream, one full snapshot at a time.

A snapshot is all records for one day. It is buffered in its inbox table until its manifest and all its records
have arrived, in any order, and is then synced like any export. Because every snapshot is a full load, one with
missing records blocks later ones only until a timeout, and anything older than the last applied one is dropped.
"""

import logging
import math
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from certifeed.plans.run_log import append_sync_status
from certifeed.plans.xml_sync import stage_export
from certifeed.registry.layout import ensure_tables
from certifeed.registry.relations import build_fiche_overview
from certifeed.registry.schema import FICHES
from certifeed.sinks.store import Draft, Store
from certifeed.sources.tables import stream_table, shallow_clone_store
from certifeed.streaming.inbox import (
    MICROSECOND,
    DELIVERY_TIMEOUT,
    Manifest,
    read_complete_export,
    drop_inbox,
    stage_batch,
    replay_manifests,
    union_with_manifests,
)
from certifeed.streaming.sinks import start_store_sink, run_to_completion
from certifeed.workspace import temporary_tables

INBOX_PREFIX = "snapshot_inbox_"
SOURCE = "xml-stream"

# Store metadata keys: the last applied date, all processed (applied or skipped) dates, and the pending manifests.
_APPLIED = "last_snapshot"
_SETTLED = "settled_snapshots"
_ANNOUNCED = "announced_snapshots"
# Metadata key for the time each pending manifest was first read.
_AWAITED_SINCE = "snapshots_awaited_since"


def _apply_or_skip_snapshot(store: Store, manifest: Manifest) -> bool:
    """Apply or skip a snapshot and mark it processed in the same commit. Return False if it must wait for records."""
    draft, inbox, day = (
        store.begin(),
        f"{INBOX_PREFIX}{manifest.day}",
        date.fromisoformat(manifest.day),
    )
    if manifest.day < draft.marks.get(_APPLIED, ""):
        logging.getLogger(__name__).warning(
            "snapshot %s is skipped: a later one is already applied", day
        )
    elif not (export := read_complete_export(store, {inbox: manifest.record_count})):
        return False
    elif export.volumes["fiches"]:
        draft = stage_export(store, export, last_snapshot=day)
        append_sync_status(
            draft, export.volumes, export.started, SOURCE, snapshot_date=day
        )
        draft.marks[_APPLIED] = manifest.day
    else:
        logging.getLogger(__name__).warning(
            "snapshot %s is skipped: it has no loadable record", day
        )
    for name in draft.names():
        if (
            name == inbox
            or INBOX_PREFIX < name < f"{INBOX_PREFIX}{draft.marks.get(_APPLIED, '')}"
        ):
            drop_inbox(draft, name)
    for key in (_ANNOUNCED, _AWAITED_SINCE):
        draft.marks[key] = {
            pending_day: value
            for pending_day, value in draft.marks.get(key, {}).items()
            if pending_day != manifest.day
        }
    draft.publish(**{_SETTLED: [*draft.marks.get(_SETTLED, []), manifest.day]})
    return True


def apply_complete_snapshots(store: Store, overdue_before: float = -math.inf) -> None:
    """Sync the pending snapshots whose records have all arrived, in order of completion.

    A snapshot is skipped if it is older than the last applied one or has no loadable records. None is applied or
    logged twice. An incomplete snapshot blocks the rest, unless its manifest was first read before `overdue_before`.
    """
    marks = store.current().marks
    for manifest in sorted(
        Manifest(*entry) for entry in marks.get(_ANNOUNCED, {}).values()
    ):
        is_overdue = (
            marks.get(_AWAITED_SINCE, {}).get(manifest.day, math.inf) < overdue_before
        )
        with temporary_tables(store.spark):
            if not (_apply_or_skip_snapshot(store, manifest) or is_overdue):
                return


def start_snapshot_sync(
    records: DataFrame,
    manifests: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    patience: timedelta = DELIVERY_TIMEOUT,
) -> StreamingQuery:
    """Consume the record and manifest streams, and apply each newly completed snapshot to the store exactly once.

    An incomplete snapshot stops blocking later ones once the `patience` timeout has elapsed since its manifest was
    first read. It is still applied if its remaining records arrive before a snapshot with a later date is applied.
    """
    latest_heartbeats: list[int] = []

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        marks = draft.marks
        processed_days = draft.marks.get(_SETTLED, [])
        day = col("snapshot_date").cast("string")
        is_pending = (day > marks.get(_APPLIED, "")) & ~day.isin(processed_days)
        batch_manifests, heartbeats = stage_batch(
            draft, batch_df, when(is_pending, concat(lit(INBOX_PREFIX), day))
        )
        latest_heartbeats[:] = heartbeats or latest_heartbeats
        marks[_ANNOUNCED] = marks.get(_ANNOUNCED, {}) | {
            m.day: m for m in batch_manifests if m.day not in processed_days
        }
        for now in latest_heartbeats:
            marks[_AWAITED_SINCE] = dict.fromkeys(marks[_ANNOUNCED], now) | marks.get(
                _AWAITED_SINCE, {}
            )

    def apply_snapshots() -> None:
        apply_complete_snapshots(
            store, max(latest_heartbeats, default=-math.inf) - patience // MICROSECOND
        )

    draft = store.begin()
    ensure_tables(draft)
    draft.ensure(FICHES, StructType.fromDDL("last_snapshot date"))
    draft.publish()
    return start_store_sink(
        union_with_manifests(records, manifests),
        store,
        checkpoint,
        process_batch,
        every,
        after=apply_snapshots,
    )


def stream_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the store one snapshot at a time, and return the fiches with their last snapshot date."""
    manifests = replay_manifests(spark, data_dir, "snapshot_date")
    start_query = partial(
        start_snapshot_sync, stream_table(spark, data_dir, "feed_records"), manifests
    )
    return build_fiche_overview(
        run_to_completion(start_query, shallow_clone_store(spark, data_dir)),
        "last_snapshot",
    )
