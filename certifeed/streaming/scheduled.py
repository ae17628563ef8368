"""Long-running sync job that loads each registry's latest completed export at fixed times of day.

An export is all records for one registry and day. Its manifest queues the next *tick* (scheduled run), and
ticks that aren't queued do no work. The stream's heartbeat triggers due ticks, so they run without new input.

Every tick appends one row to `SCHEDULE_LOG`, committed atomically with the synced data and the tick's
completion marker, so a restart neither repeats nor skips a tick.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import time, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from certifeed.operators.columns import union_all
from certifeed.plans.run_log import append_sync_status
from certifeed.plans.xml_sync import stage_export
from certifeed.registry.layout import ensure_tables
from certifeed.registry.relations import CHILD_COUNT_COLUMNS, is_active
from certifeed.registry.schema import CHILD_TABLES, FICHES
from certifeed.sinks.store import Draft, Store, Version
from certifeed.sources.tables import stream_files, stream_table, shallow_clone_store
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
from certifeed.streaming.sinks import (
    append_batch,
    is_stopping,
    start_store_sink,
    run_to_completion,
)
from certifeed.workspace import temporary_tables

REGISTRIES = ("RNCP", "RS")
EXPORT_KEY = ("registry", "snapshot_date")
SCHEDULE_LOG = "schedule_log"
INBOX = "export_inbox_"
SOURCE = "xml-schedule"

SYNCED = "synced"
MISSING_EXPORT = "missing_export"
NO_RECORDS = "no_records"
# These two outcomes are retried at the next tick, even if no new export has completed.
INCOMPLETE_EXPORT = "incomplete_export"
FAILED = "failed"

_LOG_COLUMNS = (
    "tick timestamp, rncp_date date, rs_date date, outcome string, fiche_count bigint, active_count bigint, "
    "certifier_count bigint, partner_count bigint, block_count bigint"
)
# Store metadata keys: exports still eligible to load, names of all exports announced, pending ticks and the last tick.
_FINISHED = "finished_exports"
_ANNOUNCED = "announced_exports"
_BOOKED = "booked_ticks"
_LAST_TICK = "last_tick"
_MICROSECONDS_PER_DAY = timedelta(days=1) // MICROSECOND


@dataclass(frozen=True)
class Schedule:
    """The daily tick `times` in UTC, and the timeout (`patience`) for the records a manifest declares to arrive."""

    times: Sequence[time] = (time(6), time(18))
    patience: timedelta = DELIVERY_TIMEOUT

    def __post_init__(self) -> None:
        if not self.times or any(t.utcoffset() for t in self.times):
            raise ValueError("a schedule needs at least one time of day, in UTC")

    def tick_from(self, timestamp: int) -> int:
        """Return the first tick at or after `timestamp`, in epoch microseconds."""
        offsets = (
            ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond
            for t in self.times
        )
        return timestamp + min(
            (offset - timestamp) % _MICROSECONDS_PER_DAY for offset in offsets
        )


class _CompletedExport(NamedTuple):
    """An export whose manifest was read at `announced_at`, eligible to load from `tick` onwards."""

    registry: str
    day: str
    record_count: int
    tick: int
    announced_at: int

    @property
    def inbox(self) -> str:
        return f"{INBOX}{self.registry}_{self.day}"


def _finished(version: Version) -> list[_CompletedExport]:
    return sorted(
        _CompletedExport(*export) for export in version.marks.get(_FINISHED, [])
    )


def _newest(version: Version, tick: float) -> dict[str, _CompletedExport]:
    return {
        export.registry: export for export in _finished(version) if export.tick <= tick
    }


def _inbox_name(version: Version) -> Column:
    """Return a record's inbox table name, or null if no future tick can select its export."""
    selected = _newest(version, version.marks.get(_LAST_TICK, -math.inf))
    day = col("snapshot_date").cast("string")
    min_day = {
        registry: selected[registry].day if registry in selected else ""
        for registry in REGISTRIES
    }
    inbox = concat(lit(INBOX), "registry", lit("_"), day)
    return coalesce(
        *[
            when((col("registry") == name) & (day >= min_day[name]), inbox)
            for name in REGISTRIES
        ]
    )


def _schedule_tick(
    draft: Draft, manifest: Manifest, schedule: Schedule, now: int
) -> None:
    """Queue the first tick not yet run at or after the export's completion. Duplicate manifests are ignored."""
    marks = draft.marks
    export_name = f"{manifest.registry}_{manifest.day}"
    if export_name in marks.get(_ANNOUNCED, []):
        return
    tick = schedule.tick_from(
        max(manifest.completed_at, marks.get(_LAST_TICK, -math.inf) + 1)
    )
    marks[_ANNOUNCED], marks[_BOOKED] = [
        *marks.get(_ANNOUNCED, []),
        export_name,
    ], sorted({*marks.get(_BOOKED, []), tick})
    if manifest.registry in REGISTRIES:
        marks[_FINISHED] = [
            *_finished(draft),
            (manifest.registry, manifest.day, manifest.record_count, tick, now),
        ]


def _try_sync_exports(
    store: Store, exports: Sequence[_CompletedExport], replay: bool
) -> tuple[str, Draft]:
    """Stage `exports` as one snapshot. Return the outcome and a draft, which is empty unless the sync succeeded."""
    if len(exports) < len(REGISTRIES):
        return MISSING_EXPORT, store.begin()
    try:
        snapshot = read_complete_export(
            store, {export.inbox: export.record_count for export in exports}
        )
        if not (snapshot and snapshot.volumes["fiches"]):
            return NO_RECORDS if snapshot else INCOMPLETE_EXPORT, store.begin()
        draft = stage_export(store, snapshot)
        append_sync_status(draft, snapshot.volumes, snapshot.started, SOURCE)
    except Exception:
        if replay or is_stopping(store.spark):
            raise
        logging.getLogger(__name__).exception("the sync failed and published nothing")
        return FAILED, store.begin()
    return SYNCED, draft


def _build_log_row(
    version: Version, tick: int, exports: dict[str, _CompletedExport], outcome: str
) -> DataFrame:
    """Build a tick's log row, including table row counts as of the version it is committed with."""
    flag_dfs = [
        version.table(FICHES).select(
            lit(True).alias("fiche_count"), is_active().alias("active_count")
        )
    ]
    flag_dfs += [
        version.table(table).select(lit(True).alias(name))
        for table, name in zip(CHILD_TABLES, CHILD_COUNT_COLUMNS)
    ]
    export_dates = {
        f"{name.lower()}_date": exports[name].day if name in exports else None
        for name in REGISTRIES
    }
    combined_df = union_all(flag_dfs)
    return combined_df.agg(
        timestamp_micros(lit(tick)).alias("tick"),
        *[lit(day).cast("date").alias(name) for name, day in export_dates.items()],
        lit(outcome).alias("outcome"),
        *[count_if(name).alias(name) for name in combined_df.columns],
    )


def _drop_superseded_exports(draft: Draft, latest: _CompletedExport) -> None:
    """Drop the same registry's exports that are older than `latest`, whether completed or not."""
    for name in draft.names():
        if name.startswith(f"{INBOX}{latest.registry}_") and name < latest.inbox:
            drop_inbox(draft, name)
    draft.marks[_FINISHED] = [
        export
        for export in _finished(draft)
        if export.registry != latest.registry or export >= latest
    ]


def run_due_ticks(
    store: Store, schedule: Schedule, now: int, replay: bool = False
) -> None:
    """Run pending ticks in order up to `now`, or all of them in a `replay`. A tick awaiting records blocks the rest."""
    while (pending_ticks := (version := store.current()).marks.get(_BOOKED)) and (
        replay or pending_ticks[0] <= now
    ):
        tick, *remaining_ticks = pending_ticks
        exports = _newest(version, tick)
        with temporary_tables(store.spark):
            outcome, draft = _try_sync_exports(store, list(exports.values()), replay)
        waiting_since = max(
            [tick, *(export.announced_at for export in exports.values())]
        )
        if outcome == INCOMPLETE_EXPORT and (
            replay or now - waiting_since <= schedule.patience // MICROSECOND
        ):
            return
        if outcome in (INCOMPLETE_EXPORT, FAILED):
            remaining_ticks = sorted({*remaining_ticks, schedule.tick_from(now + 1)})
        append_batch(draft, SCHEDULE_LOG, _build_log_row(draft, tick, exports, outcome))
        for export in exports.values():
            _drop_superseded_exports(draft, export)
        version_number = draft.publish(
            **{_LAST_TICK: tick, _BOOKED: remaining_ticks}
        ).number
        level = logging.INFO if outcome == SYNCED else logging.WARNING
        logging.getLogger(__name__).log(
            level,
            "version %d of %s logs a tick: %s",
            version_number,
            store.root,
            outcome,
        )


def start_scheduled_sync(
    records: DataFrame,
    manifests: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    schedule: Schedule = Schedule(),
    replay: bool = False,
) -> StreamingQuery:
    """Consume the record and export manifest streams, and run each pending tick when it is due.

    A tick loads the latest RNCP and RS exports completed by then as one snapshot; their dates may differ.
    Only the `SYNCED` outcome modifies the four tables, and the job keeps running after any other. A `replay`
    of a recorded feed runs all ticks without waiting for their scheduled time, and fails on the first error.
    """
    latest_heartbeats: list[int] = []

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_manifests, heartbeats = stage_batch(draft, batch_df, _inbox_name(draft))
        latest_heartbeats[:] = heartbeats or latest_heartbeats
        for manifest in batch_manifests:
            _schedule_tick(
                draft,
                manifest,
                schedule,
                max([*latest_heartbeats, manifest.completed_at]),
            )

    def run_ticks() -> None:
        for now in latest_heartbeats:
            run_due_ticks(store, schedule, now, replay)

    draft = store.begin()
    ensure_tables(draft)
    draft.ensure(SCHEDULE_LOG, StructType.fromDDL(_LOG_COLUMNS))
    draft.publish()
    return start_store_sink(
        union_with_manifests(records, manifests),
        store,
        checkpoint,
        process_batch,
        every,
        after=run_ticks,
    )


def run_scheduled_sync(
    landing: str,
    store: Store,
    checkpoint: str,
    every: str | None = "1 minute",
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Sync a store from the `feed_records` and `export_manifests` in a landing directory, until stopped.

    A tick runs at most `every` after its scheduled time. If `every` is None, the job runs the due ticks and exits.
    """
    sources = stream_table(store.spark, landing, "feed_records"), stream_files(
        store.spark, landing, "export_manifests"
    )
    return start_scheduled_sync(*sources, store, checkpoint, every, schedule)


def stream_scheduled_sync(
    spark: SparkSession, data_dir: str, times: Sequence[str] = ("06:00", "18:00")
) -> DataFrame:
    """Replay the feed through the scheduled job and return each tick's exports, outcome and resulting row counts."""
    sources = stream_table(spark, data_dir, "feed_records"), replay_manifests(
        spark, data_dir, *EXPORT_KEY
    )
    schedule = Schedule([time.fromisoformat(t) for t in times])
    start_query = partial(
        start_scheduled_sync, *sources, schedule=schedule, replay=True
    )
    return run_to_completion(start_query, shallow_clone_store(spark, data_dir)).table(
        SCHEDULE_LOG
    )
