"""Test streaming jobs with out-of-order input, small micro-batches, restarts and batch replays."""

import random
import time
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from certifeed.plans.maintenance import set_up
from certifeed.registry.relations import build_fiche_overview
from certifeed.registry.schema import SCHEMAS
from certifeed.sources.tables import (
    discover_tables,
    read_table,
    stream_files,
    stream_table,
)
from certifeed.streaming import arrivals, inbox, records, scheduled, sinks, snapshots
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows
from tests.support.folders import BASE_TIMESTAMP, feed_record, fiche_xml, write_table
from tests.support.plain_reading import parse_first_document, open_folder


class StreamHarness:
    """Writes each input batch to its own file and runs a streaming query, reusing one checkpoint across runs."""

    def __init__(self, store, folder, table: str, start):
        self.store = store
        self.folder = folder
        self.table = table
        self.start = start
        self.files = 0

    def land(self, rows: list[dict]) -> None:
        self.files += 1
        write_table(
            self.folder / f"{self.table}.parquet" / f"{self.files}.parquet",
            self.table,
            rows,
        )

    def run(self, *batches: list[dict]) -> None:
        for rows in batches:
            self.land(rows)
        stream = stream_table(
            self.store.spark, str(self.folder), self.table, maxFilesPerTrigger="1"
        )
        self.start(
            stream, self.store, str(self.folder / "checkpoint")
        ).awaitTermination()

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate the query stopping just after publishing that batch."""
        for name in (f"{self.files - 1}", f".{self.files - 1}.crc"):
            (self.folder / "checkpoint" / "commits" / name).unlink(missing_ok=True)

    def run_roughly(self, data_dir: str) -> None:
        rows = [vars(row) for row in getattr(open_folder(data_dir), self.table)]
        random.Random(5).shuffle(rows)
        self.run(rows[0::4], rows[1::4])
        self.forget_last_commit()
        self.run(rows[2::4], rows[3::4])


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(sinks, "MAX_PARTS", 2)


def test_fiche_upsert_keeps_latest_values(store, tmp_path, awkward_dir):
    StreamHarness(
        store, tmp_path, "feed_records", records.start_fiche_upsert
    ).run_roughly(awkward_dir)
    assert_rows(
        records.LATEST_FICHES.read(store.current()),
        brute_force.stream_fiche_upsert(open_folder(awkward_dir)),
    )
    assert store.current().number == 4


def test_hourly_volumes(store, tmp_path, awkward_dir):
    StreamHarness(
        store, tmp_path, "feed_records", records.start_hourly_volumes
    ).run_roughly(awkward_dir)
    assert_rows(
        records.HOURLY_VOLUMES.read(store.current()),
        brute_force.stream_hourly_volumes(open_folder(awkward_dir)),
    )


def status_harness(store, folder, data_dir) -> StreamHarness:
    fiches_df = read_table(store.spark, data_dir, "fiches")
    return StreamHarness(
        store,
        folder,
        "feed_records",
        lambda stream, *sink_args: records.start_status_changes(
            stream, fiches_df, *sink_args
        ),
    )


def test_status_changes(store, tmp_path, awkward_dir):
    status_harness(store, tmp_path, awkward_dir).run_roughly(awkward_dir)
    assert_rows(
        records.STATUS_CHANGES.read(store.current()),
        brute_force.stream_status_changes(open_folder(awkward_dir)),
    )


def test_late_record_retracts_emitted_status_change(store, tmp_path, empty_dir):
    harness = status_harness(store, tmp_path, empty_dir)
    harness.run(
        [
            feed_record(1, fiche_xml("RS1", ACTIF="Oui"), day=2),
            feed_record(3, fiche_xml("RS1", ACTIF="Non"), day=16),
        ]
    )
    assert_rows(
        records.STATUS_CHANGES.read(store.current()),
        [("RS1", date(2025, 6, 16), "ACTIVE", "INACTIVE")],
    )
    harness.run([feed_record(2, fiche_xml("RS1", ACTIF="Non"), day=9)])
    assert_rows(
        records.STATUS_CHANGES.read(store.current()),
        [("RS1", date(2025, 6, 9), "ACTIVE", "INACTIVE")],
    )


def test_each_archive_is_ingested_or_quarantined_once(store, tmp_path, awkward_dir):
    StreamHarness(
        store, tmp_path, "landed_files", arrivals.start_archive_ingest
    ).run_roughly(awkward_dir)
    data = open_folder(awkward_dir)
    assert_rows(
        store.table("raw_records").where("xml LIKE '<FICHE%'").drop("xml"),
        brute_force.stream_archive_ingest(data),
    )
    quarantined_df = store.table("refused_archives")
    assert_rows(
        quarantined_df.select("path"),
        [
            (file.path,)
            for file in data.files(".zip")
            if not parse_first_document(file.content)
        ],
    )
    assert {row.reason for row in quarantined_df.collect()} == {
        "unreadable",
        "no_xml",
        "ill_formed",
    }


def test_each_resource_is_queued_once(spark, store, tmp_path, awkward_dir):
    StreamHarness(
        store, tmp_path, "catalog_responses", arrivals.start_resource_watch
    ).run_roughly(awkward_dir)
    single_batch_rows = collect_rows(arrivals.stream_new_resources(spark, awkward_dir))
    assert_rows(arrivals.RESOURCES.read(store.current()), single_batch_rows)
    assert_rows(
        store.table("download_queue").select("url"),
        [row[:1] for row in single_batch_rows],
    )


def manifest_harness(
    store, folder, start, records_df=None, keys=scheduled.EXPORT_KEY, **options
) -> StreamHarness:
    """Build a harness for a job that reads records and manifests. Write manifests for `records_df` up front, if given."""
    if records_df is not None:
        inbox.build_manifests(records_df, *keys).write.parquet(
            str(folder / "export_manifests.parquet")
        )
    manifests = stream_files(store.spark, str(folder), "export_manifests")
    return StreamHarness(
        store,
        folder,
        "feed_records",
        lambda stream, *sink_args: start(stream, manifests, *sink_args, **options),
    )


def snapshot_harness(store, folder, records_df) -> StreamHarness:
    return manifest_harness(
        store, folder, snapshots.start_snapshot_sync, records_df, ["snapshot_date"]
    )


def write_manifest(
    folder, record: dict, record_count: int = 1, completed_at: datetime | None = None
) -> None:
    """Write the manifest for a record's export atomically, as a running stream may list the folder at any time."""
    manifest = {
        **record,
        "record_count": record_count,
        "completed_at": completed_at or record["received_at"],
    }
    staging_path = folder / "export_manifests.parquet" / "_landing"
    write_table(staging_path, "export_manifests", [manifest])
    staging_path.rename(staging_path.with_name(f"{time.time_ns()}.parquet"))


def wait_until(query, condition) -> None:
    deadline = time.monotonic() + 180
    while not condition():
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline


def wait_for_batches(query, count: int) -> None:
    target_batch_id = (query.lastProgress.batchId if query.lastProgress else -1) + count
    wait_until(
        query,
        lambda: query.lastProgress and query.lastProgress.batchId >= target_batch_id,
    )


@pytest.fixture
def stopping_streams(spark):
    yield
    for query in spark.streams.active:
        query.stop()


def test_snapshots_apply_once_in_order_of_completion(
    spark, store, tmp_path, awkward_dir
):
    set_up(store, discover_tables(spark, awkward_dir))
    snapshot_harness(
        store, tmp_path, read_table(spark, awkward_dir, "feed_records")
    ).run_roughly(awkward_dir)
    assert_rows(
        build_fiche_overview(store.current(), "last_snapshot"),
        brute_force.stream_snapshot_sync(open_folder(awkward_dir)),
    )
    status_rows = (
        store.table("sync_status")
        .where("snapshot_date IS NOT NULL")
        .sort("id")
        .collect()
    )
    assert [row.snapshot_date.day for row in status_rows] == [2, 12, 30]
    assert not any(
        name.startswith(snapshots.INBOX_PREFIX) for name in store.current().names()
    )


def test_duplicate_records_do_not_complete_partial_snapshot(
    spark, store, tmp_path, monkeypatch
):
    def fail(*_args, **_kwargs):
        raise OSError("disk full")

    rncp = feed_record(1, fiche_xml("RNCP1", partners=2))
    rs = feed_record(2, fiche_xml("RS1", partners=3), registry="RS")
    harness = snapshot_harness(
        store, tmp_path, spark.createDataFrame([rncp, rs], SCHEMAS["feed_records"])
    )
    harness.run([rncp], [rncp])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(snapshots, "append_sync_status", fail)
        harness.run([rs])
    assert store.table("fiches").isEmpty() and store.table("sync_status").isEmpty()
    harness.run([rncp, rs])
    assert store.table("partenaires").count() == 5
    assert_rows(
        store.table("sync_status").select("id", "fiches", "partenaires"), [(1, 2, 5)]
    )


def test_inbox_is_scanned_only_when_snapshot_may_be_complete(
    spark, store, tmp_path, monkeypatch
):
    scanned_row_counts = []
    original_total_by = inbox.total_by

    def spy_total_by(df, *keys, **aggregates):
        scanned_row_counts.append(df.count())
        return original_total_by(df, *keys, **aggregates)

    monkeypatch.setattr(inbox, "total_by", spy_total_by)
    feed = [
        feed_record(record_id, fiche_xml("RS1"), day=(2, 9)[record_id % 2])
        for record_id in range(6)
    ]
    harness = snapshot_harness(
        store, tmp_path, spark.createDataFrame(feed, SCHEMAS["feed_records"])
    )
    harness.run(feed[:2], feed[2:4], feed[4:5])
    assert (
        scanned_row_counts == [3]
        and store.table(f"{snapshots.INBOX_PREFIX}2025-06-09").count() == 2
    )


def test_late_manifest_triggers_sync_without_new_records(
    spark, store, tmp_path, stopping_streams
):
    record = feed_record(1, fiche_xml("RS1"))
    harness = snapshot_harness(store, tmp_path, None)
    stream = stream_table(spark, str(tmp_path), "feed_records")
    harness.land([record])
    query = harness.start(
        stream, store, str(tmp_path / "checkpoint"), "200 milliseconds"
    )
    wait_for_batches(query, 1)
    assert store.table("fiches").isEmpty()
    for _ in range(2):
        write_manifest(tmp_path, record)
        # The in-flight micro-batch may have listed the folder already, so wait for two.
        wait_for_batches(query, 2)
        assert_rows(store.table("sync_status").select("id", "fiches"), [(1, 1)])


def applied_days(store) -> list[int]:
    return [
        row.snapshot_date.day for row in store.table("sync_status").sort("id").collect()
    ]


def test_incomplete_snapshot_blocks_later_snapshots_until_timeout(
    spark, store, tmp_path, stopping_streams
):
    incomplete, without_manifest, complete = (
        feed_record(day, fiche_xml(f"RS{day}"), day=day) for day in (2, 5, 9)
    )
    write_manifest(tmp_path, incomplete, record_count=2)
    write_manifest(tmp_path, complete)
    default_harness = snapshot_harness(store, tmp_path, None)
    default_harness.run([incomplete, without_manifest, complete])
    assert applied_days(store) == []

    short_timeout_harness = manifest_harness(
        store, tmp_path, snapshots.start_snapshot_sync, patience=timedelta(seconds=5)
    )
    stream = stream_table(spark, str(tmp_path), "feed_records")
    query = short_timeout_harness.start(
        stream, store, str(tmp_path / "checkpoint"), "1 second"
    )
    wait_until(query, lambda: store.current().paths("sync_status"))
    query.stop()
    default_harness.run([feed_record(3, fiche_xml("RS3"), day=2), without_manifest])
    assert applied_days(store) == [9]
    assert_rows(store.table("fiches").select("numero_fiche"), [("RS9",)])
    assert not any(
        name.startswith(snapshots.INBOX_PREFIX) for name in store.current().names()
    )


def test_overdue_snapshot_is_applied_if_it_completes_before_later_snapshot(
    store, tmp_path
):
    first = feed_record(1, fiche_xml("RS1"), day=2)
    second = feed_record(2, fiche_xml("RS2"), day=2)
    harness = manifest_harness(
        store, tmp_path, snapshots.start_snapshot_sync, patience=timedelta(0)
    )
    write_manifest(tmp_path, first, record_count=2)
    harness.run([first])
    harness.run()
    assert applied_days(store) == []
    harness.run([second])
    assert applied_days(store) == [2] and store.table("fiches").count() == 2


def logged_ticks(store) -> list[tuple]:
    """Return (hours since June 1, outcome, resulting fiche count) for each logged tick."""
    log_rows = collect_rows(
        store.table(scheduled.SCHEDULE_LOG).select("tick", "outcome", "fiche_count")
    )
    return [
        ((tick - BASE_TIMESTAMP) / timedelta(hours=1), *rest)
        for tick, *rest in sorted(log_rows)
    ]


RNCP = feed_record(1, fiche_xml("RNCP1"), day=1)
RS = feed_record(2, fiche_xml("RS1"), day=1, registry="RS")


def test_ticks_run_exactly_once_across_batches_and_restarts(
    spark, store, tmp_path, awkward_dir
):
    set_up(store, discover_tables(spark, awkward_dir))
    feed_df = read_table(spark, awkward_dir, "feed_records")
    compute_expected = brute_force.stream_scheduled_sync
    manifest_harness(
        store, tmp_path, scheduled.start_scheduled_sync, feed_df
    ).run_roughly(awkward_dir)
    assert_rows(
        store.table(scheduled.SCHEDULE_LOG), compute_expected(open_folder(awkward_dir))
    )
    synced_ticks = [tick for tick in logged_ticks(store) if tick[1] == "synced"]
    assert (
        store.table("sync_status").where(f"source = '{scheduled.SOURCE}'").count()
        == len(synced_ticks)
        > 2
    )
    assert (
        sum(name.startswith(scheduled.INBOX) for name in store.current().names()) == 2
    )


def test_scheduled_sync_waits_for_tick_and_runs_without_new_input(
    store, tmp_path, stopping_streams
):
    StreamHarness(store, tmp_path, "feed_records", None).land(
        [RNCP, RS, feed_record(3, fiche_xml("unfinished"), day=2)]
    )
    completed_at = datetime.now(UTC)
    tick = completed_at + timedelta(seconds=20)
    sink_args = store, str(tmp_path / "checkpoint"), "1 second"
    query = scheduled.run_scheduled_sync(
        str(tmp_path), *sink_args, scheduled.Schedule([tick.time()])
    )
    wait_for_batches(query, 1)
    for record in (RNCP, RS):
        write_manifest(tmp_path, record, completed_at=completed_at)
    wait_until(query, lambda: store.current().paths(scheduled.SCHEDULE_LOG))
    version = store.current()
    assert_rows(
        version.table(scheduled.SCHEDULE_LOG),
        [(tick, BASE_TIMESTAMP.date(), BASE_TIMESTAMP.date(), "synced", 2, 0, 0, 0, 0)],
    )
    assert collect_rows(version.table("sync_status").select("synced_at"))[0][0] >= tick
    wait_for_batches(query, 3)
    assert store.current().number == version.number


def test_schedule_continues_after_each_failure_type(store, tmp_path, monkeypatch):
    def fail(*_args):
        raise OSError("disk full")

    zero_timeout_schedule = scheduled.Schedule(patience=timedelta(0))
    harness = manifest_harness(
        store, tmp_path, scheduled.start_scheduled_sync, schedule=zero_timeout_schedule
    )
    invalid, incomplete, latest = (
        feed_record(day, fiche_xml(f"RNCP{day}" * (day > 3)), day=day)
        for day in (3, 4, 5)
    )
    write_manifest(tmp_path, invalid)
    harness.run([invalid, incomplete, latest])
    # This export completed long before the tick that just ran, but its manifest is late, so the next tick processes it.
    write_manifest(tmp_path, RS, record_count=0)
    write_manifest(tmp_path, incomplete, record_count=2)
    harness.run()
    assert logged_ticks(store) == [(54, "missing_export", 0), (66, "no_records", 0)]
    write_manifest(tmp_path, latest)
    with monkeypatch.context() as patch:
        patch.setattr(scheduled, "append_sync_status", fail)
        harness.run()
    assert logged_ticks(store)[2:] == [(78, "incomplete_export", 0), (102, "failed", 0)]
    assert store.table("sync_status").isEmpty()
    tomorrow_micros = time.time_ns() // 1000 + 24 * 3600 * 10**6
    scheduled.run_due_ticks(store, zero_timeout_schedule, now=tomorrow_micros)
    assert [tick[1:] for tick in logged_ticks(store)[4:]] == [("synced", 1)]


def test_stopping_query_during_sync_is_not_logged_as_failure(
    spark, store, tmp_path, monkeypatch, stopping_streams
):
    def block_until_cancelled(*_args):
        calls.append(True)
        while not scheduled.is_stopping(spark):
            time.sleep(0.1)
        raise OSError("cancelled")

    calls = []
    harness = manifest_harness(store, tmp_path, scheduled.start_scheduled_sync)
    harness.land([RNCP, RS])
    for record in (RNCP, RS):
        write_manifest(tmp_path, record)
    with monkeypatch.context() as patch:
        patch.setattr(scheduled, "append_sync_status", block_until_cancelled)
        query = scheduled.run_scheduled_sync(
            str(tmp_path), store, str(tmp_path / "checkpoint")
        )
        wait_until(query, lambda: calls)
        query.stop()
    harness.run()
    assert logged_ticks(store) == [(6, "synced", 2)]
