"""Streaming queries over the record feed: latest values, hourly volumes and status changes.

All three are streaming aggregations whose result doesn't depend on arrival order. Each task
pre-aggregates its records before the shuffle, and the state holds one small row per key.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    lag,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from certifeed.functions.dates import utc_day, utc_hour
from certifeed.operators.columns import union_all
from certifeed.registry.fields import (
    NO,
    CHILD_COUNT_FIELDS,
    YES,
    stored,
    build_unconverted_fields,
)
from certifeed.registry.records import (
    filter_required_key,
    parse_valid_records,
    read_fields,
)
from certifeed.registry.schema import ACTIVE, FICHES, INACTIVE, NUMBER
from certifeed.sinks.store import Draft, Store
from certifeed.sources.feed import LOAD_ORDER
from certifeed.sources.tables import create_scratch_store, read_table, stream_table
from certifeed.streaming.sinks import KeyedTable, start_store_sink, run_to_completion

LATEST_FICHES = KeyedTable(
    "latest_fiches",
    [NUMBER],
    "numero_fiche string, snapshot_date date, record_id bigint, intitule string, actif string, records_seen bigint",
)
HOURLY_VOLUMES = KeyedTable(
    "hourly_volumes",
    ["hour_start", "registry"],
    "hour_start timestamp, registry string, "
    "record_count bigint, rejected bigint, late_count bigint, partner_count bigint",
)
OBSERVATIONS = KeyedTable(
    "status_observations",
    [NUMBER, "snapshot_date"],
    "numero_fiche string, snapshot_date date, status string",
)
STATUS_CHANGES = KeyedTable(
    "status_changes",
    [NUMBER, "snapshot_date"],
    "numero_fiche string, snapshot_date date, old_status string, new_status string",
)


def start_fiche_upsert(
    records: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record per fiche number into `LATEST_FICHES`. A late record never overwrites a newer one."""
    latest_record = F.max(struct("snapshot_date", *LOAD_ORDER, "intitule", "actif"))
    latest_df = (
        parse_valid_records(records, "intitule", "actif")
        .groupBy(NUMBER)
        .agg(latest_record.alias("winner"), count("*").alias("records_seen"))
    )
    updates_df = latest_df.select(NUMBER, "winner.*", "records_seen").drop("registry")
    return start_store_sink(updates_df, store, checkpoint, LATEST_FICHES.upsert, every)


def start_hourly_volumes(
    records: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert record, reject, late record and partner counts per UTC arrival hour into `HOURLY_VOLUMES`."""
    parsed_df = read_fields(
        records, {**stored(NUMBER), "partners": CHILD_COUNT_FIELDS["partner_count"]}
    )
    is_rejected = col(NUMBER).isNull()
    volumes_df = parsed_df.groupBy(
        utc_hour("received_at").alias("hour_start"), "registry"
    ).agg(
        count("*").alias("record_count"),
        count_if(is_rejected).alias("rejected"),
        count_if(utc_day("received_at") > col("snapshot_date")).alias("late_count"),
        F.sum(when(is_rejected, 0).otherwise(col("partners"))).alias("partner_count"),
    )
    return start_store_sink(volumes_df, store, checkpoint, HOURLY_VOLUMES.upsert, every)


def status_changes(observations: DataFrame, fiches: DataFrame) -> DataFrame:
    """Return the observations whose status differs from the fiche's previous one, using `fiches` as the baseline."""
    baseline_df = fiches.select(NUMBER, col("actif").alias("status"))
    history_df = union_all([observations, baseline_df]).where(
        col("status").isin(ACTIVE, INACTIVE)
    )
    prev_status = lag("status").over(
        Window.partitionBy(NUMBER).orderBy(asc_nulls_first("snapshot_date"))
    )
    lagged_df = history_df.select(
        NUMBER,
        "snapshot_date",
        prev_status.alias("old_status"),
        col("status").alias("new_status"),
    )
    return lagged_df.where("old_status != new_status")


def start_status_changes(
    records: DataFrame,
    fiches: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track deactivations and reactivations in `STATUS_CHANGES`, using `fiches` as the baseline.

    A late record can shift or invalidate a reported change. Each batch therefore recomputes the changes
    for the affected fiche numbers and deletes those that are no longer valid.
    """
    status = when(col("actif") == YES, ACTIVE).when(col("actif") == NO, INACTIVE)
    observations_df = (
        filter_required_key(
            read_fields(records, build_unconverted_fields(NUMBER, "actif"))
        )
        .groupBy(*OBSERVATIONS.keys)
        .agg(max_by(status, struct(*LOAD_ORDER)).alias("status"))
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        OBSERVATIONS.upsert(draft, batch_df)
        affected_df = OBSERVATIONS.staged(draft).select(NUMBER)
        changes_df = status_changes(
            OBSERVATIONS.read(draft, affected_df),
            fiches.join(affected_df, NUMBER, "left_semi"),
        )
        stale_df = STATUS_CHANGES.read(draft, affected_df).join(
            changes_df, STATUS_CHANGES.keys, "left_anti"
        )
        STATUS_CHANGES.upsert(draft, changes_df, stale_df)

    return start_store_sink(observations_df, store, checkpoint, process_batch, every)


def stream_fiche_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of each certification's latest title and status."""
    start_query = partial(
        start_fiche_upsert, stream_table(spark, data_dir, "feed_records")
    )
    return LATEST_FICHES.read(
        run_to_completion(start_query, create_scratch_store(spark))
    )


def stream_hourly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count records, rejects, late records and partners per hour and registry."""
    start_query = partial(
        start_hourly_volumes, stream_table(spark, data_dir, "feed_records")
    )
    return HOURLY_VOLUMES.read(
        run_to_completion(start_query, create_scratch_store(spark))
    )


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and report the certifications that were deactivated or reactivated."""
    records = stream_table(spark, data_dir, "feed_records")
    fiches = read_table(spark, data_dir, FICHES)
    return STATUS_CHANGES.read(
        run_to_completion(
            partial(start_status_changes, records, fiches), create_scratch_store(spark)
        )
    )
