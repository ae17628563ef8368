"""Streaming jobs that track the publisher's catalog and ingest downloaded archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, min_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from certifeed.operators.columns import explode_entries
from certifeed.operators.skew import skew_join
from certifeed.registry.fields import stored
from certifeed.registry.records import read_fields
from certifeed.registry.schema import NUMBER
from certifeed.sinks.store import Draft, Store
from certifeed.sources.catalog import parse_listings, filter_successful_responses
from certifeed.sources.documents import repartition_records, rejection_reason, is_record
from certifeed.sources.large_xml import scan_xml_archives
from certifeed.sources.tables import create_scratch_store, stream_table
from certifeed.streaming.sinks import (
    KeyedTable,
    append_batch,
    start_store_sink,
    run_to_completion,
)
from certifeed.workspace import materialize

RAW_RECORDS = "raw_records"
REFUSED_ARCHIVES = "refused_archives"
DOWNLOAD_QUEUE = "download_queue"
_APPEND_TABLE_SCHEMAS = {
    RAW_RECORDS: "file_id bigint, record_no bigint, url string, numero_fiche string, intitule string, xml string",
    REFUSED_ARCHIVES: "file_id bigint, url string, path string, reason string",
    DOWNLOAD_QUEUE: "url string, title string, queued_at timestamp",
}
RESOURCES = KeyedTable(
    "resources",
    ["url"],
    "url string, title string, first_seen timestamp, last_seen timestamp, response_count bigint",
)


def _ensure_tables(store: Store, *names: str) -> None:
    draft = store.begin()
    for name in names:
        draft.ensure(name, StructType.fromDDL(_APPEND_TABLE_SCHEMAS[name]))
    draft.publish()


def start_archive_ingest(
    files: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the records of each landed archive to `RAW_RECORDS`, and log rejected archives in `REFUSED_ARCHIVES`."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        rows = materialize(
            read_fields(
                repartition_records(scan_xml_archives(batch)),
                stored(NUMBER, "intitule"),
            )
        )
        rejected = materialize(
            rows.select(
                "file_id", "url", "path", rejection_reason().alias("reason")
            ).dropna(subset="reason")
        )
        records = skew_join(
            rows.where(is_record()),
            rejected.select("file_id"),
            ["file_id"],
            "left_anti",
        )
        append_batch(
            draft, RAW_RECORDS, records.select(*draft.schema(RAW_RECORDS).names)
        )
        append_batch(draft, REFUSED_ARCHIVES, rejected)

    _ensure_tables(store, RAW_RECORDS, REFUSED_ARCHIVES)
    archives = files.where(col("path").endswith(".zip")).select(
        "file_id", "url", "path", "content"
    )
    return start_store_sink(archives, store, checkpoint, process_batch, every)


def start_resource_watch(
    responses: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per listed URL into `RESOURCES`, and append each URL to `DOWNLOAD_QUEUE` once."""
    listings = parse_listings(
        filter_successful_responses(responses).dropDuplicates(["response_id"])
    ).withColumn("urls", col("entries.url"))
    # Deduplicate URLs within a response, keeping the first entry.
    unique_entries = expr(
        "transform(array_remove(array_distinct(urls), ''), url -> entries[array_position(urls, url) - 1])"
    )
    resources = (
        explode_entries(listings, unique_entries, "response_id", "fetched_at")
        .groupBy(col("entry.url").alias("url"))
        .agg(
            min_by("entry.title", struct("fetched_at", "response_id")).alias("title"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("response_count"),
        )
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        RESOURCES.upsert(draft, batch)
        new_resources = RESOURCES.staged(draft).join(
            draft.table(DOWNLOAD_QUEUE), "url", "left_anti"
        )
        append_batch(
            draft,
            DOWNLOAD_QUEUE,
            new_resources.select(
                "url", "title", current_timestamp().alias("queued_at")
            ),
        )

    _ensure_tables(store, DOWNLOAD_QUEUE)
    return start_store_sink(resources, store, checkpoint, process_batch, every)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives into a raw record table as they land, quarantining invalid ones, and return the records."""
    start_query = partial(
        start_archive_ingest, stream_table(spark, data_dir, "landed_files")
    )
    return (
        run_to_completion(start_query, create_scratch_store(spark))
        .table(RAW_RECORDS)
        .drop("xml")
    )


def stream_new_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog responses, queue each resource for download once, and return when each was seen."""
    start_query = partial(
        start_resource_watch, stream_table(spark, data_dir, "catalog_responses")
    )
    return RESOURCES.read(run_to_completion(start_query, create_scratch_store(spark)))
