"""Enrichment: update the seven detail columns of existing fiches from an XML export, without inserting fiches.

Values and fiche numbers are not trimmed, so a number padded with whitespace matches no fiche.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from certifeed.functions.dates import utc_day
from certifeed.operators.columns import union_all
from certifeed.operators.merge import (
    ACTION,
    KEEP,
    UPDATE,
    split_by_existence,
    update_matched,
)
from certifeed.plans.refusal import materialize_unless_broken, reporting_refusal
from certifeed.registry.fields import raw
from certifeed.registry.layout import ensure_tables
from certifeed.registry.records import WELL_FORMED, filter_required_key, read_fields
from certifeed.registry.schema import (
    DATA_TABLES,
    DETAIL_COLUMNS,
    FICHES,
    NUMBER,
    SCHEMAS,
)
from certifeed.session import run_concurrently
from certifeed.sinks.buckets import merge_in_buckets
from certifeed.sinks.store import Draft, Store
from certifeed.sources.archives import NO_XML
from certifeed.sources.catalog import RNCP_EXPORT, choose_urls, first_for_date
from certifeed.sources.documents import DOCUMENT_ORDER, repartition_records
from certifeed.sources.feed import read_latest_snapshot
from certifeed.sources.files import landed_files
from certifeed.sources.large_xml import scan_xml_archives, scan_xml_records
from certifeed.sources.tables import read_table, shallow_clone_store
from certifeed.workspace import materialize, temporary_tables

FOUND_RECORDS = "enrichment_found"
NOT_FOUND_RECORDS = "enrichment_not_found"


def project_raw_details(records: DataFrame) -> DataFrame:
    """Replace each record's XML with its untrimmed number and detail columns, plus a well-formed flag."""
    return read_fields(records, raw(NUMBER, *DETAIL_COLUMNS)).drop("xml")


def _prepare_draft(store: Store) -> Draft:
    draft = store.begin()
    ensure_tables(draft, DATA_TABLES)
    draft.ensure(FICHES, StructType([SCHEMAS[FICHES][name] for name in DETAIL_COLUMNS]))
    return draft


def enrich_existing(
    store: Store, details: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Overwrite the detail columns from the last record per number, including nulls, and publish atomically.

    Only the buckets for these numbers are rewritten. Returns the change set for all fiches.
    """
    draft = _prepare_draft(store)
    source = filter_required_key(details).select(NUMBER, *DETAIL_COLUMNS, *order)
    changes = merge_in_buckets(
        draft,
        FICHES,
        NUMBER,
        source,
        partial(update_matched, keys=[NUMBER], order=order),
    )
    draft.publish()
    return changes


def _enrich_from_documents(store: Store, documents: DataFrame) -> DataFrame:
    with temporary_tables(store.spark):
        details, _ = materialize_unless_broken(
            project_raw_details(repartition_records(documents)), ~col(WELL_FORMED)
        )
        return enrich_existing(store, details, DOCUMENT_ORDER)


def enrich_from_xml(store: Store, paths: Sequence[str]) -> DataFrame:
    """Enrich fiches from XML files or ZIP archives of any size, unless any is corrupt. Return the change set."""
    return _enrich_from_documents(
        store, scan_xml_records(store.spark, paths, any_depth=False, first_only=False)
    )


def enrich_for_day(
    store: Store, responses: DataFrame, files: DataFrame, day: date | None = None
) -> DataFrame | None:
    """Enrich fiches from every XML member of the day's RNCP export, and return the change set.

    `day` defaults to the UTC date of the latest catalog response. Returns None instead of raising
    if there is no export for that day.
    """
    _prepare_draft(store).publish()
    run_date = lit(day) if day else utc_day("fetched_at")
    (url,) = choose_urls(responses, first_for_date("entries", RNCP_EXPORT, run_date))
    if url is None:
        return None
    archives = files.where(col("url") == url).select("file_id", "path", "content")
    documents = scan_xml_archives(archives, any_depth=False, first_only=False)
    # Enrichment never deletes rows, so archives with no XML members are safe to skip.
    return _enrich_from_documents(
        store, documents.where(~col("status").eqNullSafe(NO_XML))
    )


def publish_match_results(store: Store, records: DataFrame) -> DataFrame:
    """Publish the records that match a fiche and those that don't, and return outcome counts per file."""
    details = materialize(project_raw_details(records).drop(WELL_FORMED))
    draft = store.begin()
    matched, unmatched = split_by_existence(
        filter_required_key(details), draft.table(FICHES), [NUMBER]
    )
    run_concurrently(
        store.spark,
        partial(draft.replace, FOUND_RECORDS, matched),
        partial(draft.replace, NOT_FOUND_RECORDS, unmatched),
    )
    version = draft.publish()
    outcomes = {
        "updated": version.table(FOUND_RECORDS),
        "not_found": version.table(NOT_FOUND_RECORDS),
        "skipped": details.where(col(NUMBER).isNull()),
    }
    labelled = union_all(
        df.select("file_name", lit(outcome).alias("outcome"))
        for outcome, df in outcomes.items()
    )
    counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes
    ]
    return labelled.groupBy("file_name").agg(count("*").alias("record_count"), *counts)


def _read_latest_rncp_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_latest_snapshot(spark, data_dir)
        .where(col("registry") == "RNCP")
        .select("record_id", "file_name", "xml")
    )


def enrich_fiche_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fiches from the latest RNCP snapshot and return the resulting detail columns."""
    details = project_raw_details(_read_latest_rncp_records(spark, data_dir))
    changes = enrich_existing(
        shallow_clone_store(spark, data_dir), details, ["record_id"]
    )
    return changes.select(
        NUMBER, "intitule", *DETAIL_COLUMNS, (col(ACTION) == UPDATE).alias("enriched")
    )


def enrich_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched, unmatched and skipped records per file in the latest RNCP snapshot."""
    return publish_match_results(
        shallow_clone_store(spark, data_dir), _read_latest_rncp_records(spark, data_dir)
    )


def daily_detail_update(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Enrich fiches from the day's RNCP export, if a valid one exists, and return their detail columns."""
    store = shallow_clone_store(spark, data_dir)
    changes = None
    with reporting_refusal():
        changes = enrich_for_day(
            store,
            read_table(spark, data_dir, "catalog_responses"),
            landed_files(spark, data_dir),
            day,
        )
    if changes is None:
        changes = store.table(FICHES).withColumn(ACTION, lit(KEEP))
    return changes.select(
        NUMBER, *DETAIL_COLUMNS, (col(ACTION) == UPDATE).alias("enriched")
    )
