"""Data freshness reports: catalog resources, the export selected by each rule, and sync lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from certifeed.functions.dates import parse_instant, utc_day, whole_seconds_between
from certifeed.functions.lists import length_of
from certifeed.operators.timeline import join_next_event
from certifeed.registry.schema import RUN_LOG
from certifeed.sources.catalog import (
    EXPORT_FAMILIES,
    RNCP_EXPORT,
    RS_EXPORT,
    filter_title_contains,
    first_for_date,
    latest_by_created_at,
    latest_by_title,
    parse_listings,
    resources,
)
from certifeed.sources.tables import read_table, read_tables


def catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved catalog responses into a table of resources in listing order."""
    return (
        resources(read_table(spark, data_dir, "catalog_responses"))
        .drop("fetched_at")
        .distinct()
    )


def catalog_export_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three export selection rules to every response, to show where the jobs would select different exports."""
    listings = parse_listings(
        read_table(spark, data_dir, "catalog_responses")
    ).withColumn("family", explode(lit(list(EXPORT_FAMILIES))))
    family = col("family")
    return listings.select(
        "response_id",
        "family",
        length_of(filter_title_contains("entries", family)).alias("candidate_count"),
        latest_by_title("entries", family).alias("by_title"),
        latest_by_created_at("entries", family).alias("by_created_at"),
        first_for_date("entries", family, utc_day("fetched_at")).alias("by_run_date"),
    ).distinct()


def export_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between each export's publication and the next successful sync."""
    responses, run_log = read_tables(spark, data_dir, "catalog_responses", RUN_LOG)
    title = col("title")
    exports = (
        resources(responses)
        .where(
            (title.contains(RNCP_EXPORT) | title.contains(RS_EXPORT))
            & (col("url") != "")
        )
        .groupBy("url")
        .agg(F.min(parse_instant(col("created_at"))).alias("published_at"))
        .dropna()
    )
    exports_with_sync = join_next_event(
        exports,
        "published_at",
        run_log.selectExpr("id AS sync_id", "synced_at"),
        "synced_at",
        "sync_id",
    )
    return exports_with_sync.select(
        "url",
        "published_at",
        "sync_id",
        whole_seconds_between("published_at", "synced_at").alias("lag_seconds"),
    )
