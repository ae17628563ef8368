"""Readers for the record feed: full XML snapshots of both registries, with one row per record."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from certifeed.operators.skew import spread
from certifeed.sources.tables import read_table

# Within a snapshot, RNCP loads before RS, each in document order.
LOAD_ORDER = ("registry", "record_id")


def read_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "feed_records"), "record_id")


def list_snapshot_dates(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the snapshot dates, oldest first. Collecting is safe because there is at most one row per day."""
    dates_df = (
        read_table(spark, data_dir, "feed_records").select("snapshot_date").distinct()
    )
    return sorted(row.snapshot_date for row in dates_df.collect())


def _read_snapshot_at(spark: SparkSession, data_dir: str, index: int) -> DataFrame:
    """Read the snapshot at `index` in date order. Its date is pushed down as a literal to skip other snapshots."""
    snapshot_dates = list_snapshot_dates(spark, data_dir) or [None]
    records_df = read_table(spark, data_dir, "feed_records").where(
        col("snapshot_date") == lit(snapshot_dates[index])
    )
    return spread(records_df, "record_id", share=1 / len(snapshot_dates))


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_snapshot_at(spark, data_dir, -1)


def read_earliest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_snapshot_at(spark, data_dir, 0)
