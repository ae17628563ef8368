"""Sync monitoring reports: run log incidents, input file counts and store integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from certifeed.functions.dates import whole_seconds_between
from certifeed.operators.columns import union_all
from certifeed.operators.constraints import find_orphans
from certifeed.operators.numbering import assign_surrogate_id
from certifeed.plans.run_log import VOLUMES
from certifeed.registry.schema import CHILD_TABLES, DATA_TABLES, NUMBER, RUN_LOG
from certifeed.sources.tables import read_table, read_tables


def sync_run_incidents(
    spark: SparkSession,
    data_dir: str,
    max_gap_hours: int = 18,
    max_drop_percent: int = 10,
) -> DataFrame:
    """Detect outages, volume drops and missing volumes in the run log by comparing consecutive runs.

    An outage reports the seconds since the previous run. A drop reports the current and previous
    volumes. Drops matter because a sync overwrites the child tables with whatever input it receives.
    """
    run_log = read_table(spark, data_dir, RUN_LOG).select("id", "synced_at", *VOLUMES)
    runs = assign_surrogate_id(run_log, ["synced_at", "id"], "run_no")
    run_pairs = runs.join(
        runs.selectExpr("run_no + 1 AS run_no", "struct(*) AS previous"),
        "run_no",
        "left",
    )
    gap_seconds = whole_seconds_between("previous.synced_at", "synced_at")
    outages = run_pairs.where(gap_seconds > 3600 * max_gap_hours).select(
        "id",
        "synced_at",
        lit("outage").alias("incident"),
        lit("seconds").alias("measure"),
        gap_seconds.alias("observed"),
    )
    stack_args = ", ".join(
        f"'{name}', bigint({name}), bigint(previous.{name})" for name in VOLUMES
    )
    volumes = run_pairs.selectExpr(
        "id",
        "synced_at",
        f"stack({len(VOLUMES)}, {stack_args}) AS (measure, observed, earlier)",
    )
    is_volume_drop = 100 * col("observed") < (100 - max_drop_percent) * col("earlier")
    flagged_volumes = volumes.withColumn(
        "incident", when(isnull("observed"), "missing").when(is_volume_drop, "drop")
    )
    return union_all([outages, flagged_volumes.where("incident IS NOT NULL")])


def feed_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each XML feed file, including invalid ones, with their first and last arrival times."""
    records_by_file = read_table(spark, data_dir, "feed_records").groupBy(
        "snapshot_date", "registry", "file_name"
    )
    return records_by_file.agg(
        count("*").alias("record_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null fiche numbers, orphan rows and duplicate rows (ignoring `id`) in each child table."""
    fiches, *children = read_tables(spark, data_dir, *DATA_TABLES)

    def count_violations(table_name: str, df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*df.drop("id").columns).count()
        violation_counts = {
            "no_number": df.agg(count_if(isnull(NUMBER))),
            "orphan": find_orphans(df.groupBy(NUMBER).count(), fiches, NUMBER).agg(
                F.sum("count")
            ),
            "repeated": row_counts.agg(F.sum(col("count") - 1)),
        }
        return union_all(
            count_df.toDF("n").selectExpr(
                f"'{table_name}' AS table_name",
                f"'{violation}' AS fault",
                "coalesce(n, 0) AS row_count",
            )
            for violation, count_df in violation_counts.items()
        )

    return union_all(map(count_violations, CHILD_TABLES, children))
