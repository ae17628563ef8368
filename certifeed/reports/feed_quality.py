"""Data quality checks for the XML feed: dropped records, schema drift, invalid dates and oversized records."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, sha2, struct, unhex

from certifeed.functions.dates import date_shape
from certifeed.operators.skew import skew_join
from certifeed.registry.fields import DATE_COLUMNS, stored, build_unconverted_fields
from certifeed.registry.records import filter_required_key, read_fields, reject_reason
from certifeed.registry.schema import NUMBER
from certifeed.sinks.outputs import write_output
from certifeed.sources.feed import LOAD_ORDER, read_all_snapshots
from certifeed.sources.tables import read_table
from certifeed.workspace import materialize, new_scratch_path, temporary_tables

SUPERSEDED = "superseded"
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

_EXPORT_KEY = ("snapshot_date", "registry")
_TAG_COUNT_COLUMNS = ("element_count", "record_count", "blank_count")


def find_dropped_records(records: DataFrame) -> DataFrame:
    """Return every rejected or superseded record, with its `reason` and `xml`.

    A superseded record also has the ID of the record that replaced it. Records are compared by hash,
    so the XML of loaded records is never shuffled.
    """
    keys = ["snapshot_date", NUMBER]
    hashed_records = materialize(
        read_fields(records, stored(NUMBER)).select(
            *keys,
            *LOAD_ORDER,
            reject_reason().alias("reason"),
            unhex(sha2("xml", 256)).alias("digest"),
        )
    )
    valid_records = filter_required_key(hashed_records)
    latest_records = valid_records.groupBy(*keys).agg(
        F.max(struct(*LOAD_ORDER, "digest")).alias("winner"), count("*").alias("copies")
    )
    superseded = (
        skew_join(valid_records, latest_records.where("copies > 1"), keys)
        .where("record_id != winner.record_id")
        .selectExpr(
            "record_id",
            f"'{SUPERSEDED}' AS reason",
            NUMBER,
            "winner.record_id AS winner_id",
            "digest = winner.digest AS identical",
        )
    )
    rejected = hashed_records.where("reason IS NOT NULL").select("record_id", "reason")
    dropped = materialize(superseded.unionByName(rejected, allowMissingColumns=True))
    return records.join(dropped, "record_id").select(
        "record_id", "snapshot_date", "file_name", *dropped.columns[1:], "xml"
    )


def _extract_element_paths(xml: str) -> tuple[list[str], list[str]]:
    """Return the paths of all non-root elements and of all blank leaves. Both lists are empty for malformed XML."""
    paths, blank_paths = [], []
    try:
        stack = [(ElementTree.fromstring(xml), "")]
    except ElementTree.ParseError:
        stack = []
    while stack:
        parent, prefix = stack.pop()
        for element in parent:
            path = prefix + element.tag
            paths.append(path)
            if len(element):
                stack.append((element, path + "/"))
            elif not element.text or element.text.isspace():
                blank_paths.append(path)
    return paths, blank_paths


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counters_by_export = defaultdict(
            lambda: [Counter() for _ in _TAG_COUNT_COLUMNS]
        )
        for snapshot_date, registry, xml in zip(*batch.to_pydict().values()):
            paths, blank_paths = _extract_element_paths(xml)
            for counter, paths_to_count in zip(
                counters_by_export[snapshot_date, registry],
                (paths, set(paths), blank_paths),
            ):
                counter.update(paths_to_count)
        for export_key, counters in counters_by_export.items():
            if rows := [
                (*export_key, path, *[counter[path] for counter in counters])
                for path in counters[0]
            ]:
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows))),
                    [*_EXPORT_KEY, "tag_path", *_TAG_COUNT_COLUMNS],
                )


def profile_xml_tags(records: DataFrame) -> DataFrame:
    """Count occurrences, containing records and blank leaves for each element path in each export.

    A fixed schema would miss unexpected tags, so each task traverses its records' XML and emits only partial counts.
    """
    schema = "snapshot_date date, registry string, tag_path string, " + ", ".join(
        f"{name} bigint" for name in _TAG_COUNT_COLUMNS
    )
    partial_counts = records.select(*_EXPORT_KEY, "xml").mapInArrow(
        _count_paths, schema
    )
    return partial_counts.groupBy(*_EXPORT_KEY, "tag_path").agg(
        *[F.sum(name).alias(name) for name in _TAG_COUNT_COLUMNS]
    )


def feed_lost_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed, missing-key and superseded records with their XML, and list them for the publisher."""
    path = output or new_scratch_path(spark, "quarantine")
    with temporary_tables(spark):
        return write_output(
            find_dropped_records(read_all_snapshots(spark, data_dir)), path
        ).drop("xml")


def feed_tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every element path in each export to detect schema drift and declining field completeness."""
    return profile_xml_tags(read_all_snapshots(spark, data_dir))


def feed_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date formats and invalid dates per snapshot and tag. The sync loads these values without validation."""
    records = filter_required_key(
        read_fields(
            read_all_snapshots(spark, data_dir),
            build_unconverted_fields(NUMBER, *DATE_COLUMNS),
        )
    )
    dates = records.unpivot(
        "snapshot_date",
        [col(name).alias(name.upper()) for name in DATE_COLUMNS],
        "tag",
        "text",
    )
    return dates.groupBy(
        "snapshot_date", "tag", date_shape(col("text")).alias("shape")
    ).agg(count("*").alias("record_count"))


def approx_record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record size quantiles per export, to plan load capacity and detect oversized records."""
    sizes = read_table(spark, data_dir, "feed_records").selectExpr(
        *_EXPORT_KEY, "bigint(octet_length(xml)) AS bytes"
    )
    summary = sizes.groupBy(*_EXPORT_KEY).agg(
        count("*").alias("record_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        percentile_approx("bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    percentile_columns = {
        f"p{percentile}_bytes": col("quantiles")[index]
        for index, percentile in enumerate((50, 90, 99))
    }
    return summary.withColumns(percentile_columns).drop("quantiles")
