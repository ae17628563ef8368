"""Inspect user-specified XML files or ZIP archives before loading them.

Files that are missing, corrupt or have no records are logged and skipped. The rest are still inspected.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from certifeed.functions.text import preview_text
from certifeed.operators.dedupe import dedupe_first
from certifeed.plans.landing import TRUNCATED_COLUMNS
from certifeed.plans.lookups import (
    project_raw_fields,
    may_have_number,
    filter_by_number,
)
from certifeed.sources.archives import OK
from certifeed.sources.documents import is_record
from certifeed.sources.files import find_files
from certifeed.sources.large_xml import scan_listed_files
from certifeed.workspace import materialize

PREVIEW, LOOKUP = "preview", "lookup"


def _log_skipped_file(path: str, status: str) -> None:
    logging.getLogger(__name__).warning("%s is not shown: %s", path, status)


def inspect_files(
    spark: SparkSession,
    paths: Sequence[str],
    records: int = 0,
    number: str | None = None,
) -> DataFrame:
    """Return each file's first `records` records and its first exact match on `number`, in a single pass.

    Each row has the file's `path`, `feed_version` and `record_count`, and the record's `kind`, `record_no` and
    raw values. Only direct children of the root element count as records.
    """
    existing_files, missing_paths = find_files(spark, list(dict.fromkeys(paths)))
    scan = scan_listed_files(spark, existing_files, any_depth=False)
    in_preview = col("record_no") <= records
    rows = materialize(scan.where(~is_record() | in_preview | may_have_number(number)))

    documents = rows.where(~is_record())
    for path in missing_paths:
        _log_skipped_file(path, "missing")
    for invalid_doc in (
        documents.where(col("status") != OK).select("path", "status").collect()
    ):
        _log_skipped_file(*invalid_doc)

    candidates = rows.where(is_record()).select("file_id", "record_no", "xml")
    matches = dedupe_first(
        filter_by_number(candidates, number), ["file_id"], ["record_no"]
    )
    selected = (
        candidates.where(in_preview)
        .withColumn("kind", lit(PREVIEW))
        .union(matches.withColumn("kind", lit(LOOKUP)))
    )
    valid_docs = documents.where(col("status") == OK).select(
        "file_id", "path", "record_count", "feed_version"
    )
    joined = selected.join(valid_docs, "file_id").select(
        "path", "kind", "record_no", "record_count", "feed_version", "xml"
    )
    return project_raw_fields(joined).withColumns(
        {
            name: when(col("kind") == PREVIEW, preview_text(name)).otherwise(col(name))
            for name in TRUNCATED_COLUMNS
        }
    )


def preview_files(
    spark: SparkSession, paths: Sequence[str], records: int = 3
) -> DataFrame:
    """Return each file's feed version, record count and first records, truncating the longest text columns."""
    return inspect_files(spark, paths, records=records).drop("kind")


def look_up_in_files(
    spark: SparkSession, paths: Sequence[str], number: str
) -> DataFrame:
    """Return the first record in each file that exactly matches `number`, without truncation."""
    return inspect_files(spark, paths, number=number).drop("kind")
