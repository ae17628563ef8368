"""The publisher's resource catalog and the rules jobs use to select an export from it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    from_json,
    get,
    lit,
    max_by,
    struct,
    transform,
    xxhash64,
)

from certifeed.functions.lists import length_of
from certifeed.functions.text import null_to_empty
from certifeed.operators.columns import explode_entries

# Title substrings that identify the two registries' XML exports, in load order.
RNCP_EXPORT = "export-fiches-rncp-v4-1"
RS_EXPORT = "export-fiches-rs-v4-1"
EXPORT_FAMILIES = (RNCP_EXPORT, RS_EXPORT)

HTTP_OK = 200
ENTRY_FIELDS = ("title", "url", "created_at")

_BODY_SCHEMA = (
    "struct<data: array<struct<title: string, url: string, created_at: string>>>"
)
_ENVELOPE_SCHEMA = f"bodies array<{_BODY_SCHEMA}>, whole boolean, bad string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "bad",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_catalog_entries(body: Column | str) -> Column:
    """Parse a response's `data` array. Missing fields become ''; invalid JSON returns null, never a partial result.

    `from_json` ignores trailing content after the first value, so the body is wrapped in an envelope
    that must be parsed to the end.
    """
    envelope = from_json(
        concat(lit('{"bodies":['), body, lit('],"whole":true}')),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        array(envelope),
        lambda parsed: parsed["whole"]
        & parsed["bad"].isNull()
        & (length_of(parsed["bodies"]) == 1),
    )
    entries = get(get(valid_envelopes, 0)["bodies"], 0)["data"]
    return transform(
        entries,
        lambda entry: struct(
            *[null_to_empty(entry[name]).alias(name) for name in ENTRY_FIELDS]
        ),
    )


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    return responses.where(col("http_status") == HTTP_OK)


def parse_listings(responses: DataFrame) -> DataFrame:
    """Return `response_id`, `fetched_at` and the parsed `entries` for each successful response."""
    return filter_successful_responses(responses).select(
        "response_id", "fetched_at", parse_catalog_entries("body").alias("entries")
    )


def choose_urls(responses: DataFrame, *rules: Column) -> list[str | None]:
    """Apply each rule to the latest successful response's listing. If there is none, every URL is None."""
    latest_response = max_by(
        struct(*responses.columns), struct("fetched_at", "response_id")
    )
    urls = (
        parse_listings(
            filter_successful_responses(responses)
            .agg(latest_response.alias("last"))
            .select("last.*")
        )
        .select(*rules)
        .first()
    )
    return list(urls or [None] * len(rules))


def resources(responses: DataFrame) -> DataFrame:
    """Return one row per catalog entry, with its position as `entry_no`. Responses are not deduplicated."""
    entries_df = explode_entries(
        parse_listings(responses), "entries", "response_id", "fetched_at"
    )
    return entries_df.select("response_id", "fetched_at", "entry_no", "entry.*")


def scan_resource_catalog(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read saved JSON responses into a DataFrame, using each file's modification time as `fetched_at`."""
    return spark.read.text(paths, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )


def filter_title_contains(entries: Column | str, substring: Column | str) -> Column:
    """Keep the entries whose title contains `substring` (case-sensitive)."""
    return F.filter(entries, lambda entry: entry["title"].contains(substring))


def _select_top_ranked_url(
    candidates: Column, sort_key: Callable[[Column, Column], tuple[Column, Column]]
) -> Column:
    ranked = transform(
        candidates,
        lambda entry, index: struct(*sort_key(entry, index), entry["url"].alias("url")),
    )
    return array_max(ranked)["url"]


def latest_by_title(entries: Column | str, family: Column | str) -> Column:
    """Select the URL whose title, which includes the export date, sorts last. Ties go to the last entry."""
    return _select_top_ranked_url(
        filter_title_contains(entries, family),
        lambda entry, index: (entry["title"], index),
    )


def latest_by_created_at(entries: Column | str, family: Column | str) -> Column:
    """Select the URL with the greatest `created_at`, compared as a string. Ties go to the first entry."""
    return _select_top_ranked_url(
        filter_title_contains(entries, family),
        lambda entry, index: (entry["created_at"], -index),
    )


def first_for_date(
    entries: Column | str, family: Column | str, export_date: Column
) -> Column:
    """Select the first URL whose title contains both `family` and `export_date` as YYYY-MM-DD."""
    return get(
        filter_title_contains(
            filter_title_contains(entries, family), export_date.cast("string")
        ),
        0,
    )["url"]
