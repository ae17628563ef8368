"""Parse XML records and transform them into rows of the four data tables."""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField, StructType

from certifeed.functions.xml import parse_record
from certifeed.operators.columns import explode_entries
from certifeed.operators.dedupe import dedupe_last
from certifeed.operators.merge import upsert_coalesce
from certifeed.operators.numbering import assign_surrogate_id, add_row_number_per_key
from certifeed.registry.fields import RECORD_SCHEMA, Field, stored
from certifeed.registry.schema import (
    BLOCKS,
    CERTIFIERS,
    CERTIFIER_KEY,
    NUMBER,
    PARTNERS,
    SCHEMAS,
)
from certifeed.sources.documents import ILL_FORMED, RECORD_TAG

WELL_FORMED = "well_formed"
NO_NUMBER = "no_number"


@lru_cache
def _build_field_expression(field: Field, _context: SparkContext) -> Column:
    """Build a field's expression, cached per application because building all fields takes thousands of JVM calls."""
    return field.build(*[col(f"_record.{tag}") for tag in field.tags])


def read_fields(records: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Parse the `xml` column once and add `well_formed` and the given fields. Malformed records yield no values."""
    tags = dict.fromkeys(tag for field in fields.values() for tag in field.tags)
    schema = StructType([StructField(tag, RECORD_SCHEMA[tag]) for tag in tags])
    spark = records.sparkSession
    case_sensitive = spark.conf.get("spark.sql.caseSensitive").lower() == "true"
    parsed_df = records.withColumn(
        "_record", parse_record(col("xml"), RECORD_TAG, schema, case_sensitive)
    )
    columns = [
        _build_field_expression(field, spark.sparkContext).alias(name)
        for name, field in fields.items()
    ]
    return parsed_df.select(
        *records.columns, col("_record").isNotNull().alias(WELL_FORMED), *columns
    )


def filter_required_key(records: DataFrame) -> DataFrame:
    """Drop records with a null fiche number, along with their child entries."""
    return records.where(col(NUMBER).isNotNull())


def reject_reason() -> Column:
    """Return the rejection reason for a parsed record, or null if it is valid."""
    return when(~col(WELL_FORMED), ILL_FORMED).when(col(NUMBER).isNull(), NO_NUMBER)


def parse_valid_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the valid records, replacing their XML with the fiche number and the requested stored columns."""
    return filter_required_key(read_fields(records, stored(NUMBER, *columns))).drop(
        "xml", WELL_FORMED
    )


def get_latest_per_number(
    records: DataFrame, order: Sequence[str], *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the requested stored columns of the latest record per fiche number in each `within` group."""
    keys = [*within, NUMBER]
    return dedupe_last(
        parse_valid_records(records, *columns).select(*keys, *order, *columns),
        keys,
        order,
    ).drop(*order)


def explode_children(records: DataFrame, table: str, *keep_columns: str) -> DataFrame:
    """Explode a child table's entries into one row each, with the fiche number and `entry_no`."""
    return explode_entries(records, table, *keep_columns, NUMBER).select(
        *keep_columns, NUMBER, "entry_no", "entry.*"
    )


def certifier_rows(
    records: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Build the certifier table, keeping the first name and the latest non-null website per fiche number and SIRET."""
    entries = explode_children(records, CERTIFIERS, *within, *order)
    return upsert_coalesce(
        entries,
        [*within, *CERTIFIER_KEY],
        order,
        keep_first=["nom_certificateur"],
        fill_latest=["site_internet"],
    )


def _build_rows_with_serial_ids(
    records: DataFrame, order: Sequence[str], within: Sequence[str], table: str
) -> DataFrame:
    entries = explode_children(records, table, *within, *order)
    order = [*order, "entry_no"]
    numbered_df = (
        add_row_number_per_key(entries, within, order)
        if within
        else assign_surrogate_id(entries, order, "place")
    )
    return numbered_df.withColumnRenamed("place", "id").select(
        *within, *SCHEMAS[table].names
    )


def partner_rows(
    records: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Build the partner table with one row per entry and sequential ids in load order."""
    return _build_rows_with_serial_ids(records, order, within, PARTNERS)


def block_rows(
    records: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Build the skill-block table with one row per entry and sequential ids in load order."""
    return _build_rows_with_serial_ids(records, order, within, BLOCKS)


# Each builder processes every `within` group independently and keeps the grouping columns in its output.
CHILD_BUILDERS = {
    CERTIFIERS: certifier_rows,
    PARTNERS: partner_rows,
    BLOCKS: block_rows,
}
