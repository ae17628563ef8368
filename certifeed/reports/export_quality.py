"""Data quality checks for the CSV export and stored tables: keys, SIRETs, heavy hitters and row sizes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    lit,
    posexplode,
    transform,
)

from certifeed.functions.siret import siret_quality
from certifeed.functions.text import byte_size, clean_text, row_byte_size
from certifeed.operators.columns import union_all
from certifeed.operators.constraints import find_key_violations, find_orphans
from certifeed.operators.dedupe import dedupe_last
from certifeed.registry.records import filter_required_key, get_latest_per_number
from certifeed.registry.schema import (
    BASE_COLUMNS,
    CERTIFIERS,
    CERTIFIER_KEY,
    DETAIL_COLUMNS,
    FICHES,
    NUMBER,
    PARTNERS,
)
from certifeed.sources.feed import LOAD_ORDER, read_latest_snapshot
from certifeed.sources.tables import read_table, read_tables

CSV_CHILD_TABLES = ("csv_certificateurs", "csv_partenaires", "csv_blocs")
SIRET_COLUMNS = {
    CERTIFIERS: "siret_certificateur",
    PARTNERS: "siret_partenaire",
    "csv_certificateurs": "siret_certificateur",
    "csv_partenaires": "siret_partenaire",
}
# A value is a heavy hitter if it appears in at least this fraction of all rows.
HEAVY_HITTER_THRESHOLD = 0.0015


def csv_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the CSV export's foreign keys and return child rows with no parent certification."""
    parents, *children = read_tables(spark, data_dir, "csv_standard", *CSV_CHILD_TABLES)
    child_rows = union_all(
        df.select(lit(name).alias("table_name"), "line_id", NUMBER)
        for name, df in zip(CSV_CHILD_TABLES, children)
    )
    return find_orphans(child_rows, parents, NUMBER).select(*child_rows.columns)


def csv_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the CSV export's primary and unique keys and return null or duplicate key values."""
    fiches, certifiers = read_tables(
        spark, data_dir, "csv_standard", "csv_certificateurs"
    )

    def check_key(rule_name: str, df: DataFrame, *keys: str) -> DataFrame:
        line_range_aggs = F.min("line_id").alias("first_line_id"), F.max(
            "line_id"
        ).alias("last_line_id")
        key_exprs = [
            f"string({key}) AS key_{position}"
            for position, key in zip((1, 2), [*keys, "NULL"])
        ]
        return find_key_violations(df, keys, *line_range_aggs).selectExpr(
            f"'{rule_name}' AS rule_name",
            *key_exprs,
            "problem",
            "row_count AS line_count",
            "first_line_id",
            "last_line_id",
        )

    return union_all(
        [
            check_key("fiche_id", fiches, "id_fiche"),
            check_key("fiche_number", filter_required_key(fiches), NUMBER),
            check_key("certifier_key", certifiers, *CERTIFIER_KEY),
        ]
    )


def csv_xml_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV and XML exports, listing mismatched values and certifications missing from either side."""
    compare_columns = [name for name in BASE_COLUMNS if name != NUMBER]
    csv_rows = read_table(spark, data_dir, "csv_standard").withColumns(
        {name: clean_text(name) for name in BASE_COLUMNS}
    )
    csv_fiches = dedupe_last(
        filter_required_key(csv_rows), [NUMBER], ["line_id"]
    ).select(NUMBER, array(*BASE_COLUMNS).alias("csv"))
    xml_fiches = get_latest_per_number(
        read_latest_snapshot(spark, data_dir), LOAD_ORDER, *compare_columns
    ).select(NUMBER, array(*BASE_COLUMNS).alias("xml"))
    return (
        csv_fiches.join(xml_fiches, NUMBER, "full")
        .where("NOT csv <=> xml")
        .select("*", posexplode(lit(list(BASE_COLUMNS))).alias("place", "column_name"))
        .where(f"column_name = '{NUMBER}' OR (csv IS NOT NULL AND xml IS NOT NULL)")
        .selectExpr(
            NUMBER, "column_name", "csv[place] AS csv_value", "xml[place] AS xml_value"
        )
        .where("NOT csv_value <=> xml_value")
    )


def siret_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise certifier and partner SIRETs by quality category, in the store and in the CSV export."""
    tables = read_tables(spark, data_dir, *SIRET_COLUMNS)
    classified_rows = union_all(
        df.select(
            lit(name).alias("table_name"),
            siret_quality(column).alias("quality"),
            NUMBER,
        )
        for (name, column), df in zip(SIRET_COLUMNS.items(), tables)
    )
    return classified_rows.groupBy("table_name", "quality").agg(
        count("*").alias("row_count"), count_distinct(NUMBER).alias("fiche_count")
    )


def approx_heavy_partner_keys(
    spark: SparkSession, data_dir: str, min_support: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find heavy hitters among the partner export's certifications, SIRETs and names, including placeholders.

    A frequent-items sketch with 2 / `min_support` counters per column selects the candidates, which bounds
    the broadcast size. Only candidates are then counted exactly, so the long tail of rare values is never shuffled.
    """
    columns = [NUMBER, "siret_partenaire", "nom_partenaire"]
    partners = read_table(spark, data_dir, "csv_partenaires").select(*columns)
    frequent_items = (
        partners.freqItems(columns, min_support / 2)
        .toDF(*columns)
        .unpivot([], columns, "column_name", "values")
    )
    candidates = frequent_items.select(
        "column_name", explode("values").alias("key_value")
    )
    unpivoted = partners.unpivot([], columns, "column_name", "key_value")
    candidate_rows = unpivoted.join(
        broadcast(candidates), candidates.columns, "left_semi"
    )
    candidate_counts = candidate_rows.groupBy(*candidates.columns).agg(
        count("*").alias("line_estimate")
    )
    return candidate_counts.where(
        col("line_estimate") >= math.ceil(min_support * partners.count())
    )


def fiche_row_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fiche's base and detail columns in bytes, to identify oversized rows and their largest column."""
    columns = [*BASE_COLUMNS, *DETAIL_COLUMNS]
    row_sizes = read_table(spark, data_dir, FICHES).select(
        NUMBER,
        row_byte_size(columns).alias("size_bytes"),
        transform(array(*columns), byte_size).alias("sizes"),
    )
    largest_bytes = array_max("sizes")
    largest_column = element_at(
        lit(columns), array_position("sizes", largest_bytes).cast("int")
    )
    return row_sizes.select(
        NUMBER,
        "size_bytes",
        largest_column.alias("largest_column"),
        largest_bytes.alias("largest_bytes"),
    )
