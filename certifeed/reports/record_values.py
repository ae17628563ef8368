"""Reports that flatten the latest snapshot's nested fields, covering both values the sync stores and those it drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from certifeed.operators.columns import explode_entries
from certifeed.registry.fields import raw
from certifeed.registry.records import get_latest_per_number, read_fields
from certifeed.registry.schema import NUMBER
from certifeed.sources.feed import LOAD_ORDER, read_latest_snapshot


def explode_codes(records: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per raw occupation (ROME) and speciality (NSF) entry, including entries without a code."""
    parsed = read_fields(records, raw(NUMBER, "rome_codes", "nsf_codes"))
    codes_by_scheme = parsed.selectExpr(
        *keep_columns,
        NUMBER,
        "stack(2, 'ROME', rome_codes, 'NSF', nsf_codes) AS (scheme, codes)"
    )
    return explode_entries(
        codes_by_scheme, "codes", *keep_columns, "scheme", NUMBER
    ).select(*keep_columns, "scheme", "entry_no", NUMBER, "entry.*")


def _explode_latest_entries(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    return explode_entries(
        get_latest_per_number(
            read_latest_snapshot(spark, data_dir), LOAD_ORDER, column
        ),
        column,
        NUMBER,
    )


def fiche_access_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which of the six access routes are available for each certification, and its jury composition."""
    fiches = get_latest_per_number(
        read_latest_snapshot(spark, data_dir),
        LOAD_ORDER,
        "voies_acces",
        "composition_jury",
    )
    return fiches.select(NUMBER, "voies_acces.*", "composition_jury")


def fiche_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each certification's yearly graduate and employment figures, newest year first."""
    return _explode_latest_entries(spark, data_dir, "statistiques").select(
        NUMBER, "entry_no", "entry.*"
    )


def fiche_rome_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned occupation codes that the sync stores with each certification."""
    return _explode_latest_entries(spark, data_dir, "codes_rome").select(
        NUMBER, "entry_no", "entry.*"
    )


def fiche_correspondances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each certification's equivalence links, deduplicated and in published order."""
    return _explode_latest_entries(
        spark, data_dir, "correspondances"
    ).withColumnRenamed("entry", "destination")


def fiche_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each certification's official notices, general ones first, with day-first dates."""
    notices = _explode_latest_entries(spark, data_dir, "publications_jo")
    return notices.select(
        NUMBER, "entry_no", "entry.titre", col("entry.date").alias("date_publication")
    )


def feed_classification_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw occupation and speciality codes of every record, including those that the sync drops."""
    return explode_codes(read_latest_snapshot(spark, data_dir), "record_id")
