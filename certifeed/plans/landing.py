"""Extract and validate landed files before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from certifeed.functions.text import preview_text
from certifeed.operators.columns import explode_entries
from certifeed.registry.fields import raw, stored
from certifeed.registry.records import read_fields
from certifeed.registry.schema import FICHES, NUMBER
from certifeed.sinks.outputs import write_output
from certifeed.sources.archives import scan_zip_members
from certifeed.sources.catalog import RNCP_EXPORT, choose_urls, latest_by_created_at
from certifeed.sources.csv_files import (
    HEADERS,
    parse_header,
    read_csv_files,
    route_csv_files,
)
from certifeed.sources.documents import (
    repartition_records,
    limit_records_per_document,
    is_record,
)
from certifeed.sources.files import landed_files
from certifeed.sources.large_xml import scan_xml_archives, scan_xml_files
from certifeed.sources.tables import read_table

_UNTRUNCATED_COLUMNS = (NUMBER, "intitule", "secteurs_activite")
TRUNCATED_COLUMNS = (
    "activites_visees",
    "capacites_attestees",
    "type_emploi_accessibles",
)


def _filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    return files.where(col("path").endswith(suffix))


def validate_documents(files: DataFrame) -> DataFrame:
    """Return each XML document's status, feed version, record count and count of records missing a number."""
    plain = scan_xml_files(
        _filter_by_suffix(files, ".xml").select("file_id", "content")
    )
    zipped = scan_xml_archives(
        _filter_by_suffix(files, ".zip").select("file_id", "content"), first_only=False
    )
    rows = read_fields(
        repartition_records(plain.unionByName(zipped.where("member_no > 0"))),
        stored(NUMBER),
    )
    null_key_count = count_if(is_record() & col(NUMBER).isNull())
    documents = rows.groupBy("file_id", "member_no").agg(
        *[
            F.max(name).alias(name)
            for name in ("status", "feed_version", "record_count")
        ],
        when(F.max("record_count").isNotNull(), null_key_count).alias("numberless"),
    )
    return documents.where(col("status").isNotNull())


def preview_archives(archives: DataFrame, records: int = 3) -> DataFrame:
    """Return the first records of each valid archive, with its feed version and total record count."""
    rows = limit_records_per_document(
        scan_xml_archives(archives.select("file_id", "content"), any_depth=False),
        records,
    )
    documents = rows.groupBy("file_id").agg(
        F.max("record_count").alias("record_count"),
        F.max("feed_version").alias("feed_version"),
        sort_array(collect_list(when(is_record(), struct("record_no", "xml")))).alias(
            "head"
        ),
    )
    valid_docs = documents.where(col("record_count").isNotNull())
    head = explode_entries(
        valid_docs, "head", "file_id", "record_count", "feed_version"
    ).select("*", "entry.*")
    truncated = [preview_text(name).alias(name) for name in TRUNCATED_COLUMNS]
    return read_fields(head, raw(*_UNTRUNCATED_COLUMNS, *TRUNCATED_COLUMNS)).select(
        "file_id",
        col("record_no").cast("int"),
        "record_count",
        "feed_version",
        *_UNTRUNCATED_COLUMNS,
        *truncated,
    )


def check_csv_headers(files: DataFrame) -> DataFrame:
    """Return each CSV file's target table and the missing and extra columns in its header."""
    expected = coalesce(
        *[
            when(col("target") == table, lit(list(names)))
            for table, names in HEADERS.items()
        ]
    )
    return (
        route_csv_files(files)
        .withColumns({"found": parse_header(), "expected": expected})
        .selectExpr(
            "file_id",
            "coalesce(target, 'ignored') AS target",
            "array_join(sort_array(array_except(expected, found)), ',') AS missing_columns",
            "array_join(sort_array(array_except(found, expected)), ',') AS extra_columns",
        )
    )


def archive_xml_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the XML members of all landed archives into a table. List them and any archives that yield none."""
    archives = _filter_by_suffix(landed_files(spark, data_dir), ".zip").select(
        "file_id", "path", "content"
    )
    chunks = write_output(scan_zip_members(archives).drop("path", "member"), output)
    return chunks.where("chunk_no = 1").select(
        "file_id", "member_no", "status", "extracted_name", "size_bytes"
    )


def xml_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed XML document, plain or zipped, and report its feed version and record count."""
    return validate_documents(landed_files(spark, data_dir))


def latest_export_preview(
    spark: SparkSession, data_dir: str, records: int = 3
) -> DataFrame:
    """Preview each archive of the most recently created RNCP export before loading it."""
    responses = read_table(spark, data_dir, "catalog_responses")
    (url,) = choose_urls(responses, latest_by_created_at("entries", RNCP_EXPORT))
    return preview_archives(
        landed_files(spark, data_dir).where(col("url") == lit(url)), records
    )


def csv_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each landed CSV file to its table and report any differences from the expected header."""
    return check_csv_headers(read_table(spark, data_dir, "landed_files"))


def csv_read_standard_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all landed fiche CSV files into one staging table, conforming their headers to the base columns."""
    files = route_csv_files(landed_files(spark, data_dir)).where(
        col("target") == FICHES
    )
    return write_output(read_csv_files(files, HEADERS[FICHES]), output)
