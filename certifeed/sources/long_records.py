"""Split records with very long partner lists into chunks that can be parsed in parallel.

A single certification can hold a tenth of a registry's partners. Parsing it whole loads all of them into one
task's memory, and `from_xml` takes quadratic time in the length of a list.

A sync takes the partners from all records with the same number, in order, and the fiche from the last one.
Chunks of a record's partners can therefore precede it as separate records, whose only other field is its
number, without changing the output tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    reverse,
    struct,
    substring_index,
    transform,
    when,
)

from certifeed.functions.lists import bind_once
from certifeed.registry.schema import NUMBER
from certifeed.sources.documents import DOCUMENT_ORDER, RECORD_TAG

# Sort key for a record's chunks: negative for the preceding partner chunks, and 0 for the record itself.
CHUNK_COLUMN = "piece_no"
LONG_RECORD_BYTES = 1 << 20
ENTRIES_PER_CHUNK = 1_000

_LIST_TAG = "PARTENAIRES"
_NUMBER_TAG = "NUMERO_FICHE"
# A scan serializes records with paired tags only, and escapes every other '<' and '>'. Nothing is split off
# a record after an element that nests deeper than this.
_MAX_DEPTH = 16
_ELEMENT_PATTERN = (
    "<[^/][^>]*+>(?:[^<]++|" * _MAX_DEPTH + "(?!)" + ")*+</[^>]*+>" * _MAX_DEPTH
)


def _build_prefix_pattern(tag: str) -> str:
    """Return a regex that matches a record from its beginning through the start tag of its first `tag` child."""
    return (
        rf"\A<[^>]*+>(?:[^<]++|(?!<{tag}[ >]){_ELEMENT_PATTERN})*+<{tag}(?: [^>]*+)?>"
    )


def _split_record_reversed(xml: Column) -> Column:
    """Return a record's remainder, then its partner chunks in reverse order. Null if it lacks a plain number or a list."""
    chunk_pattern = rf"(?s)(?:{_build_prefix_pattern(_LIST_TAG)}|\G(?!\A))((?:[^<]*+{_ELEMENT_PATTERN}){{{ENTRIES_PER_CHUNK}}}+|.++)"
    parts = struct(
        regexp_extract(
            xml, rf"{_build_prefix_pattern(_NUMBER_TAG)}(\s*+\w[^<]*+)</", 1
        ).alias("number"),
        regexp_extract(xml, _build_prefix_pattern(_LIST_TAG), 0).alias("head"),
        regexp_extract_all(xml, lit(chunk_pattern), 1).alias("runs"),
    )

    def build_chunks(extracted: Column) -> Column:
        prefix = extracted["head"]
        number = extracted["number"]
        # Preserve both start tags verbatim, since they may declare namespaces.
        root_tag = substring_index(prefix, ">", 1)
        list_tag = substring_index(prefix, "<", -1)
        opening = concat(
            root_tag,
            lit(f"><{_NUMBER_TAG}>"),
            number,
            lit(f"</{_NUMBER_TAG}><"),
            list_tag,
        )
        closing = lit(f"</{_LIST_TAG}></{RECORD_TAG}>")

        def wrap_chunk(chunk: Column, index: Column) -> Column:
            return when(index == 0, concat(prefix, chunk)).otherwise(
                concat(opening, chunk, closing)
            )

        return when(
            (number != "") & (prefix != ""),
            transform(reverse(extracted["runs"]), wrap_chunk),
        )

    return bind_once(parts, build_chunks)


def chunk_and_repartition(documents: DataFrame) -> DataFrame:
    """Split long records into chunks numbered by `CHUNK_COLUMN`, and repartition the rows before a sync parses them."""
    xml = col("xml")
    other_columns = documents.drop("xml").columns
    chunks = coalesce(
        when(octet_length(xml) > LONG_RECORD_BYTES, _split_record_reversed(xml)),
        array(xml),
    )
    rows = documents.select(
        *other_columns, posexplode_outer(chunks).alias(CHUNK_COLUMN, "xml")
    )
    return rows.withColumn(CHUNK_COLUMN, -col(CHUNK_COLUMN)).repartition(
        *DOCUMENT_ORDER, CHUNK_COLUMN
    )


def count_numbered_records() -> Column:
    """Count the parsed records that have a number, counting a chunked record only once."""
    return count(when(col(CHUNK_COLUMN) == 0, col(NUMBER)))
