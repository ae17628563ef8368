"""Cleaning and conversion of text values."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    trim,
    try_element_at,
)
from pyspark.sql.types import StringType

# Unicode whitespace. Spark's `trim` only removes U+0020, and non-breaking spaces are common in French text.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# String representation of null in previews and size estimates.
NULL_TEXT = "None"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with '', so that a missing value can be part of a key."""
    return coalesce(text, lit(""))


def clean_text(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert blank strings to null."""
    return empty_to_null(strip(text))


def fill_then_strip(text: Column | str, fill_value: str) -> Column:
    """Replace null with `fill_value` and then strip, so that a blank value becomes '' rather than `fill_value`."""
    return strip(coalesce(text, lit(fill_value)))


def map_with_passthrough(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace the values found in `mapping` and leave all others unchanged."""
    lookup = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return coalesce(try_element_at(lookup, text), text)


def digits_only(text: Column | str) -> Column:
    """Remove every character other than 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def digits_to_int(text: Column | str) -> Column:
    """Parse unsigned ASCII digits as a bigint. Return null for signs, decimals, spaces or overflow."""
    return regexp_extract(text, r"\A[0-9]+\z", 0).try_cast("bigint")


def stringify_null(text: Column | str) -> Column:
    return coalesce(text, lit(NULL_TEXT))


def preview_text(text: Column | str, length: int = 100) -> Column:
    """Return the first `length` characters, or `NULL_TEXT` if null or empty, always followed by '...'."""
    return concat(stringify_null(empty_to_null(substring(text, 1, length))), lit("..."))


def byte_size(value: Column) -> Column:
    """Return the size in bytes of a value as a UTF-8 string. Null counts as `NULL_TEXT`."""
    return octet_length(stringify_null(value.cast("string"))).cast("bigint")


def row_byte_size(columns: Sequence[str]) -> Column:
    return reduce(add, (byte_size(col(name)) for name in columns))


def comparison_key(text: Column | str) -> Column:
    """Lowercase a name or label and normalize its whitespace; blank becomes null. Accents are preserved."""
    return empty_to_null(trim(regexp_replace(lower(text), f"[{WHITESPACE}]+", " ")))


def _extract_alphanumeric_tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[\p{L}0-9]+"), 0)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words (runs of letters and ASCII digits)."""
    return _extract_alphanumeric_tokens(lower(text))


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")


def search_terms(text: Column | str) -> Column:
    """Tokenize text like `words` and strip accents, whether precomposed or combining."""
    # Spark has no Unicode normalization function, so use Arrow's vectorized one.
    decomposed = arrow_udf(_normalize_nfd, StringType())(lower(text))
    return _extract_alphanumeric_tokens(regexp_replace(decomposed, r"\p{M}+", ""))
