"""Strict parsing of XML records with Spark's `from_xml`.

Every tag is declared as an array of its occurrences. Spark would otherwise keep the last occurrence
of a repeated tag, whereas in the exports the first one takes precedence.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    concat,
    exists,
    explode_outer,
    flatten,
    from_xml,
    get,
    lit,
    octet_length,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from certifeed.functions.text import clean_text, empty_to_null

TEXT = ArrayType(StringType())

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}

# Sections in which '<' does not start a tag: CDATA, comments and processing instructions.
_UNPARSED_SECTION_PATTERN = r"<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"
_NON_UPPERCASE_TAG_PATTERN = r"[A-Z_0-9]*+[a-z]\w*"
# The XML prolog: everything allowed before the root element.
PROLOG = (
    r"(?s)\A\ufeff?(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?>)*+"
)


def group(*text_tags: str, **groups: DataType) -> ArrayType:
    """Build an element's schema from its children: `text_tags` hold text, and `groups` are nested elements."""
    child_types = {**dict.fromkeys(text_tags, TEXT), **groups}
    return ArrayType(
        StructType(
            [StructField(tag, data_type) for tag, data_type in child_types.items()]
        )
    )


def first(occurrences: Column) -> Column:
    return get(occurrences, 0)


def get_children_of_first(occurrences: Column, tag: str) -> Column:
    """Return the `tag` children of the first occurrence of an element."""
    return first(occurrences)[tag]


def get_children_of_all(occurrences: Column, tag: str) -> Column:
    """Return the `tag` children of every occurrence of an element, in document order."""
    return flatten(array_compact(occurrences[tag]))


def value(occurrences: Column) -> Column:
    """Return the stripped text of the first occurrence, or null if it is missing or blank."""
    return clean_text(first(occurrences))


def raw_value(occurrences: Column) -> Column:
    """Return the unmodified text of the first occurrence, or null if it is missing or empty."""
    return empty_to_null(first(occurrences))


def _has_no_trailing_content(xml: Column, root_tag: str) -> Column:
    """Check that only whitespace and comments follow the root element, since `from_xml` stops parsing there."""
    closing_tag = f"</{root_tag}>"
    closing_tag_offset = octet_length(substring_index(xml, closing_tag[:-1], 1))
    is_root_only = xml.startswith(f"<{root_tag}>") & (
        closing_tag_offset + len(closing_tag) == octet_length(xml)
    )
    # Otherwise, reparse the record inside a wrapper, which must contain exactly one element and no text.
    wrapped_xml = concat(
        lit("<whole.record>"), regexp_replace(xml, PROLOG, ""), lit("</whole.record>")
    )
    parsed = from_xml(
        wrapped_xml,
        f"xs_any array<string>, _VALUE array<string>, {_CORRUPT_RECORD_COLUMN} string",
        _OPTIONS,
    )
    return is_root_only | exists(
        array(parsed),
        lambda wrapper: wrapper[_CORRUPT_RECORD_COLUMN].isNull()
        & wrapper["_VALUE"].isNull()
        & (array_size(wrapper["xs_any"]) == 1),
    )


def _declared_tags(data_type: DataType) -> set[str]:
    if not isinstance(data_type, StructType):
        return set()
    return set(data_type.names).union(
        *[_declared_tags(field.dataType.elementType) for field in data_type]
    )


def _mask_case_colliding_tags(xml: Column, schema: StructType) -> Column:
    """Prevent a tag such as `intitule` from matching `INTITULE` by doubling its name."""
    has_case_collision = xml.rlike(
        rf"<(?={_NON_UPPERCASE_TAG_PATTERN})(?i:{'|'.join(sorted(_declared_tags(schema)))})\b"
    )
    masked_xml = regexp_replace(
        xml,
        rf"(?s)({_UNPARSED_SECTION_PATTERN})|(</?)({_NON_UPPERCASE_TAG_PATTERN})",
        "$1$2$3$3",
    )
    return when(has_case_collision, masked_xml).otherwise(xml)


def parse_record(
    xml: Column, root_tag: str, schema: StructType, case_sensitive_session: bool = False
) -> Column:
    """Parse a record whose declared tags are uppercase. A malformed record yields null, never a partial result.

    The result is a generator expression that emits exactly one row. Spark does not push filters through
    a generator, so the record is parsed once however many filters and columns use it. Tag matching follows
    the session's case sensitivity; a case-insensitive session needs an extra pass to keep matches exact.
    """
    case_safe_xml = (
        xml if case_sensitive_session else _mask_case_colliding_tags(xml, schema)
    )
    parse_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = from_xml(
        when(_has_no_trailing_content(xml, root_tag), case_safe_xml),
        parse_schema,
        _OPTIONS,
    )
    return explode_outer(
        F.filter(array(parsed), lambda record: record[_CORRUPT_RECORD_COLUMN].isNull())
    )
