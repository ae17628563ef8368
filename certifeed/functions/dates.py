"""Date string parsing, and date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

# Match a string that starts with YYYY-MM-DD, and one that is exactly DD/MM/YYYY, respectively.
ISO_DATE_PREFIX_PATTERN = r"(?s)\A([0-9]{4})-([0-9]{2})-([0-9]{2}).*"
DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

# An ISO 8601 timestamp with an offset, in extended or basic format.
ISO_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4})-?([0-9]{2})-?([0-9]{2})T([0-9]{2}):?([0-9]{2})"
    r"(?::?([0-9]{2})(?:[.,]([0-9]+))?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def iso_to_dmy(text: Column | str) -> Column:
    """Reformat a leading YYYY-MM-DD as DD/MM/YYYY, dropping the rest. '' becomes null; other text is unchanged.

    The date is not validated: the store keeps what was published, and the date audit reports
    invalid values.
    """
    return regexp_replace(nullif(text, lit("")), ISO_DATE_PREFIX_PATTERN, "$3/$2/$1")


def parse_dmy(text: Column) -> Column:
    """Strictly parse DD/MM/YYYY. Return null unless it is a valid date in the years 1 to 9999."""
    iso_text = regexp_replace(text, DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return when(
        text.rlike(DAY_FIRST_DATE_PATTERN) & ~text.endswith("0000"),
        iso_text.try_cast("date"),
    )


def date_shape(text: Column) -> Column:
    """Classify a raw date string as 'missing', 'iso', 'day_first', 'impossible' or 'other'."""
    is_iso = text.rlike(ISO_DATE_PREFIX_PATTERN)
    return (
        when(text.isNull(), "missing")
        .when(~is_iso & ~text.rlike(DAY_FIRST_DATE_PATTERN), "other")
        .when(parse_dmy(iso_to_dmy(text)).isNull(), "impossible")
        .when(is_iso, "iso")
        .otherwise("day_first")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset; return null for anything else."""
    extended = regexp_replace(text, ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7\\0$8")
    with_seconds = replace(extended, lit(":."), lit(":00."))
    return when(
        text.rlike(ISO_TIMESTAMP_PATTERN) & ~text.startswith("0000"),
        with_seconds.try_cast("timestamp"),
    )


def _floor_micros(instant: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(instant)
    return micros - pmod(micros, lit(unit_micros))


def utc_day(instant: Column | str) -> Column:
    epoch_days = call_function(
        "div", _floor_micros(instant, MICROS_PER_DAY), lit(MICROS_PER_DAY)
    )
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(instant, MICROS_PER_HOUR))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(MICROS_PER_SECOND)
    )
