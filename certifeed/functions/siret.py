"""SIRET validation. A SIRET is a 14-digit establishment ID whose first 9 digits (the SIREN) identify the company."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, octet_length, rlike, when

from certifeed.functions.text import digits_only, fill_then_strip

SIRET_LENGTH = 14
SIREN_LENGTH = 9

# Placeholder that the CSV sync stores for a partner without a SIRET.
UNKNOWN_SIRET = "UNKNOWN"


def _is_well_formed_siret(text: Column | str) -> Column:
    return rlike(text, lit(rf"\A[0-9]{{{SIRET_LENGTH}}}\z"))


def usable_siret(text: Column | str) -> Column:
    """Remove non-digit characters from a SIRET; return null unless exactly 14 digits remain."""
    raw = col(text) if isinstance(text, str) else text
    digits = digits_only(text)
    return when(_is_well_formed_siret(raw), raw).when(
        octet_length(digits) == SIRET_LENGTH, digits
    )


def siret_quality(text: Column | str) -> Column:
    """Classify a raw SIRET as 'missing', 'clean', 'punctuated', 'company_only' or 'invalid'."""
    digit_count = octet_length(digits_only(text))
    return (
        when(fill_then_strip(text, UNKNOWN_SIRET).isin("", UNKNOWN_SIRET), "missing")
        .when(_is_well_formed_siret(text), "clean")
        .when(digit_count == SIRET_LENGTH, "punctuated")
        .when(digit_count == SIREN_LENGTH, "company_only")
        .otherwise("invalid")
    )
