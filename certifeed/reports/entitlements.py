"""Bulk validation that establishments are entitled to deliver the certifications they claim to offer.

Funders and course catalogues receive millions of these claims, and accept one only if the registry lists
the establishment for a certification that is still active.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    left,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from certifeed.functions.siret import SIREN_LENGTH, usable_siret
from certifeed.operators.columns import prevent_inlining, union_all
from certifeed.operators.skew import skew_join
from certifeed.registry.relations import extract_establishments, is_active
from certifeed.registry.schema import CERTIFIERS, FICHES, NUMBER, PARTNERS
from certifeed.sinks.store import Version
from certifeed.sources.tables import discover_tables, read_table
from certifeed.workspace import materialize


def get_listed_establishments(version: Version) -> DataFrame:
    """Return one row per fiche number and usable `siret`, with its `role` and, for partners, its `habilitations`."""
    partners = version.table(PARTNERS).select(
        NUMBER,
        prevent_inlining(usable_siret("siret_partenaire")).alias("siret"),
        lit(True).alias("is_partner"),
        "habilitation_partenaire",
    )
    certifiers = extract_establishments(
        version.table(CERTIFIERS), "siret_certificateur"
    )
    entitlements = sort_array(collect_set("habilitation_partenaire"))
    return (
        union_all([partners.dropna(subset=[NUMBER, "siret"]), certifiers])
        .groupBy(NUMBER, "siret")
        .agg(
            when(bool_or("is_partner"), "partner").otherwise("certifier").alias("role"),
            when(size(entitlements) > 0, array_join(entitlements, ",")).alias(
                "habilitations"
            ),
        )
    )


def check_claims(
    claims: DataFrame, version: Version, siret_column: str = "siret"
) -> DataFrame:
    """Validate each claim that the establishment in `siret_column` delivers the certification `numero_fiche`.

    Return every input row, including duplicates, with its 14-digit `siret`, the partner's `habilitations` and
    the first matching `verdict` below. These three columns overwrite any input columns with the same names.

    - 'unknown_fiche': no fiche has exactly this number.
    - 'not_active': the fiche's status is not ACTIVE.
    - 'bad_siret': the SIRET doesn't have 14 digits, ignoring punctuation.
    - 'partner', 'certifier': the fiche lists the establishment in that role.
    - 'same_company': the fiche lists another establishment of the same company.
    - 'not_listed': none of the above.
    """
    establishments = materialize(get_listed_establishments(version))
    siren = left("siret", lit(SIREN_LENGTH))
    companies = establishments.select(
        NUMBER, siren.alias("company"), lit("same_company").alias("kinship")
    ).distinct()
    statuses = (
        version.table(FICHES).groupBy(NUMBER).agg(bool_or(is_active()).alias("active"))
    )

    df = claims.select(
        struct("*").alias("claim"), NUMBER, usable_siret(siret_column).alias("siret")
    )
    df = skew_join(df.withColumn("company", siren), statuses, [NUMBER], "left")
    df = skew_join(
        skew_join(df, establishments, [NUMBER, "siret"], "left"),
        companies,
        [NUMBER, "company"],
        "left",
    )
    verdict = (
        when(col("active").isNull(), "unknown_fiche")
        .when(~col("active"), "not_active")
        .when(col("siret").isNull(), "bad_siret")
        .otherwise(coalesce("role", "kinship", lit("not_listed")))
    )
    passthrough_columns = [
        col("claim")[name].alias(name)
        for name in claims.drop("siret", "verdict", "habilitations").columns
    ]
    entitlements = when(col("active"), col("habilitations"))
    return df.select(
        *passthrough_columns,
        "siret",
        verdict.alias("verdict"),
        entitlements.alias("habilitations")
    )


def training_offer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each partner row of the CSV export against the entitlements in the stored registry."""
    claims = read_table(spark, data_dir, "csv_partenaires").select(
        "line_id", NUMBER, "siret_partenaire"
    )
    checked_df = check_claims(
        claims, discover_tables(spark, data_dir), "siret_partenaire"
    )
    return checked_df.select("line_id", NUMBER, "siret", "verdict", "habilitations")
