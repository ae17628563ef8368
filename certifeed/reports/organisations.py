"""Reports on establishments: directory, certifier-partner networks and entity resolution."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from certifeed.functions.siret import usable_siret
from certifeed.functions.text import comparison_key
from certifeed.operators.graph import connected_components
from certifeed.operators.similarity import find_similar_texts
from certifeed.operators.skew import skew_join, skew_join_both
from certifeed.registry.relations import extract_establishments, is_active
from certifeed.registry.schema import CERTIFIERS, FICHES, NUMBER, PARTNERS
from certifeed.session import run_concurrently
from certifeed.sources.tables import read_table, read_tables
from certifeed.workspace import materialize

NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)
# Sketches of 2^13 registers have a standard error of about 1.2% and take at most 8 KB.
HLL_PRECISION_BITS = 13


def _extract_identifiers(partners: DataFrame) -> DataFrame:
    return partners.select(
        "id",
        usable_siret("siret_partenaire").alias("siret"),
        comparison_key("nom_partenaire").alias("name"),
    )


def organisation_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one directory entry per establishment, across its roles as certifier and partner."""
    certifiers, partners, fiches = read_tables(
        spark, data_dir, CERTIFIERS, PARTNERS, FICHES
    )
    roles = (
        certifiers.select(
            usable_siret("siret_certificateur"), "nom_certificateur", NUMBER, lit(True)
        )
        .union(
            partners.select(
                usable_siret("siret_partenaire"), "nom_partenaire", NUMBER, lit(False)
            )
        )
        .toDF("siret", "name", NUMBER, "certifies")
        .dropna(subset=["siret"])
    )
    names = (
        roles.groupBy("siret", "name")
        .agg(count("*").alias("uses"))
        .groupBy("siret")
        .agg(
            expr("min_by(name, struct(name IS NULL, -uses, name)) AS usual_name"),
            count("name").alias("name_count"),
        )
    )
    role_flags = roles.groupBy("siret", NUMBER).agg(
        expr("bool_or(certifies) AS certifier"),
        expr("bool_or(NOT certifies) AS partner"),
    )
    active_fiches = fiches.where(is_active()).selectExpr(NUMBER, "true AS active")
    fiche_counts = (
        skew_join(role_flags, active_fiches, [NUMBER], "left")
        .groupBy("siret")
        .agg(
            expr(f"count({NUMBER}) FILTER (WHERE certifier) AS certified_fiches"),
            expr(f"count({NUMBER}) FILTER (WHERE partner) AS partnered_fiches"),
            count("active").alias("active_fiches"),
        )
    )
    return names.join(fiche_counts, "siret")


def certifier_partner_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of each certifier's active certifications that each partner delivers."""
    certifiers, partners, fiches = read_tables(
        spark, data_dir, CERTIFIERS, PARTNERS, FICHES
    )
    fiche_certifiers = (
        extract_establishments(certifiers, "siret_certificateur")
        .distinct()
        .toDF(NUMBER, "certifier_siret")
    )
    fiche_partners = (
        extract_establishments(partners, "siret_partenaire")
        .distinct()
        .toDF(NUMBER, "partner_siret")
    )
    active_offers = skew_join(
        fiche_certifiers,
        fiches.where(is_active()).select(NUMBER),
        [NUMBER],
        "left_semi",
    )
    # Attach each certifier's certification count before the partner join fans out the rows.
    offer_sizes = active_offers.groupBy("certifier_siret").agg(
        count("*").alias("offer_size")
    )
    offers_with_size = skew_join(active_offers, offer_sizes, ["certifier_siret"])
    pairs = skew_join_both(
        *run_concurrently(
            spark,
            lambda: materialize(fiche_partners),
            lambda: materialize(offers_with_size),
        ),
        [NUMBER],
    )
    pair_counts = pairs.groupBy(
        "certifier_siret", "partner_siret", "offer_size"
    ).count()
    return pair_counts.selectExpr(
        "certifier_siret",
        "partner_siret",
        "count AS shared_fiches",
        "count / offer_size AS offer_share",
    )


def approx_partners_per_certifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct establishments deliver each certifier's certifications.

    Builds one HyperLogLog sketch of partners per fiche, then merges the sketches per certifier.
    This avoids a many-to-many join between certifiers and partners.
    """
    certifiers, partners = read_tables(spark, data_dir, CERTIFIERS, PARTNERS)
    sketches = (
        extract_establishments(partners, "siret_partenaire")
        .groupBy(NUMBER)
        .agg(hll_sketch_agg("siret", HLL_PRECISION_BITS).alias("sketch"))
    )
    fiche_certifiers = extract_establishments(
        certifiers, "siret_certificateur"
    ).distinct()
    return (
        skew_join(fiche_certifiers, sketches, [NUMBER], "left")
        .groupBy(col("siret").alias("certifier_siret"))
        .agg(
            count("*").alias("fiche_count"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias(
                "partner_estimate"
            ),
        )
    )


def partner_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve partner rows into organisations using connected components over shared SIRETs and names.

    The graph's nodes are distinct SIRETs and names rather than rows, so even a name that appears in
    a third of all rows is a single node.
    """
    identifiers = materialize(
        _extract_identifiers(read_table(spark, data_dir, PARTNERS))
    )
    # Prefixes prevent node ID collisions between SIRETs, names and the IDs of rows that have neither.
    edges = identifiers.selectExpr("id", "'#' || siret AS src", "'@' || name AS dst")
    nodes = edges.selectExpr(
        "id", "src AS siret", "coalesce(src, dst, string(id)) AS node"
    )
    node_components = skew_join(
        nodes, connected_components(edges.select("src", "dst")), ["node"], "left"
    )
    members = materialize(
        node_components.selectExpr(
            "id", "siret", "coalesce(component, node) AS component"
        )
    )
    organisations = members.groupBy("component").agg(
        F.min("id").alias("organisation_id"),
        count("*").alias("row_count"),
        count_distinct("siret").alias("siret_count"),
    )
    return skew_join(members, organisations, ["component"]).select(
        "id", "organisation_id", "row_count", "siret_count"
    )


def partner_siret_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest SIRETs for partners without one by fuzzy matching their names against partners with a known SIRET."""
    named_partners = materialize(
        _extract_identifiers(read_table(spark, data_dir, PARTNERS))
    ).dropna(subset=["name"])
    without_siret = named_partners.where("siret IS NULL").selectExpr(
        "id", "name AS left_text"
    )
    with_siret = (
        named_partners.where("siret IS NOT NULL")
        .selectExpr("siret", "name AS right_text")
        .distinct()
    )
    similar_names = materialize(
        find_similar_texts(
            without_siret.select("left_text"),
            with_siret.select("right_text"),
            NAME_SIMILARITY_THRESHOLD,
        )
    )
    matches = skew_join_both(with_siret, similar_names, ["right_text"])
    best_scores = materialize(
        matches.groupBy("left_text", "siret").agg(
            F.max("similarity").alias("similarity")
        )
    )
    return skew_join_both(without_siret, best_scores, ["left_text"]).select(
        "id", "siret", "similarity"
    )
