"""Reports on the graph of equivalence and successor links between certifications."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode

from certifeed.operators.graph import (
    connected_components,
    nearest_targets,
    shortest_paths,
)
from certifeed.operators.similarity import find_similar_sets
from certifeed.operators.skew import skew_join
from certifeed.registry.relations import extract_establishments, is_active
from certifeed.registry.schema import FICHES, NUMBER, PARTNERS
from certifeed.sources.tables import read_table, read_tables

NETWORK_SIMILARITY_THRESHOLD = Fraction(3, 5)
MIN_NETWORK_SIZE = 5


def _build_equivalence_edges(fiches: DataFrame) -> DataFrame:
    return fiches.select(
        col(NUMBER).alias("src"), explode("correspondances").alias("dst")
    ).dropna()


def equivalence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group certifications into connected components, treating their links as undirected edges."""
    fiches = read_table(spark, data_dir, FICHES)
    valid_edges = skew_join(
        _build_equivalence_edges(fiches),
        fiches.select(col(NUMBER).alias("dst")),
        ["dst"],
        "left_semi",
    )
    components = connected_components(valid_edges).withColumnRenamed("node", NUMBER)
    members = (
        fiches.select(NUMBER, "actif")
        .join(components, NUMBER, "left")
        .withColumn("component", coalesce("component", NUMBER))
    )
    groups = members.groupBy("component").agg(
        F.min(NUMBER).alias("group_id"),
        count("*").alias("group_size"),
        count_if(is_active()).alias("active_count"),
    )
    return skew_join(members, groups, ["component"]).select(
        NUMBER, "group_id", "group_size", "active_count"
    )


def nearest_active_successor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each inactive certification to the active one reachable in the fewest hops."""
    fiches = read_table(spark, data_dir, FICHES)
    inactive_fiches = fiches.where(~is_active())
    edges = skew_join(
        _build_equivalence_edges(inactive_fiches),
        fiches.select(col(NUMBER).alias("dst"), is_active().alias("arrives")),
        ["dst"],
    )
    return inactive_fiches.select(NUMBER).join(
        nearest_targets(edges).toDF(NUMBER, "successor", "hops"), NUMBER, "left"
    )


def correspondance_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of certification links and flag destinations missing from the store."""
    fiches = read_table(spark, data_dir, FICHES)
    stored_numbers = fiches.selectExpr(f"{NUMBER} AS dst", "true AS stored")
    paths = skew_join(
        shortest_paths(_build_equivalence_edges(fiches)),
        stored_numbers,
        ["dst"],
        "left",
    )
    return paths.selectExpr(
        f"src AS {NUMBER}",
        "dst AS destination",
        "hops",
        "stored IS NOT NULL AS is_stored",
    )


def similar_partner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find certification pairs with similar sets of partner establishments, as candidates for missing links."""
    partners, fiches = read_tables(spark, data_dir, PARTNERS, FICHES)
    networks = skew_join(
        extract_establishments(partners, "siret_partenaire").distinct(),
        fiches.select(NUMBER),
        [NUMBER],
        "left_semi",
    )
    similar_pairs = find_similar_sets(
        networks.toDF("set_id", "member"),
        NETWORK_SIMILARITY_THRESHOLD,
        MIN_NETWORK_SIZE,
    )
    linked_pairs = (
        _build_equivalence_edges(fiches)
        .selectExpr(
            "least(src, dst) AS set_a", "greatest(src, dst) AS set_b", "true AS linked"
        )
        .distinct()
    )
    return similar_pairs.join(linked_pairs, ["set_a", "set_b"], "left").selectExpr(
        "set_a AS fiche_a",
        "set_b AS fiche_b",
        "shared AS shared_partners",
        "similarity",
        "linked IS NOT NULL AS already_linked",
    )
