"""Recommend additional certifications to training establishments.

Establishments are grouped by the MinHash of their certifications, so similar ones tend to share a group.
Each group recommends its members' most common certifications (Das, Datar, Garg and Rajaram, 2007). There is
no pairwise comparison of establishments or certifications, so the cost is linear in the number of partner rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, lit, posexplode, substring, xxhash64

from certifeed.learning.evaluation import Evaluation
from certifeed.operators.columns import union_all
from certifeed.operators.dedupe import top_n_per_key
from certifeed.operators.numbering import assign_surrogate_id, add_row_number_per_key
from certifeed.operators.skew import skew_join
from certifeed.registry.relations import extract_establishments
from certifeed.registry.schema import NUMBER, PARTNERS
from certifeed.session import run_concurrently
from certifeed.sources.tables import read_table
from certifeed.workspace import materialize

# Number of MinHash functions; each assigns every establishment to one group.
NUM_GROUPINGS = 4
# Added to each group's size when scoring, to down-weight the smallest groups.
SMOOTHING = 2

_PAIR_KEYS = ["siret", NUMBER]
_GROUP_KEYS = ["grouping", "group_hash"]
_RANK_BLOCK_SIZE = 10_000


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `rank` from 1 to its `depth`, in blocks to limit array size."""
    blocks = df.selectExpr(
        "*", f"explode(sequence(1, depth, {_RANK_BLOCK_SIZE})) AS start"
    )
    ranks = blocks.selectExpr(
        "*",
        f"explode(sequence(start, least(start + {_RANK_BLOCK_SIZE} - 1, depth))) AS rank",
    )
    return ranks.drop("start", "depth")


def _score_group_candidates(pairs: DataFrame, count: int) -> DataFrame:
    """Score the top certifications of each establishment's groups, excluding those it already delivers.

    An establishment with k certifications takes the top k + `count` from each group, so every group
    contributes at least `count` new candidates if it has that many.
    """
    min_hashes = array(
        *[F.min(xxhash64(lit(seed), NUMBER)) for seed in range(NUM_GROUPINGS)]
    )
    signatures = materialize(
        pairs.groupBy("siret").agg(
            min_hashes.alias("hashes"), (F.count("*") + count).alias("depth")
        )
    )
    memberships = signatures.select(
        "siret", "depth", posexplode("hashes").alias(*_GROUP_KEYS)
    )
    group_fiches = skew_join(pairs, signatures, ["siret"]).select(
        NUMBER, posexplode("hashes").alias(*_GROUP_KEYS)
    )
    group_sizes = materialize(
        memberships.groupBy(*_GROUP_KEYS)
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    fiche_counts = skew_join(
        group_fiches.groupBy(*_GROUP_KEYS, NUMBER).count(), group_sizes, _GROUP_KEYS
    )
    # Shares are integer parts per million, so their sum does not depend on aggregation order.
    shares = fiche_counts.selectExpr(
        *_GROUP_KEYS, NUMBER, f"count * 1000000 DIV (size + {SMOOTHING}) AS share"
    )
    group_rankings = materialize(
        add_row_number_per_key(
            shares, _GROUP_KEYS, [desc("share"), NUMBER]
        ).withColumnRenamed("place", "rank")
    )
    candidates = skew_join(
        _explode_ranks(memberships), group_rankings, [*_GROUP_KEYS, "rank"]
    )
    return (
        candidates.groupBy(*_PAIR_KEYS)
        .agg(F.sum("share").alias("score"))
        .join(pairs, _PAIR_KEYS, "left_anti")
    )


def recommend_most_popular(pairs: DataFrame, count: int) -> DataFrame:
    """Recommend the `count` most popular certifications that each establishment lacks, ranked by `place`.

    For an establishment with k certifications, these are within the top k + `count` of the global ranking.
    """
    ranking = assign_surrogate_id(
        pairs.groupBy(NUMBER).count(), [desc("count"), NUMBER], "rank"
    ).drop("count")
    search_depths = pairs.groupBy("siret").agg((F.count("*") + count).alias("depth"))
    candidates = skew_join(_explode_ranks(search_depths), ranking, ["rank"]).join(
        pairs, _PAIR_KEYS, "left_anti"
    )
    return materialize(
        top_n_per_key(candidates, ["siret"], ["rank"], count).select(
            *_PAIR_KEYS, "place"
        )
    )


def recommend(partners: DataFrame, count: int = 5) -> tuple[DataFrame, Evaluation]:
    """Rank `count` new certifications per establishment, falling back to popular ones if its groups yield too few.

    About 10% of the pairs are held out: those whose SIRET's eighth digit equals the fiche number's last digit.
    The evaluation counts how many of them are recommended, with `recommend_most_popular` as the baseline.
    """
    pairs = materialize(extract_establishments(partners, "siret_partenaire").distinct())
    is_held_out = substring("siret", 8, 1) == substring(NUMBER, -1, 1)
    training_pairs = pairs.where(~is_held_out)
    group_scores, most_popular = run_concurrently(
        partners.sparkSession,
        lambda: _score_group_candidates(training_pairs, count),
        lambda: recommend_most_popular(training_pairs, count),
    )
    # Group scores are never negative, so negating the popularity rank sorts the fallback candidates last.
    candidates = union_all(
        [group_scores, most_popular.selectExpr(*_PAIR_KEYS, "-place AS score")]
    )
    unique_candidates = candidates.groupBy(*_PAIR_KEYS).agg(
        F.max("score").alias("score")
    )
    top_candidates = top_n_per_key(
        unique_candidates, ["siret"], [desc("score"), NUMBER], count
    )
    recommendations = materialize(top_candidates.select("siret", "place", NUMBER))

    held_out_results = (
        pairs.where(is_held_out)
        .join(
            recommendations.withColumnRenamed("place", "by_model"), _PAIR_KEYS, "left"
        )
        .join(
            most_popular.withColumnRenamed("place", "by_baseline"), _PAIR_KEYS, "left"
        )
    )
    hit_counts = held_out_results.selectExpr(
        "count(*)", "count(by_model)", "count(by_baseline)"
    ).first()
    return recommendations, Evaluation("recommended pairs", *hit_counts)


def recommend_fiches_to_partners(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend additional certifications to training establishments, based on what similar ones deliver."""
    recommendations, evaluation = recommend(
        read_table(spark, data_dir, PARTNERS), count
    )
    evaluation.report()
    return recommendations
