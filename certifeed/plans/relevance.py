"""Rank certifications by BM25 relevance for a batch of free-text queries.

A term such as "de" occurs in nearly every query and fiche, so joining on it would be close to a cross join.
MaxScore pruning (Turtle and Flood, 1995) avoids this without changing results: non-essential terms, whose
combined weight can't put a fiche in the top k, only add to the scores of candidates matched by essential terms.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc, explode, expr, log

from certifeed.functions.text import search_terms
from certifeed.operators.dedupe import top_n_per_key
from certifeed.operators.skew import skew_join, skew_join_both
from certifeed.plans.search import word_index
from certifeed.registry.schema import BLOCKS, FICHES, NUMBER
from certifeed.sources.tables import read_tables
from certifeed.workspace import materialize, materialize_with_metrics, tidily

K1, B = 1.2, 0.75
# Round scores to this many decimals when ranking, so that floating-point summation order doesn't affect ranks.
SCORE_DECIMALS = 6


def _compute_term_weights(
    fiches: DataFrame, blocks: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the BM25 `weight` of each term in `terms` for each fiche that contains it."""
    index = word_index(fiches, blocks)
    doc_count = fiches.count()
    doc_lengths, metrics = materialize_with_metrics(
        index.groupBy(NUMBER).agg(F.sum("occurrences").alias("length")),
        words=F.sum("length"),
    )
    postings = skew_join(index, terms, ["term"], "left_semi").join(doc_lengths, NUMBER)
    doc_freq = col("fiche_count")
    term_freq = col("occurrences")
    idf = log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (
        1 - B + B * col("length") * (doc_count / (metrics["words"] or 1))
    )
    return postings.select(
        "term",
        NUMBER,
        (idf * (K1 + 1) * term_freq / (term_freq + length_norm)).alias("weight"),
    )


def _select_essential_terms(
    query_terms: DataFrame, weights: DataFrame, count: int
) -> DataFrame:
    """Return each query's essential terms: a fiche must contain at least one to rank in the top `count`."""
    bounds = (
        top_n_per_key(weights, ["term"], [desc("weight")], count)
        .groupBy("term")
        .agg(
            F.max("weight").alias("ceiling"),
            expr(f"if(count(*) = {count}, min(weight), 0) AS floor"),
        )
    )
    query_window = Window.partitionBy("search_text")
    upper_bound = F.sum("ceiling").over(query_window.orderBy("ceiling", "term"))
    is_essential = (
        upper_bound >= F.max("floor").over(query_window) - 2 * 10**-SCORE_DECIMALS
    )
    return (
        skew_join(query_terms, bounds, ["term"])
        .withColumn("essential", is_essential)
        .where("essential")
    )


@tidily
def search_fiches(
    searches: DataFrame, fiches: DataFrame, blocks: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` fiches matching any term of each distinct `search_text`, breaking ties by number.

    Matching covers titles, jobs and block labels, and is case- and accent-insensitive.
    """
    queries = searches.select("search_text").dropna().distinct()
    tokenized = materialize(
        queries.withColumn("terms", array_distinct(search_terms("search_text")))
    )
    query_terms = tokenized.withColumn("term", explode("terms"))
    weights = materialize(
        _compute_term_weights(fiches, blocks, query_terms.select("term").distinct())
    )

    essential_terms = _select_essential_terms(query_terms, weights, count).select(
        *query_terms.columns
    )
    candidates = (
        skew_join_both(essential_terms, weights.drop("weight"), ["term"])
        .drop("term")
        .distinct()
    )
    candidate_terms = candidates.select(
        "search_text", NUMBER, explode("terms").alias("term")
    )
    matches = skew_join(candidate_terms, weights, ["term", NUMBER])
    scores = matches.groupBy("search_text", NUMBER).agg(F.sum("weight").alias("score"))
    top_hits = top_n_per_key(
        scores,
        ["search_text"],
        [F.round("score", SCORE_DECIMALS).desc(), NUMBER],
        count,
    )
    results = skew_join(top_hits, fiches.select(NUMBER, "intitule"), [NUMBER])
    return results.select("search_text", "place", NUMBER, "intitule", "score")


def fiche_search_results(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most relevant certifications for each occupation label in the store."""
    fiches, blocks = read_tables(spark, data_dir, FICHES, BLOCKS)
    return search_fiches(
        fiches.select(explode("codes_rome.libelle").alias("search_text")),
        fiches,
        blocks,
        count,
    )
