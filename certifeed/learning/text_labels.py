"""Predict a fiche's level and occupation codes from its text.

Each term gets a weight for the labels that are more frequent among the training fiches containing it
than in the whole training set. The model is a table of these weights, fitted by aggregation and applied
by a join, so neither the vocabulary nor the label set has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_overlap,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    transform,
    xxhash64,
)

from certifeed.functions.lists import concat_lists, length_of
from certifeed.functions.text import words
from certifeed.learning.evaluation import Evaluation, is_in_training_split
from certifeed.operators.dedupe import top_n_per_key
from certifeed.operators.skew import skew_join, spread
from certifeed.registry.relations import occupation_codes
from certifeed.registry.schema import FICHES, LEVEL, NUMBER
from certifeed.sources.tables import read_table
from certifeed.workspace import materialize, materialize_with_metrics

TEXT_COLUMNS = (
    "intitule",
    "activites_visees",
    "capacites_attestees",
    "type_emploi_accessibles",
)

# Pseudo-count added to each term's document frequency to down-weight rare terms.
SMOOTHING = 5


def _extract_terms(column: str) -> Column:
    """Hash each distinct word with its column name, so a word can weigh more in a title than in a paragraph."""
    return transform(
        array_distinct(words(column)), lambda word: xxhash64(lit(column), word)
    )


def _fit_term_weights(
    train_df: DataFrame, label_priors: DataFrame, min_weight: float
) -> DataFrame:
    """Compute the weight (`vote`) of each term and label: the smoothed P(label | term) minus the label's prior."""
    terms = train_df.select("labels", explode("terms").alias("term"))
    pair_counts = (
        terms.select("term", explode("labels").alias("label"))
        .groupBy("term", "label")
        .count()
    )
    with_doc_freq = skew_join(
        pair_counts, terms.groupBy("term").agg(F.count("*").alias("fiches")), ["term"]
    )
    conditional_probs = with_doc_freq.selectExpr(
        "term", "label", f"count / (fiches + {SMOOTHING}) AS share"
    )
    with_priors = skew_join(
        conditional_probs.where(col("share") >= min_weight), label_priors, ["label"]
    )
    term_weights = with_priors.selectExpr(
        "term", "label", "share - label_share AS vote"
    )
    return materialize(term_weights.where(col("vote") >= min_weight))


def _rank_labels(
    inference_df: DataFrame,
    term_weights: DataFrame,
    baseline_labels: Column,
    count: int,
) -> DataFrame:
    """Rank each fiche's labels by total weight. Baseline labels rank last, as a fallback when no term is known."""
    matches = skew_join(
        inference_df.select(NUMBER, explode("terms").alias("term")),
        term_weights,
        ["term"],
    ).drop("term")
    fallback = inference_df.select(
        NUMBER, posexplode(baseline_labels).alias("rank", "label")
    )
    candidates = matches.unionByName(
        fallback.selectExpr(NUMBER, "label", "-1e-9 * rank AS vote")
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    scores = candidates.groupBy(NUMBER, "label").agg(
        F.sum(col("vote").cast("decimal(10, 9)")).alias("score")
    )
    return top_n_per_key(scores, [NUMBER], [desc("score"), "label"], count).select(
        NUMBER, "place", "label"
    )


def _evaluate(
    suggestions: DataFrame, baseline_labels: Column, count: int
) -> Evaluation:
    outcomes = (
        suggestions.where(length_of("labels") > 0)
        .groupBy(NUMBER)
        .agg(
            bool_or(array_contains("labels", col("label"))).alias("hit"),
            bool_or(arrays_overlap("labels", baseline_labels)).alias("naive_hit"),
        )
    )
    metrics = outcomes.selectExpr(
        "count(*)", "avg(int(hit))", "avg(int(naive_hit))"
    ).first()
    return Evaluation(
        "accuracy" if count == 1 else f"hit rate of {count} suggestions", *metrics
    )


def suggest_labels(
    fiches: DataFrame, labels: Column, count: int, min_weight: float = 0.02
) -> tuple[DataFrame, Evaluation]:
    """Fit on the `labels` array of the training fiches, and rank the top `count` labels for every other fiche.

    Returns the fiche number, the true `labels`, `place` and `label`. The evaluation is the fraction of held-out
    fiches with a true label among their suggestions; the baseline suggests the most frequent labels.
    A term that raises a label's probability by less than `min_weight` is ignored as noise for that label.
    """
    is_train = is_in_training_split() & (length_of("labels") > 0)
    input_cols = (
        NUMBER,
        labels.alias("labels"),
        concat_lists(*map(_extract_terms, TEXT_COLUMNS)).alias("terms"),
    )
    features_df, metrics = materialize_with_metrics(
        spread(fiches, NUMBER).select(*input_cols), examples=count_if(is_train)
    )
    train_df = features_df.where(is_train)
    inference_df = features_df.where(~is_train)

    by_label = train_df.select(explode("labels").alias("label")).groupBy("label")
    label_priors = materialize(
        by_label.agg((F.count("*") / metrics["examples"]).alias("label_share"))
    )
    top_label_rows = label_priors.orderBy(desc("label_share"), "label").take(count)
    baseline_labels = lit([row.label for row in top_label_rows]).cast("array<string>")

    ranked = _rank_labels(
        inference_df,
        _fit_term_weights(train_df, label_priors, min_weight),
        baseline_labels,
        count,
    )
    suggestions = materialize(
        inference_df.select(NUMBER, "labels").join(ranked, NUMBER)
    )
    return suggestions, _evaluate(suggestions, baseline_labels, count)


def predict_fiche_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a certification's European level from its text, for held-out and unlabeled fiches."""
    fiches = read_table(spark, data_dir, FICHES)
    suggestions, evaluation = suggest_labels(
        fiches, array_compact(array(LEVEL)), count=1
    )
    evaluation.report()
    # Left join so that every fiche keeps its row even when an empty training set yields no suggestions.
    predictions = fiches.where(~is_in_training_split() | col(LEVEL).isNull()).join(
        suggestions, NUMBER, "left"
    )
    return predictions.selectExpr(
        NUMBER, f"{LEVEL} AS actual_level", "label AS predicted_level"
    )


def suggest_occupation_codes(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Suggest occupation codes from a certification's text, for held-out and unlabeled fiches."""
    suggestions, evaluation = suggest_labels(
        read_table(spark, data_dir, FICHES), occupation_codes(), count
    )
    evaluation.report()
    is_held_out = length_of("labels") > 0
    return suggestions.select(
        NUMBER, "place", col("label").alias("rome_code"), is_held_out.alias("held_out")
    )
