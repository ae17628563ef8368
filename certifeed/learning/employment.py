"""Estimate the percentage of graduates employed in their occupation after two years."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    log1p,
    transform,
    try_divide,
    when,
)

from certifeed.learning.evaluation import Evaluation, is_in_training_split
from certifeed.operators.columns import explode_entries
from certifeed.registry.relations import level_or_unknown, occupation_codes
from certifeed.registry.schema import FICHES, NUMBER
from certifeed.sources.tables import read_table
from certifeed.workspace import materialize_with_metrics

# Number of hash buckets for levels and occupations. Hashing keeps the model size fixed and small
# enough for the normal equation solver, which needs only one pass over the data.
LEVEL_SLOTS, OCCUPATION_SLOTS = 64, 512
RIDGE_PENALTY = 0.1

_NUMERIC_FEATURES = (
    "early_rate",
    "early_rate_missing",
    "usual_rate",
    "usual_rate_missing",
    "log_graduates",
)
_CATEGORICAL_FEATURES = ("niveau", "occupations")


def _valid_percentage_or_null(rate: Column) -> Column:
    return when(rate.between(0, 100), rate)


def build_cohorts(fiches: DataFrame) -> DataFrame:
    """Return one row per yearly entry with its label (`actual_rate`), training flag (`trains`) and features."""
    early_rates = array_compact(
        transform("statistiques.insertion_6mois", _valid_percentage_or_null)
    )
    mean_early_rate = try_divide(
        aggregate(early_rates, lit(0.0), lambda total, rate: total + rate),
        array_size(early_rates),
    )
    fiche_features = fiches.select(
        NUMBER,
        "statistiques",
        level_or_unknown(),
        coalesce(occupation_codes(), array()).alias("occupations"),
        mean_early_rate.alias("usual"),
    )
    entries = explode_entries(
        fiche_features, "statistiques", NUMBER, *_CATEGORICAL_FEATURES, "usual"
    ).where("entry IS NOT NULL")
    actual_rate = _valid_percentage_or_null(col("entry.insertion_2ans"))
    early_rate = _valid_percentage_or_null(col("entry.insertion_6mois"))
    return entries.select(
        NUMBER,
        "entry_no",
        actual_rate.alias("actual_rate"),
        (is_in_training_split() & actual_rate.isNotNull()).alias("trains"),
        *_CATEGORICAL_FEATURES,
        coalesce(early_rate, "usual", lit(0)).alias("early_rate"),
        early_rate.isNull().alias("early_rate_missing"),
        coalesce("usual", lit(0)).alias("usual_rate"),
        isnull("usual").alias("usual_rate_missing"),
        log1p(greatest("entry.certifies", lit(0))).alias("log_graduates"),
    )


def _build_regression_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["niveau"], outputCol="level", numFeatures=LEVEL_SLOTS
            ),
            HashingTF(
                inputCol="occupations", outputCol="listed", numFeatures=OCCUPATION_SLOTS
            ),
            # L1-normalize so that the effects of a fiche's occupations are averaged.
            Normalizer(inputCol="listed", outputCol="trades", p=1.0),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "level", "trades"], outputCol="features"
            ),
            LinearRegression(
                labelCol="actual_rate", regParam=RIDGE_PENALTY, solver="normal"
            ),
        ]
    )


def estimate_rates(fiches: DataFrame) -> tuple[DataFrame, Evaluation]:
    """Fit a ridge regression on the training entries and predict all others. The baseline is the training mean."""
    label = when(col("trains"), col("actual_rate"))
    cohorts, label_stats = materialize_with_metrics(
        build_cohorts(fiches), mean=avg(label), varies=F.max(label) > F.min(label)
    )
    if label_stats["varies"]:
        raw_predictions = (
            _build_regression_pipeline().fit(cohorts.where("trains")).transform(cohorts)
        )
        predictions = raw_predictions.withColumn(
            "prediction", expr("least(greatest(prediction, 0), 100)")
        )
    else:
        predictions = cohorts.withColumn(
            "prediction", lit(label_stats["mean"]).cast("double")
        )
    estimates = predictions.where("NOT trains").select(
        NUMBER, "entry_no", "actual_rate", col("prediction").alias("estimated_rate")
    )
    mae_exprs = [
        avg(F.abs(col("actual_rate") - prediction))
        for prediction in (col("estimated_rate"), lit(label_stats["mean"]))
    ]
    return estimates, Evaluation(
        "mean absolute error", *estimates.agg(count("actual_rate"), *mae_exprs).first()
    )


def estimate_employment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the two-year employment rate from features available earlier, and estimate it where it is missing."""
    estimates, evaluation = estimate_rates(read_table(spark, data_dir, FICHES))
    evaluation.report()
    return estimates
