"""Cluster skill blocks into themes, so that skills can be browsed across certifications."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    length,
    lit,
    log,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
)

from certifeed.functions.text import words
from certifeed.operators.dedupe import top_n_per_key
from certifeed.operators.skew import spread
from certifeed.registry.schema import BLOCKS, NUMBER
from certifeed.sources.tables import read_table
from certifeed.workspace import materialize, materialize_with_metrics

# Default HashingTF dimension. The model holds one weight per theme and feature.
NUM_HASH_FEATURES = 1 << 15
# Added to every IDF weight, or a block whose words all occur in every block would get a zero vector.
MIN_WEIGHT = 0.01
MIN_WORD_LENGTH = 3
WORDS_PER_LABEL = 5
MAX_ITERATIONS = 15
SEED = 1

NO_THEME = 0


def _tokenize_blocks(blocks: DataFrame) -> DataFrame:
    """Extract distinct content words from each block's label and skills. Assessment text is irrelevant to the theme."""
    text = regexp_replace(
        concat_ws(" ", "bloc_competences_libelle", "liste_competences"),
        "</?[A-Za-z][^<>]*>",
        " ",
    )
    long_words = F.filter(words(text), lambda word: length(word) >= MIN_WORD_LENGTH)
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("french"))), " "
    )
    return blocks.select(
        "id",
        NUMBER,
        "bloc_competences_libelle",
        array_except(long_words, stop_words).alias("words"),
    )


def _add_tfidf_features(tokenized: DataFrame, num_features: int) -> DataFrame:
    """Add a `features` column of L2-normalized TF-IDF vectors, using hashed binary term frequencies."""
    hashed = HashingTF(
        numFeatures=num_features, binary=True, inputCol="words", outputCol="present"
    ).transform(tokenized)
    weights = IDF(inputCol="present", outputCol="weighted").fit(hashed).idf + MIN_WEIGHT
    weighted = ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="weighted"
    ).transform(hashed)
    return (
        Normalizer(inputCol="weighted", outputCol="features")
        .transform(weighted)
        .drop("present", "weighted")
    )


def _build_theme_labels(clustered: DataFrame, block_count: int) -> DataFrame:
    """Label each theme with its top words by TF-IDF."""
    word_counts = (
        clustered.select("theme_id", explode("words").alias("word"))
        .groupBy("theme_id", "word")
        .count()
    )
    # Window partitions stay small: a word has at most one row per theme.
    idf = log((block_count + 1) / F.sum("count").over(Window.partitionBy("word")))
    weighted = word_counts.withColumn("weight", col("count") * idf)
    top_words = top_n_per_key(
        weighted, ["theme_id"], [desc("weight"), "word"], WORDS_PER_LABEL
    )
    label = array_join(sort_array(collect_list(struct("place", "word")))["word"], ", ")
    return top_words.groupBy("theme_id").agg(label.alias("theme_words"))


def assign_themes(
    blocks: DataFrame, theme_count: int, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Cluster the blocks by spherical k-means on their words, and assign each a `theme_id` and `theme_words`.

    Theme ids start at 1, and each theme is labeled with its highest-weighted words. Only blocks without
    content words get `NO_THEME` and a null label.
    """
    has_words = size("words") > 0
    tokenized, metrics = materialize_with_metrics(
        _tokenize_blocks(spread(blocks, "id")), worded=count_if(has_words)
    )
    block_cols = tokenized.drop("words").columns
    no_theme_cols = [
        *block_cols,
        lit(NO_THEME).alias("theme_id"),
        lit(None).cast("string").alias("theme_words"),
    ]
    if not metrics["worded"]:
        return tokenized.select(no_theme_cols)

    features_df = materialize(
        _add_tfidf_features(tokenized.where(has_words), num_features)
    )
    model = KMeans(
        k=theme_count, distanceMeasure="cosine", maxIter=MAX_ITERATIONS, seed=SEED
    ).fit(features_df)
    clustered = materialize(
        model.transform(features_df).selectExpr(
            *block_cols, "words", "prediction + 1 AS theme_id"
        )
    )
    labeled = clustered.join(
        broadcast(_build_theme_labels(clustered, metrics["worded"])), "theme_id"
    ).drop("words")
    return tokenized.where(~has_words).select(no_theme_cols).unionByName(labeled)


def skill_block_themes(
    spark: SparkSession, data_dir: str, theme_count: int = 20
) -> DataFrame:
    """Discover themes in the text of all skill blocks, and assign each block to one."""
    return assign_themes(read_table(spark, data_dir, BLOCKS), theme_count)
