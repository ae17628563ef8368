"""Queries that run the operators with their production settings on the tables in a data directory.

The directory contains `documents` (`doc_id`, `text`), `labels` (`doc_id`, `toxic`, `quality`), `benchmark` (`item_id`,
`text`) and `embeddings` (`vec_id`, `embedding`, `label`). Where an operator's output is large, the query returns
checksums instead.
"""

import logging
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2

from certifeed.llm.alignment import align_tokens
from certifeed.llm.corpus import read_corpus_table, select_texts
from certifeed.llm.decontamination import (
    split_question_answer,
    build_contamination_report,
)
from certifeed.llm.hard_negatives import mine_hard_negatives
from certifeed.llm.line_dedup import drop_repeated_lines
from certifeed.llm.link_counts import score_links
from certifeed.llm.near_dedup import near_duplicate_groups
from certifeed.llm.packing import split_into_pieces, place_pieces
from certifeed.llm.pii import pseudonymise
from certifeed.llm.quality import (
    binarize_labels,
    calibrate_threshold,
    fit_ranker,
    preferences_from_labels,
    quality_score,
    predict_strengths,
)
from certifeed.llm.sharding import assign_shards
from certifeed.llm.token_counts import count_tokens
from certifeed.llm.token_records import read_records, write_records
from certifeed.llm.top_k import top_k
from certifeed.llm.toxicity import score_toxicity, train_classifier
from certifeed.llm.vectors import quantize_vector
from certifeed.operators.skew import spread
from certifeed.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
TOXIC_FROM = GOOD_FROM = 0.3
# Spark redacts settings whose name contains "secret" from its logs.
SURROGATE_KEY_SETTING = "spark.certifeed.surrogates.secret"


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_texts(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours by inner product for every hundredth embedding, quantized to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents, and return line counts and a digest of each remaining text."""
    cleaned = drop_repeated_lines(
        _read_texts(spark, data_dir), min_chars=20, min_documents=3, counts=True
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return build_contamination_report(
        _read_texts(spark, data_dir),
        split_question_answer(read_corpus_table(spark, data_dir, "benchmark")),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, and flag documents that exceed the context length."""
    counts = count_tokens(_read_texts(spark, data_dir), TOKENIZER)
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def exported_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to record files in the shared directory, then read them back and summarise each document."""
    output_dir = new_scratch_path(spark, "records")
    write_records(_read_texts(spark, data_dir), output_dir, TOKENIZER, end_id=2)
    records = read_records(spark, output_dir)
    return records.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences within the context length, and return each piece's position and checksum."""
    pieces = split_into_pieces(
        _read_texts(spark, data_dir), TOKENIZER, CONTEXT_TOKENS, end_id=0
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on 75% of the labels, holding out the rest for evaluation."""
    return train_classifier(
        _read_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels").where(~_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    score = score_toxicity(toxicity_model(spark, data_dir))
    texts = spread(_read_texts(spark, data_dir), "doc_id")
    scored = texts.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_FROM).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share at least 85% of their three-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, similarity=0.85
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards with equal row counts. `size` includes 16 bytes of framing."""
    digests = _read_texts(spark, data_dir).selectExpr(
        "doc_id",
        "octet_length(text) + 16L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
    )
    return assign_shards(digests, shards=40).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every text with its PII replaced by surrogates.

    The key is read from the session config. The default key is public and only suitable for trial runs.
    """
    if not (key := spark.conf.get(SURROGATE_KEY_SETTING, None)):
        logging.getLogger(__name__).warning(
            "%s is not set, so the surrogates use a public key", SURROGATE_KEY_SETTING
        )
        key = "trial run"
    return pseudonymise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        key.encode(),
    )


def hard_negative_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine ten hard negatives for each of the top five positives of every hundredth embedding, quantized to 1/256."""
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 256).alias("vector"), "label"
    )
    anchors = vectors.where("vec_id % 100 = 0")
    return mine_hard_negatives(
        anchors, vectors, positives=5, negatives=10, min_percent=30, max_percent=90
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on every document, and return its counts, link frequency statistics and a digest."""
    digest = expr("if(groups = '', '', sha2(groups, 256))")
    aligned = align_tokens(_read_texts(spark, data_dir), *ALIGNED_TOKENIZERS)
    scored = score_links(
        aligned.with_rows(
            lambda df: df.withColumn("groups_sha256", digest).drop("groups")
        )
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a ranker trained on 80% of the labels, and flag the held-out 20%."""
    texts = _read_texts(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = binarize_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    ).where(~held_out)
    strengths = predict_strengths(
        texts,
        fit_ranker(
            texts,
            preferences_from_labels(train_labels.join(texts, "doc_id", "left_semi")),
        ),
    )
    score = quality_score(
        calibrate_threshold(strengths, train_labels), at_line=GOOD_FROM
    )
    scored = strengths.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= GOOD_FROM).cast("int"))
