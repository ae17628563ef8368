"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the current documents and the data directory, which holds the labels
and the benchmark. All but the last preserve their input columns, regardless of column names.

Null and empty texts pass through as texts with no words, and long texts are never truncated.
The first stage evaluates each row independently. Later stages drop rows with a null `doc_id` and deduplicate
on `doc_id`, keeping the text that sorts last. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from certifeed.llm.corpus import read_corpus_table, small_batches
from certifeed.llm.decontamination import split_question_answer, drop_contaminated
from certifeed.llm.line_dedup import drop_repeated_lines
from certifeed.llm.near_dedup import drop_near_duplicates
from certifeed.llm.packing import split_into_pieces, place_pieces
from certifeed.llm.queries import CONTEXT_TOKENS, TOKENIZER, TOXIC_FROM, toxicity_model
from certifeed.llm.toxicity import drop_toxic
from certifeed.workspace import materialize, passes


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXIC_FROM)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each only in the last of them.

    A document left with no words is dropped, since no later stage could identify it as a duplicate.
    A document that still has a line of its own is kept, with just that line.
    """
    return drop_repeated_lines(docs, keep_emptied=False)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 80% similarity of five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    with small_batches(spark):
        return drop_contaminated(
            docs, split_question_answer(read_corpus_table(spark, sf_dir, "benchmark"))
        )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, their checksum and its position in a sequence.

    Pieces of equal length are packed in `doc_id` order.
    """
    pieces_df = split_into_pieces(docs, TOKENIZER, CONTEXT_TOKENS, end_id=0)
    with small_batches(spark):
        packed_df = place_pieces(
            pieces_df.withColumn("ids_crc32", crc32("ids")), CONTEXT_TOKENS
        )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with passes(spark) as next_iteration:
        for _, stage in filter_stages:
            with next_iteration():
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
