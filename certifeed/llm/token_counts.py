"""Exact token counts, with very large documents split across tasks using overlap resynchronisation.

A long text is split into chunks that extend `overlap` characters past each boundary. Tokens near the edges
of a chunk can be wrong, but a tokenizer resynchronises at the start of a pre-token: it never looks
back or merges across such a point. Adjacent chunks are therefore spliced at a cut point that

- starts a pre-token in both chunks, between the same two token ids,
- is further from their edges than a special string or a look-ahead can reach, and
- does not precede a combining mark, so that normalisation can't cross it either.

The first chunk is in sync from its start, and each cut point carries that over to the next. If a boundary has
no such cut point, for example inside a very long word, the document is retried with a larger overlap.
"""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    expr,
    first,
    lit,
    map_keys,
    octet_length,
    try_element_at,
)

from certifeed.llm.batches import slice_text_batches
from certifeed.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    materialize_join_side,
    select_texts,
)
from certifeed.llm.tokenizing import SLICE_BYTES, Encoder, broadcast_encoder
from certifeed.operators.columns import union_all
from certifeed.operators.skew import get_shuffle_partitions
from certifeed.workspace import materialize_with_metrics

WIDENING_FACTOR = 8
_LOOK_AHEAD = 4

_CUT_POINTS_TYPE = pa.map_(pa.string(), pa.int64())
_BOUNDARY_STRUCT = pa.struct(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "seam": pa.int64(),
        "left": _CUT_POINTS_TYPE,
        "right": _CUT_POINTS_TYPE,
    }
)
_BOUNDARY_SCHEMA = "doc_id long, n_bytes long, seam long, left map<string, long>, right map<string, long>"


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunks = []
            for row in batch.to_pylist():
                last_index = max(len(row["text"]) - overlap, 0) // chunk_chars
                for index in range(last_index + 1):
                    text = row["text"][
                        max(index * chunk_chars - overlap, 0) : (index + 1)
                        * chunk_chars
                        + overlap
                    ]
                    chunks.append(
                        {
                            **row,
                            "text": text,
                            "chunk": index,
                            "is_last": index == last_index,
                        }
                    )
            yield pa.RecordBatch.from_pylist(chunks)

    return texts.mapInArrow(
        split_texts,
        "doc_id long, text string, n_bytes long, chunk long, is_last boolean",
    )


def _encode_chunk_boundaries(
    chunk: dict, encoder: Encoder, overlap: int
) -> Iterator[dict]:
    """Encode a chunk and yield, for each of its boundaries, the token count before each stable cut point.

    A cut point is keyed by its offset from the boundary and the token ids on either side of it.
    """
    text = chunk["text"]
    encoding = encoder.tokenizer.encode(text, add_special_tokens=False)
    ids = encoding.ids
    starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
    pretoken_starts = (
        np.flatnonzero((np.diff(encoding.word_ids) != 0) & (ends[:-1] <= starts[1:]))
        + 1
    )
    edge_margin = _LOOK_AHEAD + max(map(len, encoder.special_strings), default=0)

    def find_cut_points(boundary: int) -> dict[str, int]:
        candidates = pretoken_starts[
            np.abs(starts[pretoken_starts] - boundary) < overlap - edge_margin
        ]
        stable = [
            token
            for token in candidates.tolist()
            if unicodedata.category(text[starts[token]])[0] != "M"
        ]
        return {
            f"{starts[token] - boundary} {ids[token - 1]} {ids[token]}": token
            for token in stable
        }

    if chunk["chunk"]:
        yield {**chunk, "seam": chunk["chunk"], "right": find_cut_points(overlap)}
    if chunk["is_last"]:
        yield {
            **chunk,
            "seam": chunk["chunk"] + 1,
            "left": {"end": len(ids)},
            "right": {"end": 0},
        }
    else:
        yield {
            **chunk,
            "seam": chunk["chunk"] + 1,
            "left": find_cut_points(len(text) - overlap),
        }


def _count_tokens_chunked(
    texts: DataFrame, get_encoder: Callable[[], Encoder], chunk_chars: int, overlap: int
) -> DataFrame:
    """Count tokens chunk by chunk. `n_tokens` is null if any boundary has no common cut point."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            boundaries = [
                boundary
                for chunk in batch.to_pylist()
                for boundary in _encode_chunk_boundaries(chunk, get_encoder(), overlap)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(boundaries, _BOUNDARY_STRUCT)
            )

    # Encoding costs far more than the chunks' size suggests, so Spark must not coalesce these partitions.
    chunks = _split_into_chunks(texts, chunk_chars, overlap).repartition(
        get_shuffle_partitions(texts), "doc_id", "chunk"
    )
    boundary_sides = chunks.mapInArrow(encode_chunks, _BOUNDARY_SCHEMA)
    side_aggs = [
        first(side, ignorenulls=True).alias(side) for side in ("left", "right")
    ]
    boundaries = boundary_sides.groupBy("doc_id", "n_bytes", "seam").agg(*side_aggs)
    # A chunk contributes its tokens up to its end cut point, minus those before its start cut point.
    cut_point = array_min(array_intersect(map_keys("left"), map_keys("right")))
    deltas = boundaries.withColumn(
        "step", try_element_at("left", cut_point) - try_element_at("right", cut_point)
    )
    return deltas.groupBy("doc_id", "n_bytes").agg(
        expr("if(count(step) = count(*), sum(step), NULL) AS n_tokens"),
        count("*").alias("n_chunks"),
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Return `n_bytes`, `n_tokens` (as if the text were encoded whole) and `n_chunks` for each `doc_id`.

    BOS and EOS tokens are not added, and special strings in a text are counted as the tokenizer library encodes them.
    Null or empty text has no tokens. Rows with a null `doc_id` are dropped, and duplicate ids are resolved by
    keeping the maximum text. Other columns are ignored, and empty input gives an empty result.
    """
    if overlap < 1:
        raise ValueError("the overlap must be at least 1")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_unchunked(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "n_tokens", pa.array(get_encoder().encode(batch["text"]).counts)
        )

    texts = deduplicate_by_id(select_texts(docs)).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    fits_in_chunk = col("n_bytes") <= chunk_chars
    unchunked_counts = map_texts(
        texts.where(fits_in_chunk),
        count_unchunked,
        "doc_id long, n_bytes long, n_tokens long",
        SLICE_BYTES,
    )
    counts = [unchunked_counts.withColumn("n_chunks", lit(1))]
    pending = texts.where(~fits_in_chunk)
    while True:
        chunked_counts = _count_tokens_chunked(
            pending, get_encoder, max(chunk_chars, 2 * overlap), overlap
        )
        chunked_counts, metrics = materialize_with_metrics(
            chunked_counts, failed=expr("count_if(n_tokens IS NULL)")
        )
        counts.append(chunked_counts.where("n_tokens IS NOT NULL"))
        if not metrics["failed"]:
            return union_all(counts)
        pending = texts.join(
            materialize_join_side(
                chunked_counts.where("n_tokens IS NULL").select("doc_id")
            ),
            "doc_id",
            "left_semi",
        )
        overlap *= WIDENING_FACTOR
