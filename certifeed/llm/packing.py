"""Pack documents into fixed-capacity training sequences using hierarchical residual best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing.
Nearly full bins are final. Underfull bins become the items of the next level, which has fewer groups, so
bins from different groups can still be merged. Packing uses only lengths; token ids are joined back at the end.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod, transform, xxhash64
from pyspark.sql.types import StructType

from certifeed.llm.batches import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from certifeed.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    materialize_join_side,
    select_texts,
)
from certifeed.llm.tokenizing import SLICE_BYTES, Tokens, broadcast_encoder
from certifeed.workspace import materialize_with_metrics


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split those longer than `capacity` into full pieces and a remainder.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, its `length`, and its `ids` as
    little-endian uint32 values. A null or empty text yields one piece containing only `end_id`. Rows with a null
    `doc_id` are dropped, and duplicate ids resolve to the greatest text in sort order. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = get_encoder().encode(batch["text"]).ended_by(end_id)
        piece_counts = -(-tokens.counts // capacity)
        doc_indices = counts_to_segment_ids(piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            tokens.counts[doc_indices] - piece_indices * capacity, capacity
        )
        token_ids = Tokens(tokens.ids, counts_to_offsets(lengths)).as_binary()
        columns = [
            batch["doc_id"].take(doc_indices),
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            lengths,
            token_ids,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        deduplicate_by_id(select_texts(docs)), tokenize_and_split, schema, SLICE_BYTES
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin it fits in. Return each item's bin id and offset."""
    bins = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bin_id_counter = count()
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index == len(free_spaces):
            free_space = capacity
            bin_id = next(bin_id_counter)
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _pack_groups(
    items: DataFrame,
    keys: Sequence[str],
    n_groups: int,
    first_bin_id: int,
    capacity: int,
) -> DataFrame:
    """Hash-partition items by `keys` and pack each group. Return each item's `bin`, `offset` and bin `load`."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(key, "ascending") for key in keys])
        lengths = group["length"].to_numpy().astype(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        loads = np.bincount(bins, lengths).astype(np.int64)
        global_bin_ids = first_bin_id + bins * n_groups + group["group"].to_numpy()
        return pa.table(
            {
                **{key: group[key] for key in keys},
                "bin": global_bin_ids,
                "offset": offsets,
                "load": loads[bins],
            }
        )

    grouped = items.select(
        *keys, "length", pmod(xxhash64(*keys), lit(n_groups)).cast("int").alias("group")
    )
    schema = StructType(
        [
            *items.select(*keys).schema,
            *StructType.fromDDL("bin long, offset long, load long"),
        ]
    )
    return (
        grouped.repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


class _PackingConfig(NamedTuple):
    capacity: int
    group_rows: int
    full_load: float
    min_gain: float


def _pack(
    items: DataFrame,
    keys: Sequence[str],
    n_items: int,
    first_bin_id: int,
    config: _PackingConfig,
) -> DataFrame:
    """Pack one level, then recursively pack its underfull bins. Return each item's final `bin` and `offset`."""
    capacity, group_rows, full_load, min_gain = config
    n_groups = max(math.ceil(n_items / group_rows), 1)
    is_bin_start = col("offset") == 0
    is_underfull_bin_start = is_bin_start & (col("load") < full_load)
    placements, metrics = materialize_with_metrics(
        _pack_groups(items, keys, n_groups, first_bin_id, capacity),
        merged=count_if(~is_bin_start),
        underfull=count_if(is_underfull_bin_start),
        last_id=F.max("bin"),
    )
    if (
        n_groups == 1
        or metrics["underfull"] < 2
        or metrics["merged"] < min_gain * n_items
    ):
        return placements.drop("load")

    underfull_bins = placements.where(is_underfull_bin_start).selectExpr(
        "bin AS item", "load AS length"
    )
    next_level = _pack(
        underfull_bins, ["item"], metrics["underfull"], metrics["last_id"] + 1, config
    )
    joined = placements.join(
        next_level.selectExpr("item AS bin", "bin AS outer_bin", "offset AS shift"),
        "bin",
        "left",
    )
    return joined.selectExpr(
        *keys,
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    group_rows: int = 100_000,
    fill_threshold: float = 0.995,
    min_gain: float = 0.001,
) -> DataFrame:
    """Assign each row of `split_into_pieces` a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Requires `doc_id`, `piece` and `length`. Other columns are preserved, but existing `sequence_id` and `offset`
    columns are overwritten. Each task packs about `group_rows` items, and a bin is final once its fill ratio reaches
    `fill_threshold`. Packing stops when the fraction of items merged in a level is below `min_gain`, which must be positive.
    Ties in length are broken by `doc_id` and `piece`, so the result doesn't depend on the input
    partitioning. Empty input gives empty output.
    """
    pieces, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"),
        pieces=F.count("*"),
        unfit=expr(f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)"),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces don't have a length from 1 to {capacity}"
        )
    keys = ["doc_id", "piece"]
    placements = _pack(
        pieces,
        keys,
        metrics["pieces"],
        0,
        _PackingConfig(capacity, group_rows, fill_threshold * capacity, min_gain),
    )
    return pieces.join(
        materialize_join_side(placements.withColumnRenamed("bin", "sequence_id")), keys
    )


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize and pack documents. Return one row per `sequence_id`, with its token `ids` and `pieces` in order.

    Nulls, empty texts and duplicate ids are handled as in `split_into_pieces`. Ties in length are broken by `doc_id`.
    """
    placed_pieces = place_pieces(
        split_into_pieces(docs, tokenizer_file, capacity, end_id), capacity
    )
    sorted_parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, piece, length, ids))) AS parts"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            expr("aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
