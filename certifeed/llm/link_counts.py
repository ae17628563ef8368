"""Count links between the token ids of two tokenizers in a corpus, and score documents by link frequency.

Links in the identity mapping are counted in one vocabulary-sized vector per task and are never expanded
into pairs. Only non-identity pairs are shuffled, after partial aggregation within each task. To score
documents, the vectors and a bounded number of the most frequent pairs are broadcast. The remaining pairs
are joined; because they are rare, they produce no hot keys.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    min_by,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from certifeed.llm.alignment import Alignment, VocabularyMapping, unpack_links
from certifeed.llm.batches import counts_to_offsets, split_by_weight
from certifeed.workspace import materialize

# Maximum number of non-identity pairs to broadcast with their counts (16 MB).
BROADCAST_PAIRS = 1 << 20
# A task unpacks about this many links at a time and flushes its partial counts at this many distinct pairs.
TASK_LINKS = 1 << 19

_PACKED_LINK_COLUMNS = ["same_links", "other_links"]
_TOTALS_SCHEMA = "n_best long, count_sum long, rare_pairs array<long>"


class LinkCounts(NamedTuple):
    """Link counts: a vector by A id for identity pairs, and a table of `links` for every other `pair`."""

    ids: VocabularyMapping
    same: np.ndarray
    others: DataFrame

    def pairs(self) -> DataFrame:
        """Return every linked (`a_id`, `b_id`) pair with its `links` count."""
        linked_ids = np.flatnonzero(self.same)
        n_b = self.ids.n_b
        identity_pairs = pa.table(
            {
                "a_id": linked_ids,
                "b_id": self.ids.identity[linked_ids],
                "links": self.same[linked_ids],
            }
        )
        other_pairs = self.others.selectExpr(
            f"pair div {n_b} AS a_id", f"pair % {n_b} AS b_id", "links"
        )
        return other_pairs.union(
            other_pairs.sparkSession.createDataFrame(identity_pairs)
        )

    def best_partners(self) -> DataFrame:
        """Map each linked `b_id` to its most frequently linked `a_id`, breaking ties by smallest `a_id`."""
        best_a_id = min_by("a_id", struct(-col("links"), "a_id"))
        return (
            self.pairs()
            .groupBy("b_id")
            .agg(best_a_id.alias("a_id"), F.max("links").alias("links"))
        )


def _slice_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in split_by_weight(batch["n_links"].to_numpy(), TASK_LINKS)
        )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], ids: VocabularyMapping
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial counts per non-identity pair, then one row with its identity count `vector`."""

    def to_output_batches(sums: pa.Table) -> list[pa.RecordBatch]:
        return sums.append_column(
            "vector", pa.nulls(len(sums), pa.list_(pa.int64()))
        ).to_batches()

    empty_table = pa.table(
        {name: pa.array([], pa.int64()) for name in ("pair", "links")}
    )
    identity_counts, sums = np.zeros(len(ids.identity), np.int64), empty_table
    for batch in _slice_link_batches(batches):
        identity_links, other_links = unpack_links(batch, ids)
        identity_counts += np.bincount(
            identity_links.ids, minlength=len(identity_counts)
        )
        batch_counts = pa.table(
            list(np.unique(other_links.ids, return_counts=True)),
            schema=empty_table.schema,
        )
        merged_counts = (
            pa.concat_tables([sums, batch_counts])
            .group_by("pair", use_threads=False)
            .aggregate([("links", "sum")])
        )
        sums = merged_counts.rename_columns({"links_sum": "links"})
        if len(sums) >= TASK_LINKS:
            yield from to_output_batches(sums)
            sums = empty_table
    yield from to_output_batches(sums)
    yield pa.record_batch(
        {
            "pair": pa.nulls(1, pa.int64()),
            "links": pa.nulls(1, pa.int64()),
            "vector": [identity_counts],
        }
    )


def _collect_as_vector(sums: DataFrame, length: int) -> np.ndarray:
    """Collect (id, value) rows into a dense vector. Ids are distinct, so the vocabulary size bounds the row count."""
    vector = np.zeros(length, np.int64)
    np.put(vector, *[column.to_numpy() for column in sums.toArrow().columns])
    return vector


def count_links(alignment: Alignment) -> LinkCounts:
    """Count the links for each id pair across all aligned documents."""
    count_partition = partial(_compute_partial_counts, ids=alignment.ids)
    partial_counts = alignment.rows.select("n_links", *_PACKED_LINK_COLUMNS).mapInArrow(
        count_partition, "pair long, links long, vector array<long>"
    )
    partial_counts = materialize(partial_counts)
    total_links = F.sum("links").alias("links")
    identity_counts = (
        partial_counts.select(posexplode("vector").alias("a_id", "links"))
        .where("links > 0")
        .groupBy("a_id")
        .agg(total_links)
    )
    other_counts = (
        partial_counts.where("pair IS NOT NULL").groupBy("pair").agg(total_links)
    )
    return LinkCounts(
        alignment.ids,
        _collect_as_vector(identity_counts, len(alignment.ids.identity)),
        materialize(other_counts),
    )


def _collect_frequent_pairs(counts: LinkCounts) -> pa.Table:
    """Collect at most `BROADCAST_PAIRS` non-identity pairs, choosing those whose counts have the greatest bit length."""
    bucketed = counts.others.withColumn("digits", F.length(F.bin("links")))
    bucket_sizes = dict(bucketed.groupBy("digits").count().collect())
    valid_cutoffs = [
        cutoff
        for cutoff in range(65)
        if sum(bucket_sizes.get(n_bits, 0) for n_bits in range(cutoff, 64))
        <= BROADCAST_PAIRS
    ]
    return (
        bucketed.where(col("digits") >= valid_cutoffs[0])
        .select("pair", "links")
        .toArrow()
    )


def _sum_document_links(
    batch: pa.RecordBatch, ids: VocabularyMapping, count_lookup: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Aggregate each document's links found in `count_lookup`, and list the remaining ones in `rare_pairs`."""
    identity_links, other_links = unpack_links(batch, ids)
    pair_idx = pc.index_in(
        other_links.ids,
        pa.array(count_lookup["pair"], pa.from_numpy_dtype(ids.pair_type)),
    )
    other_counts = (
        pa.array(count_lookup["links"]).take(pair_idx).fill_null(0).to_numpy()
    )
    n_best = count_sum = 0
    for links, counts, b_ids in (
        (
            identity_links,
            count_lookup["same"][identity_links.ids],
            ids.identity[identity_links.ids],
        ),
        (other_links, other_counts, other_links.ids % ids.n_b),
    ):
        n_best += np.diff(
            counts_to_offsets(counts == count_lookup["best"][b_ids])[links.offsets]
        )
        count_sum += np.diff(counts_to_offsets(counts)[links.offsets])
    is_rare = other_counts == 0
    rare_pairs = pa.ListArray.from_arrays(
        counts_to_offsets(is_rare)[other_links.offsets],
        other_links.ids[is_rare].astype(np.int64),
    )
    passthrough_columns = {
        name: batch[name]
        for name in batch.column_names
        if name not in _PACKED_LINK_COLUMNS
    }
    return pa.record_batch(
        {
            **passthrough_columns,
            "n_best": n_best,
            "count_sum": count_sum,
            "rare_pairs": rare_pairs,
        }
    )


def score_links(alignment: Alignment) -> DataFrame:
    """Replace each document's packed links with two metrics of how common they are across the corpus.

    A link's count is the corpus-wide frequency of its id pair. `count_sum` is the sum of those counts,
    and `n_best` is the number of links whose count is the maximum for their B id, including ties. Both
    are zero for documents without links. The alignment is computed once, and its other columns are preserved.
    """
    aligned_df, ids = alignment = alignment.with_rows(
        lambda df: materialize(df.drop(*StructType.fromDDL(_TOTALS_SCHEMA).names))
    )
    counts = count_links(alignment)
    max_counts = materialize(counts.best_partners().selectExpr("b_id", "links AS most"))
    frequent_pairs = _collect_frequent_pairs(counts)
    count_lookup = {
        name: frequent_pairs[name].to_numpy() for name in frequent_pairs.column_names
    }
    broadcast_lookup = aligned_df.sparkSession.sparkContext.broadcast(
        {
            **count_lookup,
            "same": counts.same,
            "best": _collect_as_vector(max_counts, ids.n_b),
        }
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _sum_document_links(batch, ids, broadcast_lookup.value)
            for batch in _slice_link_batches(batches)
        )

    passthrough_df = aligned_df.drop(*_PACKED_LINK_COLUMNS)
    partial_scores = materialize(
        aligned_df.mapInArrow(
            score_partition,
            StructType([*passthrough_df.schema, *StructType.fromDDL(_TOTALS_SCHEMA)]),
        )
    )
    rare_links = partial_scores.select(
        "doc_id", explode("rare_pairs").alias("pair")
    ).join(counts.others, "pair")
    rare_scores = rare_links.join(
        broadcast(max_counts), col("pair") % ids.n_b == col("b_id")
    ).groupBy("doc_id")
    rare_scores = rare_scores.agg(
        expr("count_if(links = most) AS rare_best"), F.sum("links").alias("rare_sum")
    )
    return partial_scores.join(rare_scores, "doc_id", "left").select(
        *passthrough_df.columns,
        expr("n_best + coalesce(rare_best, 0) AS n_best"),
        expr("count_sum + coalesce(rare_sum, 0) AS count_sum"),
    )
