"""A multi-index Hamming join over b-bit MinHash signatures (Norouzi, Punjani and Fleet, 2012).

Each signature is split into chunks. If two signatures differ in at most `radius` symbols, then by the
pigeonhole principle one of their chunks differs in at most `errors`. Each chunk is indexed once per
combination of `errors` masked symbols, so the two are guaranteed to share a key.

The index is shuffled once to produce *postings*: (`node`, `key`) rows for each shared key. Candidate
pairs are never materialized. Signatures that share keys are grouped, groups are split into blocks, and
a tile holds the two blocks that one task compares. A tile table has one row per `tile` and `node`, with
flags indicating whether the node is on the tile's `left` side, `right` side or both.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from certifeed.llm.batches import merged, iter_sorted_groups
from certifeed.llm.corpus import materialize_join_side
from certifeed.operators.dedupe import top_n_per_key
from certifeed.operators.skew import get_shuffle_partitions
from certifeed.workspace import materialize

# Target node count and total node `size` per block.
BLOCK_NODES = 256
BLOCK_SIZE = 1 << 19
# A key shared by more nodes than this is a hot key, too expensive for a naive all-pairs comparison.
CROWD_NODES = 32
# Number of most central nodes that form a hot-key group's core. All other nodes are compared with it first.
CORE_NODES = 8
_MAX_CHUNKS = 256


@dataclass(frozen=True)
class Layout:
    """Signature layout: `chunks` 64-bit integers, each holding `symbols` symbols of `bits` bits."""

    chunks: int
    symbols: int = 5
    bits: int = 12
    errors: int = 1

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Layout":
        """Return the shortest layout whose false negative rate at `similarity` is at most `miss_rate`."""
        for errors in (1, 2, 3):
            for chunks in range(1, _MAX_CHUNKS):
                if (layout := cls(chunks, errors=errors)).miss_rate(
                    similarity
                ) <= miss_rate:
                    return layout
        raise ValueError(f"a similarity of {similarity} is too low to index")

    @property
    def length(self) -> int:
        return self.chunks * self.symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Bound the probability that two sets with this Jaccard similarity have a Hamming distance above the radius."""
        probabilities = np.ones(1)
        for _ in range(self.length):
            probabilities = np.convolve(probabilities, [similarity, 1 - similarity])
        return math.fsum(probabilities[self.radius + 1 :])

    def masks(self) -> list[int]:
        """Return every bitmask that clears `errors` symbols of a chunk."""
        symbol_masks = [
            ((1 << self.bits) - 1) << self.bits * position
            for position in range(self.symbols)
        ]
        return [
            sum(subset)
            for subset in combinations(symbol_masks, self.symbols - self.errors)
        ]

    def pack(self, minhashes: np.ndarray) -> pa.Array:
        """Pack each row of `length` MinHash values into a signature, keeping the lowest bits of each value."""
        symbols = (
            minhashes.astype(np.int64).reshape(-1, self.symbols) & (1 << self.bits) - 1
        )
        chunks = (symbols << self.bits * np.arange(self.symbols)).sum(axis=1)
        return pa.FixedSizeListArray.from_arrays(chunks, self.chunks).cast(
            pa.list_(pa.int64())
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        symbols = signatures.flatten().to_numpy()[:, None] >> self.bits * np.arange(
            self.symbols
        )
        symbol_mask = (1 << self.bits) - 1
        return (
            (symbols & symbol_mask)
            .astype(np.min_scalar_type(symbol_mask))
            .reshape(-1, self.length)
        )


def _filter_repeated_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep sorted rows with a repeated key, plus boundary rows whose key may repeat in another batch."""
    for batch in filter(len, batches):
        same_key = np.diff(batch["key"].to_numpy()) == 0
        yield batch.filter(np.append(True, same_key) | np.append(same_key, True))


def build_shared_key_postings(nodes: DataFrame, layout: Layout) -> DataFrame:
    """Index each node's `signature` and return the postings. Range partitioning spreads hot keys across tasks."""
    n_partitions = get_shuffle_partitions(nodes)
    chunks = nodes.repartition(n_partitions, "node").select(
        "node", posexplode("signature").alias("place", "chunk")
    )
    masked = chunks.withColumn("mask", explode(lit(layout.masks())))
    index = masked.selectExpr("node", "xxhash64(place, mask, chunk & mask) AS key")
    sorted_index = index.repartitionByRange(
        n_partitions, "key", "node"
    ).sortWithinPartitions("key")
    return materialize(sorted_index.mapInArrow(_filter_repeated_keys, index.schema))


def filter_hot_key_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of hot keys and add each key's node `count`."""
    hot_keys = postings.groupBy("key").count().where(col("count") > CROWD_NODES)
    return materialize(postings.join(materialize_join_side(hot_keys), "key"))


def _assign_hubs(postings: DataFrame, priority: Column) -> DataFrame:
    """Assign each node a hub (`home`): the highest-`priority` node it shares a key with, including itself."""
    hubs = materialize_join_side(
        postings.groupBy("key").agg(F.max(struct(priority, "node")).alias("hub"))
    )
    return postings.join(hubs, "key").groupBy("node").agg(expr("max(hub).node AS home"))


def _count_blocks(nodes_per_block: int) -> Column:
    return ceil(
        greatest(count("*") / nodes_per_block, F.sum("size") / BLOCK_SIZE)
    ).alias("blocks")


def build_star_tiles(hot_postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build tiles that pair each node from `filter_hot_key_postings` with the few core nodes of its hub.

    A node's centrality is the sum of its keys' node counts. In a cluster of near-duplicates, a node that is
    close to any other member is almost always close to one of the most central.
    """
    centrality = materialize_join_side(
        hot_postings.groupBy("node").agg(F.sum("count").alias("centrality"))
    )
    node_hubs = _assign_hubs(hot_postings.join(centrality, "node"), col("centrality"))
    members = materialize(
        node_hubs.join(centrality, "node").join(nodes.select("node", "size"), "node")
    )
    central_nodes = top_n_per_key(
        members, ["home"], [desc("centrality"), "node"], CORE_NODES
    )
    core = materialize_join_side(
        central_nodes.where(f"place = 1 OR place * size <= {BLOCK_SIZE}").select(
            "home", "node"
        )
    )
    block_counts = materialize_join_side(
        members.groupBy("home").agg(_count_blocks(CORE_NODES**2))
    )
    replicated_core = core.join(block_counts, "home").selectExpr(
        "home", "node", "explode(sequence(0, blocks - 1)) block", "true left"
    )
    non_core = members.join(core, ["home", "node"], "left_anti").join(
        block_counts, "home"
    )
    return replicated_core.union(
        non_core.selectExpr("home", "node", "pmod(xxhash64(node), blocks)", "false")
    ).selectExpr("xxhash64(home, block) AS tile", "node", "left", "true AS right")


def find_unresolved_hot_keys(
    hot_postings: DataFrame, resolved_nodes: DataFrame
) -> DataFrame:
    """Return each `key` that is still hot after excluding its largest group of resolved nodes sharing an `anchor`."""
    group_sizes = (
        hot_postings.join(resolved_nodes, "node", "left")
        .groupBy("key", "anchor")
        .agg(count("*").alias("holders"))
    )
    n_remaining = expr("sum(holders) - max(if(anchor IS NULL, 0, holders)) AS others")
    return (
        group_sizes.groupBy("key")
        .agg(n_remaining)
        .where(col("others") > CROWD_NODES)
        .select("key")
    )


def build_covering_tiles(
    postings: DataFrame, nodes: DataFrame, resolved_nodes: DataFrame
) -> DataFrame:
    """Assign every pair of nodes that share a key to one tile, regardless of how many keys they share.

    Resolved nodes with the same `anchor` are already in one cluster and need no comparison. If only a few nodes
    of a large group have a key, the key's other nodes are paired only with the blocks containing those few.
    """
    members = (
        _assign_hubs(postings, xxhash64("node"))
        .join(nodes, "node")
        .join(resolved_nodes, "node", "left")
    )
    group_expr = (
        "struct(coalesce(anchor, home) AS home, anchor IS NOT NULL AS settled) AS own"
    )
    node_groups = materialize(members.selectExpr("node", "size", group_expr))
    block_counts = materialize_join_side(
        node_groups.groupBy("own").agg(_count_blocks(BLOCK_NODES))
    )
    node_blocks = node_groups.join(block_counts, "own").selectExpr(
        "node", "own", "blocks", "pmod(xxhash64(node), blocks) AS block"
    )
    block_postings = postings.join(materialize_join_side(node_blocks, 32), "node")

    targets = block_postings.selectExpr(
        "key", "own AS other", "blocks AS other_blocks", "block AS host_block"
    )
    key_group_counts = materialize_join_side(
        targets.groupBy("key", "other", "other_blocks").count(), 32
    )
    sparse_targets = targets.where("other_blocks > 1").join(
        key_group_counts.where("count < other_blocks"), ["key", "other"]
    )
    sparse_blocks = materialize_join_side(
        sparse_targets.select("key", "other", "host_block").distinct(), 32
    )
    candidates = (
        block_postings.join(key_group_counts, "key")
        .where("own != other OR NOT own.settled")
        .join(sparse_blocks, ["key", "other"], "left")
    )
    target_block = expr(
        "explode(if(host_block IS NULL, sequence(0, other_blocks - 1), array(host_block)))"
    )
    node_targets = (
        candidates.drop("key", "count")
        .distinct()
        .withColumn("host_block", target_block)
        .distinct()
    )
    block_pairs = node_targets.selectExpr(
        "node",
        "struct(own AS nodes, block) AS a",
        "struct(other AS nodes, host_block AS block) AS b",
    )
    return block_pairs.selectExpr(
        "xxhash64(least(a, b), greatest(a, b)) AS tile",
        "node",
        "a <= b AS left",
        "a >= b AS right",
    )


def map_tiles(
    tiles: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `transform` to each tile, with left-side rows sorted first. Range partitioning balances the rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merged(
            transform(tile)
            for tile in iter_sorted_groups(batches, "tile")
            if len(tile) > 1
        )

    partitioned = materialize(tiles).repartitionByRange("tile")
    return partitioned.sortWithinPartitions("tile", desc("left"), "node").mapInArrow(
        process_partition, schema
    )


def split_tile_sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right nodes."""
    return tuple(
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("left", "right")
    )


def within_radius(tiles: DataFrame, nodes: DataFrame, layout: Layout) -> DataFrame:
    """Filter each tile to the nodes within the Hamming radius of a node on the opposite side."""

    def prune_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        symbols, (left, right) = layout.unpack(tile["signature"]), split_tile_sides(
            tile
        )
        distances = (symbols[left, None] != symbols[right]).sum(axis=2, dtype=np.uint16)
        is_match = (distances <= layout.radius) & (left[:, None] != right)
        return tile.select(columns).take(
            np.union1d(left[is_match.any(axis=1)], right[is_match.any(axis=0)])
        )

    columns = ["tile", "node", "left", "right"]
    with_signatures = tiles.join(nodes.select("node", "signature"), "node")
    return map_tiles(
        with_signatures, prune_tile, "tile long, node long, left boolean, right boolean"
    )
