"""Near-duplicate document clustering based on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets collapse into one node, so any number of copies costs one comparison.
2. A Hamming join on the nodes' MinHash signatures groups the candidates into tiles.
3. Each tile is verified against the full shingle sets and emits a spanning forest instead of all matching pairs.
4. The connected components of those forests are the near-duplicate groups.

Nodes that share a hot key are first verified against the core of their cluster. Those that match are not
compared with each other. Hot keys caused only by shared boilerplate are split by prefix filtering (Xiao
et al., 2008): two sets can only match if they share one of their rarest shingles, so those shingles replace
the hot keys. Both steps are exact and lose no matches.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from certifeed.llm.batches import (
    merged,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    sorted_distinct,
    iter_sorted_groups,
)
from certifeed.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    materialize_join_side,
    small_batches,
    select_texts,
    exclude_doc_ids,
)
from certifeed.llm.hamming import (
    Layout,
    build_covering_tiles,
    filter_hot_key_postings,
    find_unresolved_hot_keys,
    map_tiles,
    build_shared_key_postings,
    split_tile_sides,
    build_star_tiles,
    within_radius,
)
from certifeed.llm.words import mix64, hash_ngrams, tokenize_whitespace
from certifeed.operators.graph import connected_components
from certifeed.workspace import materialize, tidily

_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle forms a single one."""
    words = tokenize_whitespace(texts)
    shingles = mix64(hash_ngrams(words.hashes, shingle_words))
    shingle_sets = []
    for row, (start, n_words) in enumerate(
        zip(words.offsets.tolist(), words.counts.tolist())
    ):
        if n_words >= shingle_words:
            shingle_sets.append(
                sorted_distinct(shingles[start : start + n_words - shingle_words + 1])
            )
        else:
            shingle_sets.append(mix64(hash_ngrams(words.of(row), max(n_words, 1))))
    return shingle_sets


def compute_minhashes(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return each set's MinHash signature, with one value per permutation. An empty set gets zeros."""
    shingle_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64)
        for shingles in shingle_sets
    ]
    starts = counts_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
    values = np.concatenate(shingle_sets).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    return np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, layout: Layout
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "signature": layout.pack(
                    compute_minhashes(shingle_sets, layout.length)
                ),
            }
        )

    return materialize(
        map_texts(
            texts,
            sketch_batch,
            "doc_id long, size long, fingerprint binary, signature array<long>",
        )
    )


def _count_intersections(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying incidence matrices."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    set_indices = counts_to_segment_ids(
        [len(shingle_set) for shingle_set in shingle_sets]
    )[order][equals_prev | equals_next]
    column_indices = (
        np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1
    )

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = column_indices.max(initial=-1) + 1
    chunk_width = max(_MATRIX_CELLS // len(shingle_sets), 1)
    for chunk_start in range(0, n_columns, chunk_width):
        chunk = slice(
            *np.searchsorted(column_indices, [chunk_start, chunk_start + chunk_width])
        )
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_width, n_columns - chunk_start)), np.float32
        )
        incidence[set_indices[chunk], column_indices[chunk] - chunk_start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the smallest row index in its connected component."""
    adjacency = adjacency | adjacency.T | np.eye(len(adjacency), dtype=bool)
    roots = None
    next_roots = np.arange(len(adjacency))
    while not np.array_equal(roots, next_roots):
        roots = next_roots
        next_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        next_roots = next_roots[next_roots]
    return roots


def _confirm(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Verify each tile by exact Jaccard similarity and link each node `src` to its component root `dst` in that tile."""

    def build_spanning_forest(tile: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets, (left, right) = build_shingle_sets(
            tile["text"], shingle_words
        ), split_tile_sides(tile)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = _count_intersections(shingle_sets, left, right)
        union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[left[:, None], right] = (
            threshold.denominator * intersection_sizes
            >= threshold.numerator * union_sizes
        )
        nodes = tile["node"].to_numpy()
        roots = nodes[_find_component_roots(adjacency)]
        return pa.record_batch(
            {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
        )

    tiles = materialize_join_side(tiles)
    if tiles.isEmpty():
        return texts.selectExpr("doc_id AS src", "doc_id AS dst").limit(0)
    tiles_with_text = texts.withColumnRenamed("doc_id", "node").join(tiles, "node")
    return materialize(
        map_tiles(tiles_with_text, build_spanning_forest, "src long, dst long")
    )


def _build_prefix_postings(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Index each text by its prefix: the shingles that could be the rarest one it shares with a matching text.

    The whole intersection then lies in the suffix, which is that shingle and the more frequent ones. The suffix must
    therefore be large enough to reach the threshold at all, and also against the smallest set containing the shingle.

    The inverted index is built in blocks, so a shingle is shuffled once per block instead of once per text.
    """

    def build_inverted_index(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        shingles = np.concatenate(shingle_sets).view(np.int64)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        order = np.argsort(shingles)
        (keys, starts), rows = (
            np.unique(shingles[order], return_index=True),
            counts_to_segment_ids(sizes)[order],
        )
        postings = pa.StructArray.from_arrays(
            [batch["doc_id"].take(rows), sizes[rows]], ["node", "size"]
        )
        return pa.record_batch(
            {
                "block": pa.repeat(batch["doc_id"][0], len(keys)),
                "key": keys,
                "holders": pa.ListArray.from_arrays(
                    np.append(starts, len(rows)), postings
                ),
                "held": np.diff(starts, append=len(rows)),
                "least": np.minimum.reduceat(sizes[rows], starts),
            }
        )

    def apply_prefix_filter(block: pa.RecordBatch) -> pa.RecordBatch:
        """Keep postings with a large enough suffix. The block's shared shingles must be sorted by descending frequency."""
        nodes, sizes = (
            column.to_numpy() for column in block["holders"].flatten().flatten()
        )
        shingle_indices = counts_to_segment_ids(
            block["holders"].value_lengths().to_numpy()
        )
        suffix_sizes = np.empty_like(nodes)
        shared_counts = np.unique(nodes, return_counts=True)[1]
        suffix_sizes[np.argsort(nodes, kind="stable")] = concat_ranges(
            np.ones_like(shared_counts), shared_counts
        )
        (num, denom), min_sizes = (
            threshold.as_integer_ratio(),
            block["smallest"].to_numpy()[shingle_indices],
        )
        in_prefix = (denom * suffix_sizes >= num * sizes) & (
            (denom + num) * suffix_sizes >= num * (sizes + min_sizes)
        )
        return pa.record_batch(
            {
                "key": block["key"].take(shingle_indices[in_prefix]),
                "node": nodes[in_prefix],
            }
        )

    schema = "block long, key long, holders array<struct<node: long, size: long>>, held long, least long"
    inverted_index = materialize(map_texts(texts, build_inverted_index, schema))
    shingle_stats = inverted_index.groupBy("key").agg(
        F.sum("held").alias("count"), F.min("least").alias("smallest")
    )
    shared_shingles = inverted_index.drop("held", "least").join(
        materialize_join_side(shingle_stats.where("count > 1")), "key"
    )
    return (
        shared_shingles.repartitionByRange("block")
        .sortWithinPartitions("block", desc("count"), "key")
        .mapInArrow(
            lambda batches: merged(
                map(apply_prefix_filter, iter_sorted_groups(batches, "block"))
            ),
            "key long, node long",
        )
    )


def _find_similarity_edges(
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    layout: Layout,
) -> DataFrame:
    """Return enough edges to preserve the connected components of the full similarity graph."""
    postings = build_shared_key_postings(nodes, layout)
    hot_postings = filter_hot_key_postings(postings)
    star_edges = _confirm(
        build_star_tiles(hot_postings, nodes), texts, shingle_words, threshold
    )
    endpoints = star_edges.selectExpr("explode(array(src, dst)) AS node", "dst")
    anchors = materialize_join_side(
        endpoints.groupBy("node").agg(F.min("dst").alias("anchor"))
    )

    unresolved_keys = materialize_join_side(
        find_unresolved_hot_keys(hot_postings, anchors)
    )
    hot_doc_ids = materialize_join_side(
        hot_postings.join(unresolved_keys, "key")
        .selectExpr("node AS doc_id")
        .distinct()
    )
    prefix_postings = _build_prefix_postings(
        texts.join(hot_doc_ids, "doc_id", "left_semi"), shingle_words, threshold
    )
    # Prefix postings cover pairs of nodes under unresolved hot keys. A key is still required if any other node has it.
    required_keys = materialize_join_side(
        postings.join(hot_doc_ids.toDF("node"), "node", "left_anti")
        .select("key")
        .distinct()
    )
    postings = materialize(
        postings.join(required_keys, "key").unionByName(prefix_postings)
    )

    tiles = within_radius(build_covering_tiles(postings, nodes, anchors), nodes, layout)
    return star_edges.union(_confirm(tiles, texts, shingle_words, threshold))


def _label_connected_components(links: DataFrame) -> DataFrame:
    labels = connected_components(links)
    min_nodes = materialize_join_side(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return labels.join(min_nodes, "component").select("node", "smallest")


@tidily
def _groups(
    texts: DataFrame, shingle_words: int, similarity: float, miss_rate: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the similarity must be above 0 and at most 1"
        )
    layout = Layout.for_similarity(similarity, miss_rate)
    threshold = Fraction(similarity).limit_denominator()
    sketches = _compute_sketches(texts, shingle_words, layout)
    by_fingerprint = sketches.where("size > 0").groupBy(
        "fingerprint", "size", "signature"
    )
    nodes = materialize(by_fingerprint.agg(F.min("doc_id").alias("node")))
    links = _find_similarity_edges(
        nodes.drop("fingerprint"), texts, shingle_words, threshold, layout
    )

    labelled_nodes = nodes.join(_label_connected_components(links), "node", "left")
    labels = materialize_join_side(
        labelled_nodes.selectExpr("fingerprint", "coalesce(smallest, node) AS label"),
        16,
    )
    labelled_docs = sketches.join(labels, "fingerprint", "left")
    return labelled_docs.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(label, doc_id) AS component_id"
    ).withColumn("kept", col("doc_id") == col("component_id"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Cluster near-duplicates and return `n_shingles`, `component_id` and a `kept` flag for each `doc_id`.

    The full text is split on ASCII whitespace, with A-Z lowercased. Two documents match if their Jaccard
    similarity is greater than or equal to `similarity`. Each component is identified by its smallest
    `doc_id`, which is the document kept. There are no false positives. The false negative probability is
    at most `miss_rate` at the threshold, and far lower for more similar pairs.

    Texts that are null or have no words never match. Rows with a null `doc_id` are dropped, and duplicate ids
    resolve to the greatest text in sort order. Other columns are ignored. Empty input gives empty output.
    """
    with small_batches(docs.sparkSession):
        return _groups(
            deduplicate_by_id(select_texts(docs)), shingle_words, similarity, miss_rate
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` flags as `kept`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    with small_batches(docs.sparkSession):
        return exclude_doc_ids(
            docs,
            _groups(select_texts(docs), shingle_words, similarity, miss_rate).where(
                "NOT kept"
            ),
        )
