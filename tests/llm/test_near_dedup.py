import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from certifeed.llm import hamming, near_dedup, queries
from certifeed.llm.near_dedup import (
    drop_near_duplicates,
    compute_minhashes,
    near_duplicate_groups,
    build_shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_sample_texts,
    create_dirty_documents,
)
from tests.support.brute_force import connected_components
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain_reading import group_by


def brute_force(texts: dict, size: int, min_jaccard_percent: int) -> list[tuple]:
    shingle_sets, postings = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= min_jaccard_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    groups = connected_components(set(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for group in groups
        for doc_id in group
    ]


def mutate_text(text: str, seed: int, edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    assert_rows(
        queries.near_duplicates(spark, sample_dir),
        brute_force(load_sample_texts(sample_dir), 3, 85),
    )


def test_handles_clusters_chains_threshold_ties_and_edge_case_rows(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(hamming, "BLOCK_NODES", 16)
    monkeypatch.setattr(hamming, "CROWD_NODES", 8)
    cluster = [
        mutate_text(random_text("crowd", 200), seed, edits=seed % 7)
        for seed in range(120)
    ]
    outliers = [mutate_text(text, seed=-1, edits=2) for text in cluster[6::7]]
    chain_words = random_text("chain", 300).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    threshold_texts = [
        random_text("tie", 4 + 40),
        random_text("tie", 4 + 50),
        random_text("miss", 4 + 39),
        random_text("miss", 4 + 49),
    ]
    short_texts = [
        "one two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    long_texts = [
        random_text("long", 30_000),
        random_text("long", 29_000),
        random_text("long", 15_000) + random_text("other", 15_000),
    ]
    shuffled_texts = (
        cluster + outliers + chain + threshold_texts + short_texts + long_texts
    )
    random.Random(0).shuffle(shuffled_texts)
    texts = dict(enumerate(shuffled_texts, start=-50))
    assert_rows(
        near_duplicate_groups(create_dirty_documents(spark, texts)),
        brute_force(texts, 5, 80),
    )


def test_dense_cluster_produces_about_one_tile_row_per_document(spark, monkeypatch):
    tile_row_counts = []
    original_confirm = near_dedup._confirm

    def spy_confirm(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_confirm(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", spy_confirm)
    docs_df = create_dirty_documents(
        spark,
        {
            seed: mutate_text(random_text("crowd", 300), seed, edits=1)
            for seed in range(3000)
        },
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_rows(
        deduplicated_df.select("doc_id")
    ) == [(0,)]
    assert sum(tile_row_counts) < 1.2 * 3000


@pytest.fixture
def tiled(monkeypatch) -> list[dict]:
    """Capture the rows passed to each `within_radius` call for signature comparison, grouped by tile."""
    calls = []

    def spy_within_radius(tiles_df, *args):
        calls.append(group_by(tiles_df.collect(), lambda row: row.tile))
        return hamming.within_radius(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "within_radius", spy_within_radius)
    return calls


def test_documents_sharing_only_boilerplate_are_not_compared(spark, tiled):
    boilerplate = random_text("footer", 4 + 80)
    texts = {seed: f"{random_text(seed, 30)} {boilerplate}" for seed in range(300)}
    # Add a near duplicate within the cluster, and texts whose unique words put them at and just below the threshold.
    texts |= {
        -1: f"Re: {texts[7]}",
        -2: boilerplate,
        **{-n: f"{random_text(-n, n)} {boilerplate}" for n in (20, 21)},
    }
    expected = brute_force(texts, 5, 80)
    assert_rows(near_duplicate_groups(documents(spark, texts)), expected)
    assert sorted(row[0] for row in expected if not row[3]) == [-2, 7]
    assert {
        row.node for rows in tiled[0].values() for row in rows if len(rows) > 1
    } <= {-1, 7, -2, -20}


def test_comparisons_scale_linearly_with_sparse_cluster_size(spark, tiled):
    footer = random_text("footer", 84)
    for n_pairs in (500, 2500):
        texts = {
            doc_id: f"{'Re: ' * (doc_id % 2)}{random_text(doc_id // 2, 30)} {footer}"
            for doc_id in range(2 * n_pairs)
        }
        groups_df = near_duplicate_groups(documents(spark, texts)).select(
            "doc_id", "component_id"
        )
        assert_rows(groups_df, [(doc_id, doc_id - doc_id % 2) for doc_id in texts])
    comparisons_small, comparisons_large = (
        sum(
            sum(row.left for row in rows) * sum(row.right for row in rows)
            for rows in rows_by_tile.values()
        )
        for rows_by_tile in tiled
    )
    assert (
        comparisons_large <= 6 * comparisons_small and comparisons_large < 10 * 5000
    ), (comparisons_small, comparisons_large)


def test_prefix_filter_has_no_false_negatives_across_set_sizes(spark, monkeypatch):
    monkeypatch.setattr(hamming, "CROWD_NODES", 1)
    rng = random.Random(3)
    words = random_text("pool", 14).split()
    texts = {
        doc_id: " ".join(rng.sample(words, rng.randint(3, 10))) for doc_id in range(250)
    }
    expected = brute_force(texts, 1, 80)
    assert 30 < sum(not is_kept for *_, is_kept in expected) < 200
    assert_rows(
        near_duplicate_groups(documents(spark, texts), shingle_words=1), expected
    )


@pytest.mark.parametrize(
    "layout", [hamming.Layout(4), hamming.Layout(3, symbols=8, bits=4, errors=2)]
)
def test_join_covers_each_pair_within_hamming_radius_once(spark, monkeypatch, layout):
    monkeypatch.setattr(hamming, "BLOCK_NODES", 8)
    rng = np.random.default_rng(0)
    symbols = np.repeat(
        rng.integers(1 << layout.bits, size=(10, layout.length)), 20, axis=0
    )
    symbols = np.where(
        rng.random(symbols.shape) < 0.25,
        rng.integers(1 << layout.bits, size=symbols.shape),
        symbols,
    )
    nodes_df = spark.createDataFrame(
        pa.table(
            {"node": range(200), "size": [1] * 200, "signature": layout.pack(symbols)}
        )
    )
    postings_df = hamming.build_shared_key_postings(nodes_df, layout)
    anchors_df = spark.createDataFrame([], "node long, anchor long")
    tile_rows = hamming.within_radius(
        hamming.build_covering_tiles(postings_df, nodes_df, anchors_df),
        nodes_df,
        layout,
    ).collect()
    pair_counts = Counter(
        pair
        for rows in group_by(tile_rows, lambda row: row.tile).values()
        for pair in {
            frozenset([a.node, b.node]) for a in rows if a.left for b in rows if b.right
        }
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if (symbols[a] != symbols[b]).sum() <= layout.radius
    ]
    assert len(expected_pairs) > 200 and all(
        pair_counts[frozenset(pair)] == 1 for pair in expected_pairs
    )


def test_rare_key_joins_only_one_block_of_large_group(spark, monkeypatch):
    monkeypatch.setattr(hamming, "BLOCK_NODES", 8)
    nodes_df = spark.range(800).selectExpr(
        "id AS node", "1L AS size", "id % 400 AS key"
    )
    anchors_df = nodes_df.where("node < 400").selectExpr("node", "0L AS anchor")
    tile_rows = hamming.build_covering_tiles(
        nodes_df.select("node", "key"), nodes_df.drop("key"), anchors_df
    ).collect()
    nodes_per_tile = [
        {row.node for row in rows}
        for rows in group_by(tile_rows, lambda row: row.tile).values()
    ]
    assert len(tile_rows) <= 3 * 400 and all(
        any({node, node + 400} <= tile_nodes for tile_nodes in nodes_per_tile)
        for node in range(400)
    )


def test_signature_distances_match_distribution_assumed_by_miss_rate():
    texts = [
        random_text(seed, n_words)
        for seed in range(1500)
        for n_words in (4 + 80, 4 + 100)
    ]
    layout = hamming.Layout.for_similarity(0.8, miss_rate=1e-5)
    symbols = layout.unpack(
        layout.pack(
            compute_minhashes(build_shingle_sets(pa.array(texts), 5), layout.length)
        )
    )
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * layout.length, rel=0.03)
    assert distances.var() == pytest.approx(0.2 * 0.8 * layout.length, rel=0.15)
    assert distances.max() <= layout.radius


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, {})).isEmpty()


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_workers_receive_texts_in_small_arrow_batches(spark, monkeypatch, operator):
    def capture_batch_sizes(texts_df, *_args):
        sizes_df = texts_df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )
        batch_sizes.extend(size for (size,) in sizes_df.collect())
        return texts_df.selectExpr("doc_id", "true AS kept")

    batch_sizes, original_conf = [], spark.conf.getAll
    monkeypatch.setattr(near_dedup, "_groups", capture_batch_sizes)
    operator(
        spark.range(2000, numPartitions=1).selectExpr(
            "id AS doc_id", "repeat('word ', 2000) AS text"
        )
    )
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 5 << 20
    assert spark.conf.getAll == original_conf
