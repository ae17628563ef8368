import random
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from certifeed import workspace
from certifeed.operators import graph
from tests.support.brute_force import connected_components, shortest_distances
from tests.support.compare import assert_rows, executed_plan, collect_rows
from tests.support.plain_reading import group_by


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPHS = {
    "sparse": random_edges(1, 120, 130),
    "dense": random_edges(2, 25, 90),
    "star": [(node, 1) for node in range(2, 90)] + [(1, 0), (1, 1), (95, 96), (96, 95)],
    "ladder": [(node, node - step) for node in range(2, 16) for step in (1, 2)],
}
CHAIN = [(node + 1, node) for node in range(300)]


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint").coalesce(2)


def successors(edges) -> dict:
    return {
        node: [edge[1] for edge in outgoing]
        for node, outgoing in group_by(edges, lambda edge: edge[0]).items()
    }


def check_paths(spark, edges):
    adj = successors(edges)
    expected = [
        (src, dst, hops)
        for src in adj
        for dst, hops in shortest_distances(src, adj).items()
        if hops
    ]
    assert_rows(graph.shortest_paths(create_edges_df(spark, edges)), expected)


def check_nearest(spark, edges, targets):
    edges = [edge for edge in edges if edge[0] not in targets]
    adj = successors(edges)
    edges_df = create_edges_df(spark, edges)
    reachable = {
        src: [
            (hops, dst)
            for dst, hops in shortest_distances(src, adj).items()
            if dst in targets
        ]
        for src in adj
    }
    expected = [
        (src, *min(candidates)[::-1])
        for src, candidates in reachable.items()
        if candidates
    ]
    assert_rows(
        graph.nearest_targets(
            edges_df.withColumn("arrives", edges_df.dst.isin(targets))
        ),
        expected,
    )


@pytest.mark.parametrize("name", [*GRAPHS, "chain"])
def test_connected_components(spark, as_if_large, name):
    edges = GRAPHS.get(name, CHAIN)
    components = group_by(
        collect_rows(graph.connected_components(create_edges_df(spark, edges))),
        lambda row: row[1],
    )
    expected = [
        sorted(group)
        for group in connected_components(
            {node for edge in edges for node in edge}, edges
        )
        if len(group) > 1
    ]
    assert sorted(
        sorted(row[0] for row in rows) for rows in components.values()
    ) == sorted(expected)
    assert all((label, label) in rows for label, rows in components.items())


@pytest.mark.parametrize("name", GRAPHS)
def test_shortest_paths(spark, name):
    check_paths(spark, GRAPHS[name])


@pytest.mark.parametrize("name", GRAPHS)
def test_nearest_targets(spark, name):
    check_nearest(spark, GRAPHS[name], {0, 20, 21, 40, 60, 80})


def test_long_chain_converges_in_few_iterations(spark):
    with (
        patch.object(graph, "_new_paths", wraps=graph._new_paths) as new_paths_spy,
        patch.object(
            graph, "_shortest_routes", wraps=graph._shortest_routes
        ) as shortest_routes_spy,
    ):
        check_paths(spark, CHAIN)
        check_nearest(spark, CHAIN, {0})
    assert 0 < new_paths_spy.call_count + shortest_routes_spy.call_count <= 20


def test_join_does_not_shuffle_bucketed_table(spark, as_if_large):
    with workspace.bucketed_table(spark, "src", "dst") as append:
        append(create_edges_df(spark, CHAIN[:100]))
        new_df = create_edges_df(spark, CHAIN).join(
            append(create_edges_df(spark, CHAIN[100:200])), ["src", "dst"], "left_anti"
        )
        assert executed_plan(new_df).count("Exchange") == 1
        assert_rows(new_df, CHAIN[200:])


@pytest.mark.parametrize(
    "operator",
    [graph.connected_components, graph.shortest_paths, graph.nearest_targets],
)
def test_unreferenced_intermediate_tables_are_deleted(spark, as_if_large, operator):
    df = create_edges_df(spark, CHAIN[:6])
    with workspace.temporary_tables(spark):
        result_df = operator(
            df.withColumn("arrives", df.dst == 0)
            if operator is graph.nearest_targets
            else df
        )
        remaining_files = Path(
            urlparse(workspace.get_working_folder(spark)).path
        ).rglob("part-*")
        assert set(remaining_files) == {
            Path(urlparse(file).path) for file in result_df.inputFiles()
        }
