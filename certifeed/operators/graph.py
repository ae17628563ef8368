"""Connected components, shortest paths and nearest targets over an edge table of `src` and `dst`.

None of these limits path length, and all take a logarithmic number of iterations on a chain.
Each iteration is materialized, so query plans stay short and a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from certifeed.operators.columns import union_all
from certifeed.operators.skew import skew_join, skew_join_both
from certifeed.workspace import (
    bucketed_table,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    passes,
    tidily,
)

# A star graph collapses in two iterations with a fixed seed, but a chain only shrinks quickly with reseeding.
_PASSES_PER_SEED = 3

# A route this long must contain a cycle. Dropping it prevents overflow when its hop count doubles.
_MAX_HOPS = 2**31 - 1


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a representative (`leader`): the node with the smallest hash among itself and its neighbours."""
    adjacency = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
    candidates = [
        f"struct(xxhash64({seed}, {column}) AS priority, {column} AS leader)"
        for column in ("node", "other")
    ]
    return adjacency.groupBy("node").agg(
        expr(f"min(least({', '.join(candidates)})).leader AS leader")
    )


def _relabel_nodes(
    rows: DataFrame, representatives: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in `columns` with their representatives, leaving unmapped nodes unchanged.

    Replacement is deferred until after the last join, so the rows of a high-degree node stay distinct and can be salted.
    """
    joined = rows
    for column in columns:
        joined = skew_join(
            joined, representatives.toDF(column, f"_{column}_leader"), [column], "left"
        )
    replacements = {column: coalesce(f"_{column}_leader", column) for column in columns}
    return joined.withColumns(replacements).select(*rows.columns)


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


@tidily
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into a
    neighbour, until no edges remain. New random priorities shrink any graph by a constant factor on average.
    """
    levels, edge_count = [], None
    with passes(edges.sparkSession) as next_pass:
        with next_pass():
            edges = materialize(_to_undirected_edges(edges))
        while edge_count != 0:
            levels.append(
                materialize(
                    _choose_representatives(edges, seed=len(levels) // _PASSES_PER_SEED)
                )
            )
            with next_pass():
                edges, edge_count = materialize_with_count(
                    _to_undirected_edges(
                        _relabel_nodes(edges, levels[-1], "src", "dst")
                    )
                )
    labels = levels.pop()
    while levels:
        labels = _relabel_nodes(levels.pop(), labels, "leader")
        labels = materialize(labels) if levels else labels
    return labels.toDF("node", "component")


@tidily
def _new_paths(
    frontier: DataFrame, onward: DataFrame, known: DataFrame, depth: int
) -> DataFrame:
    extended = skew_join_both(frontier, onward, ["via"]).where("src != dst")
    shortest = extended.groupBy("src", "dst").agg((F.min("hops") + depth).alias("hops"))
    return shortest.join(known, ["src", "dst"], "left_anti")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` for every pair of distinct nodes `src` and `dst` connected by a directed path.

    Once all pairs up to distance d are known, those at exactly d are extended by known paths of up to
    `stride` hops. The stride stays at one while the frontier grows, to avoid self-joining dense
    regions, and doubles otherwise, to traverse long chains quickly.
    """
    direct_paths, frontier_size = materialize_with_count(
        edges.where("src != dst").distinct().withColumn("hops", lit(1))
    )
    path_batches, depth, stride = [direct_paths], 1, 1
    # Bucket the known pairs so that each is shuffled once rather than in every later iteration.
    with bucketed_table(edges.sparkSession, "src", "dst") as append_known_pairs:
        while frontier_size:
            known_pairs = append_known_pairs(path_batches[-1].drop("hops"))
            frontier = (
                path_batches[-1]
                .where(col("hops") == depth)
                .selectExpr("src", "dst AS via")
            )
            extensions = (
                union_all(path_batches)
                .where(col("hops") <= stride)
                .withColumnRenamed("src", "via")
            )
            path_batches.append(_new_paths(frontier, extensions, known_pairs, depth))
            depth += stride
            previous_size, frontier_size = (
                frontier_size,
                path_batches[-1].where(col("hops") == depth).count(),
            )
            stride = 1 if frontier_size > previous_size else min(2 * stride, depth)
    return union_all(path_batches)


def _shortest_routes(routes: DataFrame) -> DataFrame:
    """Keep each node's shortest route to any target, and its shortest open route to each non-target node.

    Ties go to the existing route, so a route still marked `fresh` is an improvement.
    """
    grouped = routes.groupBy("src", "arrives", expr("if(arrives, NULL, dst) AS via"))
    return grouped.agg(expr("min(struct(hops, dst, fresh)) AS best")).select(
        "src", "arrives", "best.*"
    )


def _extend_paths(routes: DataFrame) -> DataFrame:
    """Extend each open route (one that has not reached a target) with the best route from its `dst` to a target.

    The open route itself is dropped if `dst` has no open routes, extended if it has exactly one, and kept otherwise.
    """
    node_summaries = routes.groupBy("src").agg(
        expr("min(struct(hops, dst)) FILTER (WHERE arrives) AS best"),
        expr("min(struct(hops, dst)) FILTER (WHERE NOT arrives) AS way_on"),
        expr("count_if(NOT arrives) AS ways_on"),
    )
    extensions_sql = """inline(array(
        struct(best.dst AS dst, hops + best.hops AS hops, true AS arrives),
        CASE WHEN ways_on = 1 THEN struct(way_on.dst AS dst, hops + way_on.hops AS hops, false AS arrives)
             WHEN ways_on > 1 THEN struct(dst, hops, false AS arrives) END))"""
    joined = skew_join(
        routes.where("NOT arrives"),
        node_summaries.withColumnRenamed("src", "dst"),
        ["dst"],
    )
    return joined.selectExpr("src", extensions_sql, "true AS fresh").where(
        f"src != dst AND hops <= {_MAX_HOPS}"
    )


def nearest_targets(edges: DataFrame) -> DataFrame:
    """Return the nearest `target` and its `hops` for each `src` that can reach one. Ties go to the smallest target.

    The boolean `arrives` marks the edges that end at a target. Targets must have no outgoing edges.

    Uses Bellman-Ford with pointer jumping, stopping at the first iteration that improves no node's best route.
    """
    routes = edges.where("src != dst").selectExpr(
        "src", "dst", "1L AS hops", "arrives", "true AS fresh"
    )
    metric_exprs = {
        "improved": expr("count_if(arrives AND fresh)"),
        "open": expr("count_if(NOT arrives)"),
    }
    with passes(edges.sparkSession) as next_pass:
        with next_pass():
            routes, metrics = materialize_with_metrics(
                _shortest_routes(routes), **metric_exprs
            )
        while metrics["improved"] and metrics["open"]:
            with next_pass():
                completed = routes.where("arrives").withColumn("fresh", lit(False))
                candidates = _extend_paths(routes).unionByName(completed)
                routes, metrics = materialize_with_metrics(
                    _shortest_routes(candidates), **metric_exprs
                )
        return materialize(
            routes.where("arrives").selectExpr(
                "src", "dst AS target", "int(hops) AS hops"
            )
        )
