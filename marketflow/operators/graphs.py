"""Connected components and shortest paths over edge tables of any depth."""

from collections import defaultdict, deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marketflow.operators.joins import lookup_join
from marketflow.sources.scratch import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge to another with the minimum node of its component.

    Takes (node, neighbour) and returns (node, component), excluding the minimum nodes themselves.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never add edges, and each iteration halves a long chain.
    """
    directed_edges = truncate_lineage(
        edges.filter("node != neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = truncate_lineage(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("neighbour", "component")


def _with_min_neighbour(rows: DataFrame, edges: DataFrame) -> DataFrame:
    return lookup_join(
        rows, edges.groupBy("node").agg(F.min("neighbour").alias("least")), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum. Edges run high to low."""
    reversed_edges = edges.selectExpr("neighbour AS node", "node AS greater")
    with_min = _with_min_neighbour(reversed_edges, edges)
    return with_min.selectExpr(
        "greater AS node", "coalesce(least, node) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges, edges)
        .selectExpr(
            "if(neighbour = least, node, neighbour) AS node", "least AS neighbour"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_leaf)"
    )
    degree_flags = nodes.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS crowded")
    )
    return degree_flags.filter("crowded").isEmpty()


def compute_hop_counts(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Compute the shortest path length from the root to each reachable node, per graph.

    Takes the `graph_key` columns, which identify each graph, and string columns `source` and
    `target`, where a null source is the root. Returns the `graph_key` columns, `node` and `hops`.
    Runs a linear-time breadth-first search per graph, so its distinct edges must fit in one task.
    """

    def run_bfs(graph: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for source, target in zip(
            graph["source"].to_pylist(), graph["target"].to_pylist()
        ):
            adjacency[source].append(target)
        hops, queue = {None: 0}, deque([None])
        while queue:
            source = queue.popleft()
            for target in adjacency[source]:
                if target not in hops:
                    hops[target] = hops[source] + 1
                    queue.append(target)
        key_cols = {name: pa.repeat(graph[name][0], len(hops)) for name in graph_key}
        result_cols = {
            "node": pa.array(list(hops), pa.string()),
            "hops": list(hops.values()),
        }
        return pa.table(key_cols | result_cols).slice(1)

    unique_edges = (
        edges.select(*graph_key, "source", "target")
        .filter("target IS NOT NULL")
        .distinct()
    )
    schema = unique_edges.selectExpr(
        *graph_key, "target AS node", "0L AS hops"
    ).schema.toNullable()
    return unique_edges.groupBy(*graph_key).applyInArrow(run_bfs, schema)
