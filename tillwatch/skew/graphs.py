"""Connected components and shortest distances for graphs with high-degree nodes and arbitrarily long chains.

A graph is represented as membership rows of a ``link`` (hyperedge) and a ``node``, where all nodes of
a link are neighbours. Links are never expanded into all node pairs, so no intermediate result is larger
than the input. Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after executor loss to one iteration.
"""

import heapq
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.runtime.workspace import new_scratch_path, materialize, saved_and_counted
from tillwatch.schemas import LONG, TEXT, build_schema
from tillwatch.skew.hot_keys import HotKeys, hot_rows, salted_join
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups

DISTANCE = build_schema(node=TEXT, source=TEXT, hops=LONG)

# Maximum number of single-hop BFS iterations. Only long chains remain after that, and those are searched in blocks.
LAYERED_HOPS = 12

# The block search uses a bipartite graph of links and nodes, distinguished by a prefix. One hop is two steps.
_LINK, _NODE = "l", "n"
_LABEL = build_schema(vertex=TEXT, steps=LONG, source=TEXT)


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Pair each link's minimum node, ``least``, with every other distinct node in that link."""
    groups = OrderedGroups.of(memberships.select("link", "node"), ["link"], ["node"])
    windowed_df = groups.before_each_row(
        least=PrecedingAggregate.min("node"), previous=PrecedingAggregate.max("node")
    )
    return windowed_df.where(F.col("previous") < F.col("node")).select(
        "link", "node", "least"
    )


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's minimum node."""
    labels = find_min_reachable_nodes(
        materialize(
            build_star_edges(memberships).select("node", "least").toDF("high", "low")
        )
    )
    return labels.union(labels.select("least", "least").distinct()).toDF(
        "node", "component"
    )


def find_min_reachable_nodes(ties: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum reachable node, ``least``.

    ``ties`` holds materialized edges from a ``high`` node to a ``low`` node. The minimum node of each component is
    omitted from the result. In every iteration, each node takes its minimum neighbour as its parent. The edge to the
    parent is redirected to the grandparent, which halves long chains, and every other edge is redirected to the parents
    of its endpoints. See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
    """
    endpoints = F.expr("if(low = parent, high, parent)"), F.coalesce("above", "low")
    high = F.greatest(*endpoints)
    low = F.least(*endpoints)
    updates = {
        "high": high,
        "low": low,
        "moved": (high != F.col("high")) | (low != F.col("low")),
    }
    ties = ties.withColumn("origin", F.hash("high", "low"))
    changed = True
    while changed:
        parents = materialize(ties.groupBy("high").agg(F.min("low").alias("parent")))
        joined_df = salted_join(ties, parents, ["high"], spread_by="origin")
        joined_df = HotKeys(ties, ["low"]).join(
            joined_df, parents.toDF("low", "above"), spread_by="origin", how="left"
        )
        updated_edges = (
            joined_df.where(high != low).withColumns(updates).drop("parent", "above")
        )
        ties, changed = saved_and_counted(updated_edges, F.col("moved"))
    return parents.toDF("node", "least")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its nearest ``source`` and the distance in ``hops``.

    Ties are broken by the smallest source. Runs a multi-source breadth-first search with one iteration per hop.
    Long chains would need many iterations for only a few nodes, so the remaining graph is partitioned into
    connected blocks, each of which is traversed in a single iteration.
    """
    spark = memberships.sparkSession
    base_path = new_scratch_path(spark, "search")
    endpoints = F.explode(F.array("node", "least")).alias("node")
    graph = _Graph(build_star_edges(memberships).select("link", endpoints).distinct())
    layer = sources.select("node").distinct().withColumn("source", F.col("node"))
    previous_frontier = layer.limit(0)
    for hops in count():
        frontier, frontier_size = saved_and_counted(
            layer, path=f"{base_path}/hops={hops}"
        )
        if not frontier_size or hops == LAYERED_HOPS:
            break
        # The graph is undirected, so a neighbour of the frontier is unvisited unless it is in the last two layers.
        layer = graph.neighbours(frontier).join(
            frontier.union(previous_frontier), "node", "left_anti"
        )
        previous_frontier = frontier
    visited = spark.read.schema(DISTANCE).parquet(base_path).where(F.col("hops") < hops)
    if not frontier_size:
        return visited
    return visited.unionByName(
        _search_by_blocks(
            _partition_into_blocks(graph.without(visited), frontier), frontier, hops
        )
    )


class _Graph:
    """Materialized memberships, with hot node and link keys detected once and reused across iterations."""

    def __init__(self, memberships: DataFrame):
        self._members = materialize(memberships.select("link", "node"))
        self._hubs = HotKeys(self._members, ["node"])
        self._crowded_links = HotKeys(self._members, ["link"])

    def neighbours(self, frontier: DataFrame) -> DataFrame:
        """Return the nodes that share a link with the frontier, each with the minimum ``source`` that reaches it."""
        min_source = F.min("source").alias("source")
        reached_links = (
            self._hubs.join(self._members, frontier, spread_by="link")
            .groupBy("link")
            .agg(min_source)
        )
        return (
            self._crowded_links.join(self._members, reached_links, spread_by="node")
            .groupBy("node")
            .agg(min_source)
        )

    def without(self, nodes: DataFrame) -> DataFrame:
        """Return the memberships, excluding those of ``nodes``."""
        return materialize(
            self._hubs.join(
                self._members, nodes.select("node"), spread_by="link", how="left_anti"
            )
        )


def _partition_into_blocks(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the memberships reachable from the frontier as edges, each in a ``block`` that fits in one task.

    A small component forms one block. Larger components start with one block per edge and merge them iteratively.
    """
    nodes = find_connected_components(memberships).join(frontier, "node", "left")
    labelled_df = materialize(
        salted_join(memberships, nodes, ["node"], spread_by="link")
    )
    sizes = labelled_df.groupBy("component").agg(
        F.count("*").alias("size"), F.count("source").alias("reached")
    )
    reachable_df = salted_join(
        labelled_df,
        sizes.where(F.col("reached") > 0),
        ["component"],
        spread_by=F.struct("link", "node"),
    )
    block_id = F.when(
        F.col("size") <= hot_rows(memberships), F.xxhash64("component")
    ).otherwise(F.xxhash64("link", "node"))
    endpoints = F.array(F.concat(F.lit(_LINK), "link"), F.concat(F.lit(_NODE), "node"))
    edges = materialize(
        reachable_df.select(block_id.alias("block"), endpoints.alias("ends"))
    )
    for iteration in count():
        merges, merge_count = saved_and_counted(_plan_block_merges(edges, iteration))
        if not merge_count:
            return edges
        edges = materialize(
            edges.join(merges, "block", "left").select(
                F.coalesce("target", "block").alias("block"), "ends"
            )
        )


def _plan_block_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Plan one round of random-mate contraction, which shrinks a chain by about a third.

    A seeded hash selects the target blocks. The other blocks merge into a neighbouring target,
    provided it has capacity for all blocks that chose it.
    """
    max_size = hot_rows(edges)
    small_blocks = edges.withColumn(
        "size", F.count("*").over(Window.partitionBy("block"))
    ).where(F.col("size") <= max_size // 2)
    block_vertices = materialize(
        small_blocks.select(
            "block", "size", F.explode("ends").alias("vertex")
        ).distinct()
    )
    is_target = F.xxhash64("block", F.lit(seed)) < 0
    targets = (
        block_vertices.where(is_target)
        .groupBy("vertex")
        .agg(F.min(F.struct("size", "block")).alias("head"))
    )
    neighbours = salted_join(
        block_vertices.where(~is_target), targets, ["vertex"], spread_by="block"
    )
    proposed_merges = materialize(
        neighbours.groupBy("block", "size").agg(F.min("head").alias("head"))
    )
    eligible_targets = (
        proposed_merges.groupBy("head")
        .agg(F.sum("size").alias("joining"))
        .where(F.expr("head.size + joining") <= max_size)
    )
    accepted_merges = salted_join(
        proposed_merges, eligible_targets, ["head"], spread_by="block", how="left_semi"
    )
    return accepted_merges.select("block", F.col("head.block").alias("target"))


def _search_by_blocks(edges: DataFrame, frontier: DataFrame, hops: int) -> DataFrame:
    """Repeatedly search the blocks containing a vertex whose distance label improved, until the labels converge."""
    block_vertices = materialize(
        edges.select("block", F.explode("ends").alias("vertex")).distinct()
    )
    hot_vertices = HotKeys(block_vertices, ["vertex"])
    labels = frontier.select(
        F.concat(F.lit(_NODE), "node"), F.lit(2 * hops).cast("long"), "source"
    ).toDF(*_LABEL.names)
    improved_labels, changed = labels, True
    while changed:
        start_labels = materialize(
            hot_vertices.join(block_vertices, improved_labels, spread_by="block")
        )
        active_edges = edges.join(
            start_labels.select("block").distinct(), "block", "left_semi"
        )
        candidate_labels = _run_dijkstra_per_block(
            active_edges, start_labels
        ).withColumn("is_new", F.lit(True))
        by_vertex = (
            labels.withColumn("is_new", F.lit(False))
            .unionByName(candidate_labels)
            .groupBy("vertex")
        )
        best_labels = by_vertex.agg(
            F.min(F.struct("steps", "source", "is_new")).alias("best")
        ).select("vertex", "best.*")
        labels, changed = saved_and_counted(best_labels, F.col("is_new"))
        improved_labels = labels.where("is_new")
    nodes = labels.where(F.col("vertex").startswith(_NODE))
    return nodes.select(
        F.substr("vertex", F.lit(2)), "source", F.expr("steps div 2")
    ).toDF(*DISTANCE.names)


def _run_dijkstra_per_block(edges: DataFrame, start_labels: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm within each ``block``, starting from the vertices in ``start_labels``."""

    def run_dijkstra(edges_pdf: pd.DataFrame, labels_pdf: pd.DataFrame) -> pd.DataFrame:
        adjacency, settled = {}, []
        for link, node in edges_pdf["ends"]:
            adjacency.setdefault(link, []).append(node)
            adjacency.setdefault(node, []).append(link)
        queue = sorted(
            labels_pdf[["steps", "source", "vertex"]].itertuples(index=False, name=None)
        )
        while queue:
            steps, source, vertex = heapq.heappop(queue)
            if vertex in adjacency:
                settled.append((vertex, steps, source))
                for neighbour in adjacency.pop(vertex):
                    heapq.heappush(queue, (steps + 1, source, neighbour))
        return pd.DataFrame(settled, columns=["vertex", "steps", "source"])

    return (
        edges.groupBy("block")
        .cogroup(start_labels.groupBy("block"))
        .applyInPandas(run_dijkstra, _LABEL)
    )
