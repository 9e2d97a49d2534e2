"""Connected components and shortest-path distances over an undirected edge list with columns `a, b`.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ledgerloom.operators.frames import union_all
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize, staged

# Maximum number of edges that a task holds in memory at once.
MAX_EDGES_IN_MEMORY = 250_000
# Approximate limit on neighbours per adjacency list row in the join-based BFS.
_NEIGHBOURS_PER_ROW = 10_000


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` in the edge list with its `component`, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into a connected representative and keeps the edges between different representatives, which
    shrinks even a long chain geometrically. Each task first finds the components of its local
    edges, like a map-side combiner.
    """
    with ExitStack() as stack:
        levels = []
        for iteration in count():
            levels.append(
                stack.enter_context(
                    staged(
                        _find_representatives(edges, iteration, max_edges), "leaders"
                    )
                )
            )
            edges = stack.enter_context(
                staged(_contract_edges(edges, levels[-1]), "edges")
            )
            if edges.isEmpty():
                break
        labels = levels.pop()
        for level in reversed(levels):
            resolved = skew_join(
                level, labels.toDF("leader", "final"), ["leader"], "left"
            )
            resolved = resolved.select(
                "node", coalesce("final", "leader").alias("leader")
            )
            labels = stack.enter_context(staged(resolved, "labels"))
        return materialize(labels.toDF("node", "component"), "components")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, max_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each reachable `node`; ties keep the smallest source.

    Paths never cross components, so those with at most `max_edges` edges are searched in memory,
    many per task, regardless of diameter. Larger components use a join-based breadth-first search (BFS).
    """
    components = connected_components(edges, max_edges)
    # Encode each source as a sentinel edge with a null `b`.
    graph = edges.unionByName(
        sources.select(col("node").alias("a"), lit(None).cast("string").alias("b"))
    )
    graph = skew_join(graph, components.withColumnRenamed("node", "a"), ["a"], "left")
    graph = materialize(
        graph.withColumn("component", coalesce("component", "a")), "marked-edges"
    )

    oversized = (
        graph.groupBy("component")
        .count()
        .filter(col("count") > max_edges)
        .select("component")
    )
    if oversized.isEmpty():
        return _bfs_in_partitions(graph)
    small, large = (
        skew_join(graph, oversized, ["component"], how)
        for how in ("left_anti", "left_semi")
    )
    return _bfs_in_partitions(small).unionByName(_bfs_with_joins(large))


def union_find(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorized union-find on a task's local edges and return the smallest node ID in each node's component."""
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _find_representatives(
    edges: DataFrame, iteration: int, max_edges: int
) -> DataFrame:
    """Map each node to its representative: the lowest-hash node that any task found it connected to."""

    def hash_node(node):
        return xxhash64(node, lit(iteration))

    def process_partition(batches):
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= max_edges:
                yield from _find_local_representatives(
                    pa.Table.from_batches(buffer), max_edges
                )
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from _find_local_representatives(
                pa.Table.from_batches(buffer), max_edges
            )

    hashed_edges = edges.select(
        "a", "b", hash_node("a").alias("a_lot"), hash_node("b").alias("b_lot")
    )
    candidates = hashed_edges.mapInArrow(
        process_partition, "node string, leader string"
    )
    return candidates.groupBy("node").agg(
        F.min(struct(hash_node("leader"), "leader")).leader.alias("leader")
    )


def _find_local_representatives(
    edges: pa.Table, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find per chunk, assigning IDs in hash order so a component's smallest ID is its representative."""
    for chunk in edges.combine_chunks().to_batches(chunk_size):
        endpoints = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate([chunk["a_lot"], chunk["b_lot"]])
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(union_find(a, b, len(hashes)))}
        )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges, representatives.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    endpoints = "a_leader", "b_leader"
    non_loop_edges = edges.filter(col("a_leader") != col("b_leader"))
    return non_loop_edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()


def _bfs_in_partitions(graph: DataFrame) -> DataFrame:
    row_type = pa.struct(
        {"node": pa.string(), "hops": pa.int32(), "source": pa.string()}
    )

    def process_partition(batches):
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            row
            for _, group in groupby(rows, itemgetter(0))
            for row in _local_bfs(group)
        )
        for chunk in batched(results, 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    partitioned_df = (
        graph.select("component", "a", "b")
        .repartition("component")
        .sortWithinPartitions("component")
    )
    return partitioned_df.mapInArrow(
        process_partition, "node string, hops int, source string"
    )


def _local_bfs(edges: Iterator[tuple]) -> Iterator[tuple[str, int, str]]:
    neighbours, frontier = defaultdict(list), {}
    for _, a, b in edges:
        if b is None:
            frontier[a] = a
        else:
            neighbours[a].append(b)
            neighbours[b].append(a)
    visited, hops = set(), 0
    while frontier:
        visited.update(frontier)
        next_frontier = {}
        for node, source in frontier.items():
            yield node, hops, source
            for neighbour in neighbours[node]:
                if neighbour not in visited:
                    next_frontier[neighbour] = min(
                        source, next_frontier.get(neighbour, source)
                    )
        frontier, hops = next_frontier, hops + 1


def _bfs_with_joins(graph: DataFrame) -> DataFrame:
    """Run a join-based BFS, building adjacency lists once and pruning visited nodes whenever they exceed half."""
    is_source = col("b").isNull()
    sources = (
        graph.filter(is_source)
        .select(col("a").alias("node"), col("a").alias("source"))
        .distinct()
    )
    frontiers = [materialize(sources, "frontier")]
    with ExitStack() as stack:
        adjacency = stack.enter_context(
            staged(_build_adjacency_lists(graph.filter(~is_source)), "neighbours")
        )
        adjacency_size, num_visited, pruned_depth = adjacency.count(), 0, 0
        while frontier_size := frontiers[-1].count():
            neighbours = adjacency.join(frontiers[-1], "node").select(
                explode("neighbours").alias("node"), "source"
            )
            candidates = neighbours.groupBy("node").agg(F.min("source").alias("source"))
            # Edges are undirected, so any visited neighbour must be in one of the last two frontiers.
            frontiers.append(
                materialize(
                    candidates.join(union_all(frontiers[-2:]), "node", "left_anti"),
                    "frontier",
                )
            )
            if 2 * (num_visited := num_visited + frontier_size) > adjacency_size:
                unvisited = adjacency.join(
                    union_all(frontiers[pruned_depth:-1]), "node", "left_anti"
                )
                adjacency = stack.enter_context(staged(unvisited, "neighbours"))
                adjacency_size, num_visited, pruned_depth = (
                    adjacency_size - num_visited,
                    0,
                    len(frontiers) - 1,
                )
    return union_all(
        frontier.withColumn("hops", lit(hops))
        for hops, frontier in enumerate(frontiers)
    )


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Collect the `neighbours` of each `node`, splitting high-degree nodes across rows to avoid skew in later joins."""
    arcs = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other")
    hubs = (
        arcs.groupBy("node")
        .agg(ceil(F.count("*") / _NEIGHBOURS_PER_ROW).alias("rows"))
        .filter(col("rows") > 1)
    )
    arcs = skew_join(arcs, materialize(hubs, "hubs"), ["node"], "left")
    adjacency = arcs.groupBy("node", pmod(xxhash64("other"), "rows")).agg(
        collect_list("other").alias("neighbours")
    )
    return adjacency.select("node", "neighbours")
