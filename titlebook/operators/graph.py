"""Graph algorithms on edges between names: pointer jumping, connected components and PageRank.

Every step is a join or aggregation that is checkpointed to shared storage, so losing an executor
costs at most one step. No task needs to hold all the neighbors of a node.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    stack,
    when,
    xxhash64,
    zeroifnull,
)

from titlebook.operators.lookup import NO_HOT_KEYS, HotKeys, RepeatedLookup, lookup
from titlebook.storage.workspace import Scratch, materialize

# Number of Arrow batches (10,000 edges each by default) that a task processes at a time.
BATCHES_IN_MEMORY = 50
# Small files are coalesced because a task with more edges can merge more nodes locally.
EDGES_PER_TASK = 250_000


def _double_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current target."""
    next_paths = paths.toDF("via", "next", "more_hops", "next_ended")
    extended = lookup(paths.filter(~col("ended")), "target", next_paths).select(
        "node",
        coalesce("next", "target"),
        col("hops") + zeroifnull("more_hops"),
        coalesce("next_ended", lit(True)),
    )
    return paths.filter("ended").union(extended)


def follow_pointers(
    pointers: DataFrame, save_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Resolve ``(node, target)`` pointers, one per node, to their terminal nodes.

    A terminal node has no pointer or points to itself. Returns ``(node, target, hops, ended)``,
    written with ``save_fn``. For a path that enters a cycle, ``ended`` is false and ``target`` and
    ``hops`` are null.

    Pointer jumping doubles the distance covered per iteration, so a chain of length n takes about
    log2(n) iterations. Each iteration resolves at least one path while any resolvable path
    remains, so an iteration without progress means that only cycles are left.
    """
    is_self_loop = col("node") == col("target")
    paths = pointers.select(
        "node",
        "target",
        (~is_self_loop).cast("long").alias("hops"),
        is_self_loop.alias("ended"),
    )
    prev_unresolved = None
    with Scratch(pointers.sparkSession) as scratch:
        while True:
            paths, unresolved = scratch.save_and_measure(
                _double_pointers(paths), count_if(~col("ended"))
            )
            if unresolved in (0, prev_unresolved):
                resolved_cols = {
                    name: when(col("ended"), col(name)) for name in ("target", "hops")
                }
                return save_fn(paths.withColumns(resolved_cols))
            prev_unresolved = unresolved


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the lowest-hashed node that any task connects it to.

    Each task finds components among its local edges. These always cover a node's direct neighbors,
    and reach much further once the graph has contracted. A node is ``disputed`` if tasks disagree.
    """

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, BATCHES_IN_MEMORY)):
            a, b, rank_a, rank_b = pa.Table.from_batches(buffered).columns
            endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate([rank_a, rank_b])
            order = np.argsort(ranks)
            nodes = endpoints.dictionary.take(order)
            pairs = np.argsort(order)[endpoints.indices].reshape(2, -1)

            # Union-find on rank-ordered nodes: link higher roots to lower ones, then compress paths.
            parent = np.arange(len(nodes))
            while (parent[pairs[0]] != parent[pairs[1]]).any():
                np.minimum.at(
                    parent, parent[pairs].max(axis=0), parent[pairs].min(axis=0)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "rank": ranks[order][parent],
                    "leader": nodes.take(parent),
                }
            )

    ranked = edges.select(
        "a", "b", *[xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")]
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        ranked.mapInArrow(
            find_local_leaders, f"node {node_type}, rank bigint, leader {node_type}"
        )
        .groupBy("node")
        .agg(
            min_by("leader", "rank").alias("leader"),
            (F.min("leader") != F.max("leader")).alias("disputed"),
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    hot = HotKeys(edges, ["a", "b"])
    for endpoint in ("a", "b"):
        edges = (
            lookup(edges, endpoint, leaders, hot)
            .withColumn(endpoint, col("leader"))
            .drop("leader")
        )
    return _to_undirected(edges.filter(col("a") != col("b")))


def find_component_leaders(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, leader)`` for a two-column edge list, with one leader per component.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into a leader, reducing the graph to a
    fraction of its size regardless of diameter. The final leaders are then propagated back
    through the earlier iterations.
    """
    edges = _to_undirected(input_edges.toDF("a", "b"))
    leader_maps: list[DataFrame] = []
    while True:
        edges, edge_count = scratch.save_and_measure(edges, count("*"))
        assignments = _choose_leaders(
            edges.coalesce(edge_count // EDGES_PER_TASK + 1), seed=len(leader_maps)
        )
        leaders, conflict_count = scratch.save_and_measure(
            assignments, count_if("disputed")
        )
        leader_maps.append(leaders.drop("disputed"))
        if not conflict_count:
            break
        edges = _contract_edges(edges, leader_maps[-1])

    roots = leader_maps.pop()
    for leaders in reversed(leader_maps):
        resolved = lookup(leaders, "leader", roots.withColumnRenamed("leader", "root"))
        roots = scratch.save(
            resolved.select("node", coalesce("root", "leader").alias("leader"))
        )
    return roots


def connected_groups(edges: DataFrame) -> DataFrame:
    """Find the connected components of a two-column undirected edge list.

    Returns ``(node, group_name, group_size)``, where each component is named after its smallest node.
    """
    with Scratch(edges.sparkSession) as scratch:
        roots = find_component_leaders(edges, scratch)
        components = roots.groupBy("leader").agg(
            F.min("node").alias("group_name"), count("*").alias("group_size")
        )
        return materialize(lookup(roots, "leader", components).drop("leader"))


def _index_nodes(weighted_edges: DataFrame) -> DataFrame:
    """Return each node with its total ``outgoing`` weight and a numeric ``id`` for cheaper joins."""
    endpoints = stack(lit(2), "source", "count", "target", lit(0).cast("long"))
    return (
        weighted_edges.select(endpoints.alias("node", "outgoing"))
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"))
        .withColumn("id", monotonically_increasing_id())
    )


def _normalize_edge_weights(weighted_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges between node IDs, each with its ``share`` of the source's outgoing weight."""
    hot = HotKeys(weighted_edges, ["source", "target"])
    with_source_ids = lookup(weighted_edges, "source", nodes, hot).select(
        col("id").alias("source"),
        "target",
        (col("count") / col("outgoing")).alias("share"),
    )
    return lookup(with_source_ids, "target", nodes, hot).select(
        "source", col("id").alias("target"), "share"
    )


def page_rank(
    edges: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on a two-column (source, target) edge list and return ``(node, rating)``.

    Duplicate edges add weight. Dangling nodes distribute their rating evenly across all nodes,
    so the ratings always sum to 1.

    A rating is a base value common to all nodes plus the damped inflow from incoming edges. Each
    iteration stores only the inflows and derives the next base value from the remaining mass.
    """
    with Scratch(edges.sparkSession) as scratch:
        weighted_edges = scratch.save(
            edges.toDF("source", "target").groupBy("source", "target").count()
        )
        nodes, node_count = scratch.save_and_measure(
            _index_nodes(weighted_edges), count("*")
        )
        transitions = scratch.save(_normalize_edge_weights(weighted_edges, nodes))

        uniform_share = 1 / max(node_count, 1)
        base_rating, inflows = uniform_share, nodes.select(
            "id", lit(0.0).alias("inflow")
        )
        damped_inflow = damping * zeroifnull("inflow")
        with RepeatedLookup(transitions, "source") as source_lookup:
            for _ in range(num_iterations):
                # Keep the base rating outside the sums so every iteration reuses their generated code.
                inflow = base_rating * F.sum("share") + F.sum(
                    col("share") * damped_inflow
                )
                next_inflows = (
                    source_lookup.into(inflows)
                    .groupBy("target")
                    .agg(inflow.alias("inflow"))
                )
                inflows, total_inflow = scratch.save_and_measure(
                    next_inflows, zeroifnull(F.sum("inflow"))
                )
                base_rating = (1 - damping * total_inflow) * uniform_share
        node_inflows = lookup(nodes, "id", inflows, NO_HOT_KEYS)
        return materialize(
            node_inflows.select("node", (base_rating + damped_inflow).alias("rating"))
        )
