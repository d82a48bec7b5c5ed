"""Iterative graph algorithms implemented as joins and aggregations.

Each algorithm runs until convergence. Intermediate results are materialized to the shared directory after
every pass, which truncates the lineage and limits recomputation after an executor failure to one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.operators.joins import salted_join
from footfall.sources.scratch import materialize, materialize_measured

_LINKS_PER_PART = 4_096
_STEPS_PER_PASS = 4
_LEVELS_PER_TABLE = 8
_JOIN_HINT = "shuffle_hash"


@dataclass(frozen=True)
class Graph:
    """A weighted, directed graph structured for message passing.

    ``nodes`` has ``id, name, weight_in, weight_out, parts``. ``links`` has ``id, part, to_id, to_parts, share``,
    where ``share`` is the edge's fraction of its source's outgoing weight. A high-degree node's links are split
    into ``parts``, and every node has a zero-share self-loop, which keeps it in the result of every step.
    """

    nodes: DataFrame
    links: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        node_names: DataFrame,
        edges: DataFrame,
        links_per_part: int = _LINKS_PER_PART,
    ) -> Graph:
        """Build from one column of node names (duplicates allowed) and distinct ``source, target, weight`` edges."""
        edges = materialize(edges.toDF("source", "target", "weight"), "edges")
        zero = lit(0).cast("long")
        node_weights = (
            node_names.select(node_names.columns[0], zero, zero)
            .toDF("name", "weight_in", "weight_out")
            .union(edges.select("source", zero, "weight"))
            .union(edges.select("target", "weight", zero))
        )
        node_stats = node_weights.groupBy("name").agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
            (floor(count_if(col("weight_out") > 0) / links_per_part) + 1)
            .cast("int")
            .alias("parts"),
        )
        indexed_nodes = node_stats.withColumn("id", monotonically_increasing_id())
        nodes, metrics = materialize_measured(indexed_nodes, "nodes", size=F.count("*"))

        sources = nodes.select(col("name").alias("source"), "id", "parts", "weight_out")
        targets = nodes.select("name", "id", "parts").toDF(
            "target", "to_id", "to_parts"
        )
        edges_with_source = salted_join(
            edges,
            sources,
            sources.select("source", "weight_out"),
            "target",
            hint=_JOIN_HINT,
        )
        in_weights = nodes.select(col("name").alias("target"), "weight_in")
        links = salted_join(
            edges_with_source, targets, in_weights, "id", hint=_JOIN_HINT
        ).select(
            "id",
            pmod(F.hash("to_id"), "parts").alias("part"),
            "to_id",
            "to_parts",
            (col("weight") / col("weight_out")).alias("share"),
        )
        self_loops = nodes.select("id", lit(0), "id", "parts", lit(0.0))
        return cls(
            nodes, materialize(links.union(self_loops), "links"), metrics["size"]
        )

    def step(
        self, states: DataFrame, send_condition: Column, **aggregates: Column
    ) -> DataFrame:
        """Send each ``id, parts, ...`` state along links matching ``send_condition``, and aggregate per target node.

        Neither side is ever broadcast: however small, it would be collected and rebroadcast at every step.
        """
        replicated_states = states.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        return (
            replicated_states.hint(_JOIN_HINT)
            .join(self.links, ["id", "part"])
            .filter(send_condition)
            .groupBy(col("to_id").alias("id"), col("to_parts").alias("parts"))
            .agg(*(value.alias(name) for name, value in aggregates.items()))
        )


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """Return ``name, weight_in, score``, where ``score`` is the node's stationary probability in a random walk.

    With probability ``damping`` the walk follows an edge, chosen by weight. Otherwise, and always from a
    dangling node, it teleports to a random node. Iteration stops when the last step of a pass has a
    relative change of at most ``tolerance`` in every score.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    score = col("score")
    is_self_loop = col("id") == col("to_id")
    # Scores are proportional to the teleport mass per node and are normalized at the end, so any positive
    # value works. Adjusting it to keep the total constant only speeds up convergence.
    states = graph.nodes.select("id", "parts", lit(1.0).alias("score"))
    teleport_mass = 1 - damping
    while True:
        for _ in range(_STEPS_PER_PASS):
            states = graph.step(
                states,
                lit(True),
                score=teleport_mass + damping * F.sum(score * col("share")),
                before=F.max(when(is_self_loop, score)),
            )
        states, metrics = materialize_measured(
            states,
            "pagerank",
            change=coalesce(F.max(F.abs(score - col("before")) / score), lit(0.0)),
            total=coalesce(F.sum(score), lit(1.0)),
            growth=coalesce(F.sum(score - col("before")), lit(0.0)),
        )
        if metrics["change"] <= tolerance:
            scores = states.select("id", (score / metrics["total"]).alias("score"))
            return graph.nodes.join(scores.hint(_JOIN_HINT), "id").select(
                "name", "weight_in", "score"
            )
        teleport_mass -= metrics["growth"] / graph.size


def shortest_paths(graph: Graph, start: str) -> DataFrame:
    """Run a breadth-first search from ``start`` and return ``name, depth, via``.

    ``depth`` is the minimum hop count and ``via`` is the predecessor on a shortest path, with ties broken by
    name. Both are null for unreachable nodes, and ``via`` is null for ``start``.
    """
    depth = col("depth")
    is_self_loop = col("id") == col("to_id")
    frontier = graph.nodes.filter(col("name") == start).select(
        "id", "parts", lit(0).cast("long").alias("depth")
    )
    visited = frontier
    for level in count(1):
        neighbours = graph.step(frontier, ~is_self_loop, depth=F.min(depth) + 1)
        frontier = materialize(
            neighbours.join(visited.hint(_JOIN_HINT), "id", "left_anti"), "frontier"
        )
        if frontier.isEmpty():
            break
        visited = visited.union(frontier)
        if level % _LEVELS_PER_TABLE == 0:
            visited = materialize(visited, "depths")

    node_depths = graph.nodes.select("id", "parts", "name").join(
        visited.drop("parts"), "id", "left"
    )
    predecessor_name = F.min(struct("depth", "name"))["name"]
    predecessors = graph.step(
        node_depths.filter(depth.isNotNull()), ~is_self_loop, via=predecessor_name
    ).drop("parts")
    return node_depths.join(predecessors, "id", "left").select(
        "name", "depth", when(depth > 0, col("via")).alias("via")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, leader`` for every node paired with another, where ``leader`` identifies its component.

    Each pass contracts every node into the highest-degree node in its neighbourhood, so the graph shrinks quickly
    and finished components drop out. Ties are broken at random, which shortens a long chain by a constant factor
    (Bögeholz et al., "In-database Connected Component Analysis", 2020).
    """
    src, dst = col("one"), col("other")
    links = pairs.toDF("one", "other")
    leaders_by_pass = []
    for seed in count():
        canonical_links = (
            links.filter(src != dst)
            .select(least(src, dst), greatest(src, dst))
            .toDF("one", "other")
        )
        links = materialize(canonical_links.distinct(), "component-links")
        if leaders_by_pass and links.isEmpty():
            break
        leaders = materialize(_choose_leaders(links, seed), "component-leaders")
        leaders_by_pass.append(leaders)
        for endpoint, opposite in (("one", "other"), ("other", "one")):
            endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
            joined = salted_join(
                links,
                endpoint_leaders,
                endpoint_leaders.select(endpoint, "degree"),
                opposite,
            )
            links = joined.select(col("leader").alias(endpoint), opposite).distinct()

    components = leaders_by_pass.pop().select("node", "leader")
    for leaders in reversed(leaders_by_pass):
        leader_degrees = leaders.select(col("node").alias("leader"), "degree")
        joined = salted_join(
            leaders,
            components.toDF("leader", "later_leader"),
            leader_degrees,
            "node",
            "left",
        )
        components = joined.select(
            "node", coalesce("later_leader", "leader").alias("leader")
        )
    return components


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Return ``node, leader, degree``, where the leader has the highest degree among a node and its neighbours."""
    adjacency = links.toDF("node", "neighbour").union(links.select("other", "one"))
    degrees = adjacency.groupBy("neighbour").agg(F.count("*").alias("links"))
    candidates = salted_join(adjacency, degrees, degrees, "node").unionByName(
        degrees.withColumn("node", col("neighbour"))
    )
    best = F.max(struct("links", xxhash64(lit(seed), "neighbour"), "neighbour"))
    return candidates.groupBy("node").agg(
        best["neighbour"].alias("leader"), (F.count("*") - 1).alias("degree")
    )
