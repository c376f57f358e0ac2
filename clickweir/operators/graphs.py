"""Graph algorithms built on joins and aggregations. Intermediate results use the shared checkpoint directory."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.frames import union_and_sum
from clickweir.operators.joins import lookup_join
from clickweir.session import materialize, materialized, get_shuffle_partitions

HUB_NODE_ID = -1
STEPS_PER_CHECKPOINT = 5


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected ``edges`` (integers ``a``, ``b``), self-loops included.

    The component ID is an arbitrary member node. Each iteration follows every node's minimum-hash neighbour
    for two hops and contracts the nodes that reach the same target. This shrinks any graph, even a long chain,
    by a constant factor on average (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            _merge_with_neighbour_component(edges, salt=str(len(mappings)))
        )
        mappings.append(mapping)
        relabeled = lookup_join(
            lookup_join(edges, mapping.toDF("a", "x"), ["a"]),
            mapping.toDF("b", "y"),
            ["b"],
        )
        cross_edges = relabeled.filter(F.col("x") != F.col("y")).select(
            F.least("x", "y"), F.greatest("x", "y")
        )
        edges = materialize(cross_edges.toDF("a", "b").distinct())

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _merge_with_neighbour_component(edges: DataFrame, salt: str) -> DataFrame:
    directions = F.array(
        *(
            F.struct(F.col(src).alias("node"), F.col(dst).alias("peer"))
            for src, dst in ("ab", "ba")
        )
    )
    node_hash, peer_hash = (F.xxhash64(F.lit(salt), name) for name in ("node", "peer"))
    parent = F.when(
        F.min(peer_hash) < node_hash, F.min_by("peer", peer_hash)
    ).otherwise(F.col("node"))
    parents = (
        edges.select(F.inline(directions)).groupBy("node").agg(parent.alias("hook"))
    )
    return lookup_join(parents, parents.toDF("hook", "component"), ["hook"]).drop(
        "hook"
    )


@materialized
def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``hops`` and the nearest ``source`` (smallest on ties) for each ``node`` reachable from ``sources``.

    Two nodes are one hop apart if they share a group in ``memberships`` (``node``, ``group``). The breadth-first
    search alternates between nodes and groups, so large groups are never expanded into pairs. Each iteration
    carries forward only the memberships of unvisited and frontier nodes, with ``source`` set on the frontier.
    """
    start_nodes = materialize(
        sources.select("node", F.col("node").alias("source")).distinct()
    )
    pending = materialize(
        lookup_join(memberships.distinct(), start_nodes, ["node"], "left")
    )
    levels = [start_nodes]
    is_frontier = F.col("source").isNotNull()
    while not levels[-1].isEmpty():
        group_sources = (
            pending.filter(is_frontier)
            .groupBy("group")
            .agg(F.min("source").alias("source"))
        )
        unvisited = pending.filter(~is_frontier).drop("source")
        levels.append(
            materialize(
                lookup_join(unvisited, group_sources, ["group"])
                .groupBy("node")
                .agg(F.min("source").alias("source"))
            )
        )
        remaining = lookup_join(unvisited, group_sources, ["group"], "left_anti")
        pending = materialize(lookup_join(remaining, levels[-1], ["node"], "left"))
    with_hops = (
        level.select("node", F.lit(hops).alias("hops"), "source")
        for hops, level in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, with_hops)


@materialized
def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Run ``steps`` iterations of weighted PageRank and return ``node``, ``weight_in``, ``weight_out`` and ``score``.

    ``edges`` has ``source``, ``target`` and ``weight``; ``nodes`` may add isolated nodes. Dangling nodes
    distribute their score uniformly. The uniform share is identical for all nodes, so it is stored on one
    virtual hub node and added at the end, reducing each iteration to a single join and sum. The hub links to
    every node, so it is salted to avoid join skew: each replica covers a subset of the targets.
    """
    node_weights = union_and_sum(
        ["node"],
        nodes.select("node"),
        edges.select(F.col("target").alias("node"), F.col("weight").alias("weight_in")),
        edges.select(
            F.col("source").alias("node"), F.col("weight").alias("weight_out")
        ),
    )
    nodes = materialize(node_weights.withColumn("id", F.monotonically_increasing_id()))
    node_count = max(nodes.count(), 1)
    hub_replicas = get_shuffle_partitions(nodes.sparkSession)
    transitions = materialize(
        _build_transition_weights(nodes, edges, damping, node_count, hub_replicas)
    )
    salted_ids = F.sequence(
        "id",
        F.when(F.col("id") == HUB_NODE_ID, HUB_NODE_ID - hub_replicas + 1).otherwise(
            F.col("id")
        ),
    )

    def create_hub_df(value: float) -> DataFrame:
        return nodes.sparkSession.range(
            HUB_NODE_ID, HUB_NODE_ID + 1, numPartitions=1
        ).withColumn("value", F.lit(value))

    ranks = create_hub_df(1 / node_count)
    for step in range(1, steps + 1):
        salted_ranks = ranks.withColumn("id", F.explode(salted_ids))
        contributions = lookup_join(transitions, salted_ranks, ["id"]).select(
            "to_id", F.col("value") * F.col("share")
        )
        ranks = (
            create_hub_df((1 - damping) / node_count)
            .union(contributions)
            .groupBy("id")
            .agg(F.sum("value").alias("value"))
        )
        if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
            ranks = materialize(ranks)

    uniform_share = ranks.filter(F.col("id") == HUB_NODE_ID).first().value
    score = F.coalesce("value", F.lit(0.0)) + uniform_share
    return nodes.join(ranks, "id", "left").select(
        "node", "weight_in", "weight_out", score.alias("score")
    )


def _build_transition_weights(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    node_count: int,
    hub_replicas: int,
) -> DataFrame:
    """Return the ``share`` of rank that moves from ``id`` to ``to_id`` per iteration, including hub transitions."""
    sources = nodes.select(F.col("node").alias("source"), "id", "weight_out")
    targets = nodes.select(F.col("node").alias("target"), F.col("id").alias("to_id"))
    edge_transitions = lookup_join(
        lookup_join(edges, sources, ["source"]), targets, ["target"]
    ).select(
        "id", "to_id", (damping * F.col("weight") / F.col("weight_out")).alias("share")
    )
    dangling_transitions = nodes.filter(F.col("weight_out") == 0).select(
        "id", F.lit(HUB_NODE_ID), F.lit(damping / node_count)
    )
    node_transitions = edge_transitions.union(dangling_transitions)
    hub_replica_id = HUB_NODE_ID - F.pmod(F.hash("to_id"), F.lit(hub_replicas))
    hub_transitions = (
        node_transitions.groupBy("to_id")
        .agg(F.sum("share").alias("share"))
        .withColumn("id", hub_replica_id)
    )
    return node_transitions.unionByName(hub_transitions)
