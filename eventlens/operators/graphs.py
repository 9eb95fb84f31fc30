"""Iterative graph algorithms. Intermediate results are materialized to truncate lineage and avoid recomputation.

A supernode, such as a gateway address or a popular ad, can have a large share of all edges. Its joins are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.combine import salted_join, union_all
from eventlens.operators.components import connected_components
from eventlens.operators.hot_keys import HotKeys
from eventlens.scratch import materialize

_PASSES_PER_TABLE = 5
_MAX_TABLES_PER_UNION = 16
_POOL = -1


def find_shared_groups(memberships: DataFrame) -> DataFrame:
    """Return the distinct ``member, group`` rows of multi-member groups, with the minimum member as ``least``."""
    deduplicated = memberships.select("member", "group").distinct()
    bounds = deduplicated.groupBy("group").agg(
        F.min("member").alias("least"), F.max("member").alias("greatest")
    )
    return salted_join(
        deduplicated,
        bounds.filter("least < greatest").drop("greatest"),
        ["group"],
        salt="member",
    )


def find_clusters(memberships: DataFrame) -> DataFrame:
    """Return ``member, cluster, size`` for the connected components of members linked by shared groups.

    Each group is modelled as a star around its minimum member, so even a huge group needs only one edge per member.
    """
    star_edges = find_shared_groups(memberships).filter("member != least")
    components = connected_components(
        star_edges.select(F.col("member").alias("a"), F.col("least").alias("b"))
    )
    members = memberships.select("member").distinct()
    return members.join(
        components.withColumnRenamed("node", "member"), "member", "left"
    ).select(
        "member",
        F.coalesce("component", "member").alias("cluster"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``member, hops, source``: the distance in shared groups to the nearest source (the smallest on ties).

    The breadth-first search alternates between members and groups, which avoids a self-join within each group.
    Edges of visited groups are dropped, so each hop processes fewer edges than the previous one.
    """
    edges = materialize(find_shared_groups(memberships).drop("least"))
    hot_members = HotKeys(edges, "member")
    hot_groups = HotKeys(edges, "group")
    seeds = sources.select(
        "member", F.lit(0).alias("hops"), F.col("member").alias("source")
    )
    frontier = materialize(seeds.distinct())
    levels = [frontier]
    while not frontier.isEmpty():
        frontier_edges = hot_members.join(edges, frontier, salt="group")
        groups = frontier_edges.groupBy("group", "hops").agg(
            F.min("source").alias("source")
        )
        labelled_edges = materialize(
            hot_groups.join(edges, groups, salt="member", how="left")
        )
        edges = labelled_edges.filter(F.col("hops").isNull()).select(*edges.columns)
        nearest_source_aggs = (F.min("hops") + 1).alias("hops"), F.min("source").alias(
            "source"
        )
        reached = (
            labelled_edges.filter(F.col("hops").isNotNull())
            .groupBy("member")
            .agg(*nearest_source_aggs)
        )
        # Members of earlier levels have no edges left, so only the current frontier needs excluding.
        frontier = materialize(reached.join(frontier, "member", "left_anti"))
        levels.append(frontier)
        if len(levels) > _MAX_TABLES_PER_UNION:
            levels[:-2] = [materialize(union_all(levels[:-2]))]
    return union_all(levels)


def dense_core(edges: DataFrame, **min_degrees: int) -> DataFrame:
    """Return the bipartite core: the largest edge set in which nodes of both named columns meet their minimum degree.

    Edges are materialized and counted once. Each round of pruning only decrements the neighbours' degrees.
    """
    edges = materialize(edges)
    endpoints = {
        side: F.struct(F.lit(side).alias("side"), F.col(side).alias("id"))
        for side in min_degrees
    }
    left, right = endpoints.values()
    adjacency = edges.select(
        F.stack(F.lit(2), left, right, right, left).alias("node", "neighbour")
    )
    min_degree = F.coalesce(
        *(
            F.when(F.col("node.side") == side, degree)
            for side, degree in min_degrees.items()
        )
    )
    nodes = materialize(
        adjacency.groupBy("node")
        .count()
        .select("node", (F.col("count") - min_degree).alias("spare"))
    )
    hot_nodes = HotKeys(adjacency, "node")
    while not (pruned_nodes := materialize(nodes.filter(F.col("spare") < 0))).isEmpty():
        pruned_edges = hot_nodes.join(
            adjacency, pruned_nodes, salt="neighbour", how="left_semi"
        )
        decrements = pruned_edges.groupBy(F.col("neighbour").alias("node")).count()
        remaining_nodes = (
            nodes.filter(F.col("spare") >= 0).join(decrements, "node", "left").fillna(0)
        )
        nodes = materialize(
            remaining_nodes.select(
                "node", (F.col("spare") - F.col("count")).alias("spare")
            )
        )
    for node, neighbour in ((left, right), (right, left)):
        keyed_edges = edges.withColumns({"node": node, "neighbour": neighbour})
        edges = hot_nodes.join(
            keyed_edges, nodes, salt="neighbour", how="left_semi"
        ).select(*edges.columns)
    return edges


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank as ``node, score`` from ``source, target, weight`` edges. Scores sum to 1.

    A dangling node distributes its score evenly over all nodes. A virtual node, ``_POOL``, tracks the total
    score of the dangling nodes and links to every node. Each iteration is then a single join and sum on
    integer ids, with no total to collect to the driver in between.
    """
    edges = materialize(edges)
    endpoints = edges.select(F.col("source").alias("node"), "weight").union(
        edges.select("target", F.lit(0))
    )
    outflows = endpoints.groupBy("node").agg(F.sum("weight").alias("outflow"))
    nodes = materialize(outflows.withColumn("id", F.monotonically_increasing_id()))
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("outflow") == 0)
    ).first()
    all_ids = nodes.select("id").union(
        nodes.sparkSession.range(_POOL, _POOL + 1, numPartitions=1)
    )
    teleport_prob = F.when(F.col("id") == _POOL, num_dangling).otherwise(1) / max(
        num_nodes, 1
    )

    receivers = F.array_compact(F.array("id", F.when(F.col("onward") == 0, _POOL)))
    normalized_edges = (
        edges.join(nodes.toDF("source", "outflow", "sender"), "source")
        .join(nodes.toDF("target", "onward", "id"), "target")
        .select(
            "sender",
            F.explode(receivers).alias("id"),
            (F.col("weight") / F.col("outflow")).alias("share"),
        )
        .groupBy("sender", "id")
        .agg(F.sum("share").alias("share"))
    )
    transitions = materialize(
        normalized_edges.union(all_ids.select(F.lit(_POOL), "id", teleport_prob))
    )

    hot_senders = HotKeys(transitions, "sender")
    scores = all_ids.select("id", teleport_prob.alias("score"))
    new_score = (1 - damping) * teleport_prob + damping * F.sum(
        F.col("score") * F.col("share")
    )
    for iteration in range(1, iterations + 1):
        contributions = hot_senders.join(
            transitions, scores.toDF("sender", "score"), salt="id"
        )
        scores = contributions.groupBy("id").agg(new_score.alias("score"))
        if iteration % _PASSES_PER_TABLE == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "score")
