"""Graph algorithms built from iterative joins and aggregations, without collecting any adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from floortally.functions.formulas import named_exprs
from floortally.operators.joins import broadcast_if_small, join_lookup
from floortally.storage.workspace import materialize, iterate_until

STEPS_PER_CHECKPOINT = 5


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow ``target`` pointers to find each ``node``'s ``root`` (an id with no target) and the ``hops`` to it.

    ``edges`` has one row per node that has a target. Both results are null for a node in or leading
    into a cycle. Uses pointer jumping, so a chain of length n takes log2(n) iterations.
    """

    def extend_paths(paths: DataFrame) -> DataFrame:
        next_paths = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        extended_paths = (
            paths.filter("NOT ended")
            .join(next_paths, "target", "left")
            .selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        )
        return paths.filter("ended").unionByName(extended_paths)

    unresolved_counts = [None]

    def has_converged(paths: DataFrame) -> bool:
        # Each iteration resolves at least one acyclic path, so no progress means that only cycles remain.
        unresolved_counts.append(paths.filter("NOT ended").count())
        return unresolved_counts[-1] in (0, unresolved_counts[-2])

    paths = iterate_until(
        edges.selectExpr("node", "target", "1L AS hops", "false AS ended"),
        extend_paths,
        has_converged,
    )
    return paths.selectExpr(
        "node", "IF(ended, target, NULL) AS root", "IF(ended, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's smallest id, given undirected edges with ``low`` < ``high``.

    In each iteration, every node takes its smallest neighbour as its parent and links to its grandparent,
    while all other edges are relinked to the parents of their endpoints. Each component converges to a
    star graph in a number of iterations logarithmic in its size.
    """

    def compress_paths(edges: DataFrame) -> DataFrame:
        parents = edges.groupBy("high").agg(*named_exprs(parent="min(low)"))
        relinked_edges = join_lookup(
            join_lookup(edges, parents, "high"), parents.toDF("low", "above"), "low"
        ).selectExpr(
            "IF(low = parent, high, parent) AS one",
            "coalesce(above, low) AS other",
            "low <> parent OR above IS NOT NULL AS moved",
        )
        endpoints = named_exprs(low="least(one, other)", high="greatest(one, other)")
        return (
            relinked_edges.filter("one <> other")
            .groupBy(*endpoints)
            .agg(*named_exprs(moved="bool_or(moved)"))
        )

    star_edges = iterate_until(
        edges.select("low", "high"),
        compress_paths,
        lambda edges: edges.filter("moved").isEmpty(),
    )
    return star_edges.selectExpr("high AS node", "low AS component").union(
        star_edges.selectExpr("low", "low AS root").distinct()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s ``weight_in`` and PageRank ``score`` from ``source``, ``target`` and ``weight``.

    Scores start uniform and always sum to 1: a dangling node's score is redistributed across all nodes.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
        )
        .groupBy("node")
        .agg(*named_exprs(weight_out="sum(weight_out)", weight_in="sum(weight_in)"))
    )
    num_nodes, num_dangling = nodes.selectExpr(
        "count(*)", "count_if(weight_out = 0)"
    ).first()
    out_weights = broadcast_if_small(
        nodes.selectExpr("node AS source", "weight_out"), num_nodes
    )
    transitions = materialize(
        join_lookup(edges, out_weights, "source").selectExpr(
            "source AS node", "target", "weight / weight_out AS share"
        )
    )

    # A node's score is a uniform base score plus the contributions from its incoming edges.
    contributions = nodes.selectExpr("node", "0D AS received")
    uniform_mass = 1.0
    for step in range(1, iterations + 1):
        score = lit(uniform_mass / max(num_nodes, 1)) + expr("coalesce(received, 0D)")
        contributions = (
            join_lookup(
                transitions, broadcast_if_small(contributions, num_nodes), "node"
            )
            .select(expr("target AS node"), score.alias("score"), "share")
            .groupBy("node")
            .agg(*named_exprs(received=f"sum(score * share) * {damping!r}D"))
        )
        if num_dangling or step % STEPS_PER_CHECKPOINT == 0:
            contributions = materialize(contributions)
        uniform_mass = 1.0 - (
            contributions.selectExpr("sum(received)").first()[0]
            if num_dangling
            else damping
        )

    score = lit(uniform_mass / max(num_nodes, 1)) + expr("coalesce(received, 0D)")
    return join_lookup(
        nodes, broadcast_if_small(contributions, num_nodes), "node"
    ).select("node", "weight_in", score.alias("score"))
