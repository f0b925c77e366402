"""Graph algorithms implemented as iterative joins that run to convergence with periodic checkpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

_STEPS_PER_CHECKPOINT = 6


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves are omitted. This is the alternating star contraction of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which needs only a logarithmic number of iterations for long chains.
    """
    edges = undirected_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)), replacing=edges)
    return edges


def shortest_paths(
    directed_edges: DataFrame, origins: DataFrame, max_cost: int
) -> DataFrame:
    """Find every ``node`` within ``max_cost`` of each ``origin`` over directed edges ``(source, target, cost)``.

    Returns the minimum ``cost`` and the fewest edges (``links``) that achieve it. Costs must be positive. Each
    iteration extends only the paths improved by the previous one.
    """
    pruned_edges = directed_edges.filter(F.col("cost") <= max_cost)
    edges = pruned_edges.selectExpr(
        "source AS node", "target", "cost AS extra_cost", "1 AS extra_links"
    )
    # Add zero-cost self-loops so that each iteration reads the paths once and several iterations fit in one plan.
    nodes = pruned_edges.select("target").union(origins.select("origin")).distinct()
    edges = checkpoint(edges.union(nodes.selectExpr("target", "target", "0L", "0")))

    paths = origins.selectExpr(
        "origin", "origin AS node", "0L AS cost", "0 AS links", "true AS improved"
    )
    candidate = F.expr(
        "struct(cost + extra_cost AS cost, links + extra_links AS links, extra_links > 0 AS improved)"
    )
    last_checkpoint = None
    while not paths.filter("improved").isEmpty():
        for _ in range(_STEPS_PER_CHECKPOINT):
            paths = (
                paths.join(edges, "node")
                .filter(
                    f"(improved OR extra_links = 0) AND cost + extra_cost <= {max_cost}"
                )
                .groupBy("origin", F.col("target").alias("node"))
                .agg(F.min(candidate).alias("best"))
                .select("origin", "node", "best.*")
            )
        paths = last_checkpoint = checkpoint(paths, replacing=last_checkpoint)
    return paths.drop("improved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup(edges, min_roots, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        lookup(edges, min_roots, ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.selectExpr(
        "posexplode(array(root, node)) AS (points_to_root, id)"
    )
    node_flags = endpoints.groupBy("id").agg(
        F.expr("max(points_to_root) = 1 AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
