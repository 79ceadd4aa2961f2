"""Traverse parent-child hierarchies of any depth, in data that may contain cycles.

Each pass runs a few joins and materialises the result, so query plans stay short and losing an executor
recomputes only one pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, expr, get, lit, when

from wardlake.operators.joins import lookup
from wardlake.operators.shaping import union_all
from wardlake.storage.scratch import materialize

_STEPS_PER_PASS = 6
_JUMPS_PER_PASS = 3


def find_path_ends(
    roots: DataFrame, adjacency_lists: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the terminal ``node`` of each path from a root, with its ``parent`` and the ``scope`` columns.

    ``roots`` has a ``node`` column; ``adjacency_lists`` has one row per ``node`` with an array of ``children``.
    The ``scope`` columns are additional join keys. A path never revisits a node, but a node is returned once
    for every path that ends there.
    """
    paths = roots.select(*scope, "node", array("node").alias("path"))
    unvisited = expr("filter(children, child -> NOT array_contains(path, child))")
    step_exprs = (
        "coalesce(child, node) AS node",
        "if(child IS NULL, path, concat(array(child), path)) AS path",
        "child IS NOT NULL AS moved",
    )
    completed_paths, has_active_paths = [], True
    while has_active_paths:
        for _ in range(_STEPS_PER_PASS):
            expanded = lookup(paths, adjacency_lists, ["node", *scope]).withColumn(
                "child", explode_outer(unvisited)
            )
            paths = expanded.selectExpr(*scope, *step_exprs)
        paths = materialize(paths)
        completed_paths.append(paths.filter(~col("moved")))
        paths = paths.filter("moved")
        has_active_paths = not paths.isEmpty()
    return union_all(completed_paths).select(
        *scope, "node", get("path", 1).alias("parent")
    )


def transitive_closure(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``ancestor`` and reachable ``descendant`` with their shortest-path ``distance``.

    ``nodes`` has a ``node`` column; ``edges`` has ``parent`` and ``child``. Each node reaches itself at distance 0.
    Each pass joins the longest known paths to all known paths, doubling the maximum distance covered.
    """
    self_pairs = nodes.select(
        col("node").alias("ancestor"), col("node").alias("descendant")
    )
    direct_pairs = (
        edges.filter(col("parent") != col("child")).select("parent", "child").distinct()
    )
    candidates = self_pairs.withColumn("distance", lit(0)).union(
        direct_pairs.withColumn("distance", lit(1))
    )
    closure, max_distance = materialize(candidates), 1
    while not (frontier := closure.filter(col("distance") == max_distance)).isEmpty():
        prefixes = frontier.select("ancestor", col("descendant").alias("via"))
        suffixes = closure.filter(col("distance") > 0).withColumnRenamed(
            "ancestor", "via"
        )
        extended = lookup(prefixes, suffixes, ["via"], "inner").withColumn(
            "distance", col("distance") + max_distance
        )
        candidates = closure.unionByName(extended.drop("via"))
        closure = materialize(
            candidates.groupBy("ancestor", "descendant").agg(
                F.min("distance").alias("distance")
            )
        )
        max_distance *= 2
    return closure


def find_chain_roots(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve each ``node`` with a ``parent`` to its ``root``, with the number of edges traversed as ``links``.

    A root is a parent that does not itself appear as a node. Both columns are null if the chain reaches a
    cycle. Pointer jumping keeps the number of passes logarithmic in the chain length; once a pass resolves
    no new nodes, all remaining chains lead into cycles.
    """
    initial_state = edges.selectExpr(
        *scope, "node", "parent AS root", "1L AS links", "false AS settled"
    )
    jump_exprs = (
        "coalesce(next_root, root) AS root",
        "links + coalesce(next_links, 0) AS links",
        "coalesce(next_settled, true) AS settled",
    )
    state = materialize(initial_state)
    previous_unresolved_count = None
    while (unresolved_count := state.filter(~col("settled")).count()) not in (
        0,
        previous_unresolved_count,
    ):
        next_hops = state.toDF(
            *scope, "root", "next_root", "next_links", "next_settled"
        )
        for _ in range(_JUMPS_PER_PASS):
            state = lookup(state, next_hops, ["root", *scope]).selectExpr(
                *scope, "node", *jump_exprs
            )
        state = materialize(state)
        previous_unresolved_count = unresolved_count
    result_columns = [
        when(col("settled"), col(name)).alias(name) for name in ("root", "links")
    ]
    return state.select(*scope, "node", *result_columns)
