"""Connected components and PageRank using joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from wardlake.operators.joins import lookup
from wardlake.storage.scratch import materialize

_ITERATIONS_PER_PASS = 7


def build_star_edges(block_members: DataFrame) -> DataFrame:
    """Build an edge from each ``node`` (``high``) to the smallest node in its ``block`` (``low``).

    This connects a block of n nodes with n - 1 edges instead of all pairs. Null blocks produce no edges.
    """
    block_members = block_members.dropna().distinct()
    blocks = block_members.groupBy("block").agg(
        F.min("node").alias("low"), count("*").alias("size")
    )
    joined = lookup(block_members, blocks.filter(col("size") > 1), ["block"], "inner")
    return joined.filter(col("node") != col("low")).select(
        col("node").alias("high"), "low"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. That smallest node itself is omitted.

    Each edge joins a ``high`` node to a smaller ``low`` node. Edges are rewired until every component is a star,
    which converges in few iterations even for long chains (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014).
    """
    edges = materialize(
        edges.select("high", "low").distinct().withColumn("rewired", lit(True))
    )
    while not edges.filter("rewired").isEmpty():
        large_star = lookup(edges, _min_neighbour(edges, "low"), ["low"]).selectExpr(
            "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS rewired"
        )
        small_star = lookup(
            large_star, _min_neighbour(large_star, "high"), ["high"]
        ).selectExpr(
            "if(low = smallest, high, low) AS high",
            "smallest AS low",
            "rewired OR low != smallest AS rewired",
        )
        edges = materialize(
            small_star.groupBy("high", "low").agg(bool_or("rewired").alias("rewired"))
        )
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` with a fixed number of power iterations from uniform scores.

    ``edges`` has one row per ``source`` and ``target`` with a ``weight``; both inputs are scanned several times.
    A node distributes the damped part of its score along its outgoing edges and the rest uniformly to all
    nodes; a dangling node distributes all of it uniformly. A virtual *teleport* node (null) holds the uniform
    part, so each iteration is one join and one aggregation, with no total to collect in between.
    """
    teleport_node = lit(None).cast(nodes.schema["node"].dataType)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = lookup(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("rate")
    )
    transitions = edge_transitions.union(
        nodes.select(teleport_node, "node", lit(1 / max(nodes.count(), 1)))
    )

    # Each transition also credits the teleport node with what its target will distribute uniformly next iteration.
    teleport_probability = when(col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    with_target_weights = lookup(
        transitions, out_weights.withColumnRenamed("source", "target"), ["target"]
    )
    teleport_transitions = with_target_weights.groupBy("source").agg(
        teleport_node.alias("target"), F.sum(col("rate") * teleport_probability)
    )
    transition_matrix = materialize(
        transitions.union(teleport_transitions).withColumnRenamed("source", "node")
    )

    # The teleport node's outgoing rates are the uniform initial scores.
    scores = (
        transition_matrix.filter(col("node").isNull())
        .select("target", "rate")
        .toDF("node", "score")
    )
    for iteration in range(1, iterations + 1):
        contributions = lookup(
            transition_matrix, scores, ["node"], "inner", match_nulls=True
        )
        scores = (
            contributions.groupBy("target")
            .agg(expr("sum(score * rate)"))
            .toDF("node", "score")
        )
        if iteration % _ITERATIONS_PER_PASS == 0:
            scores = materialize(scores)
    return scores.filter(col("node").isNotNull())


def _min_neighbour(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key, "smallest")
