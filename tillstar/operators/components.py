"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the edge list never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.salting import salted_left_join, with_group_totals
from tillstar.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    Each input edge links a ``node`` to a smaller ``root``.
    """
    while True:
        edges = materialize(edges.select("node", "root").distinct())
        # Converged (all components are stars) once every node with a smaller neighbour has degree 1.
        min_neighbours, metrics = materialize_with_metrics(
            _smallest_neighbours(edges), unsettled=F.count_if(F.col("edges") > 1)
        )
        if not metrics["unsettled"]:
            return edges
        edges = _small_star(_large_star(edges, min_neighbours))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Return the ``smallest`` neighbour and the degree (``edges``) of each ``id`` that has a smaller neighbour."""
    return (
        edges.withColumn("id", F.explode(F.array("node", "root")))
        .groupBy("id")
        .agg(F.min("root").alias("smallest"), F.count("*").alias("edges"))
        .where(F.col("smallest") < F.col("id"))
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each ``root`` with its smallest neighbour, if smaller. The join is salted for high-degree nodes."""
    joined = salted_left_join(
        edges,
        min_neighbours.select(F.col("id").alias("root"), "smallest"),
        "root",
        spread_by="node",
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_totals(edges, ["node"], "root", smallest=F.min("root"))
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_with_min.select(node.alias("node"), F.col("smallest").alias("root"))
