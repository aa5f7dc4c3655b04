"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for each node of an edge, with the smallest node reachable.

    Each pass gives a node the smallest label among its neighbours and then
    the label of its label, so the passes grow with the logarithm of the
    longest path.  Edges with a null end are ignored.
    """
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    ends = written(ends.union(ends.select("b", "a")).distinct(), "components")
    labels = written(ends.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "components")
    while True:
        reach = ends.join(labels, ends["b"] == labels["node"]).groupBy(F.col("a").alias("n")).agg(F.min("label").alias("near"))
        stepped = labels.join(reach, labels["node"] == reach["n"]).select(
            "node", F.least("label", "near").alias("label"), F.col("label").alias("before")
        )
        jump = stepped.select(F.col("node").alias("n"), F.col("label").alias("far"))
        jumped = stepped.join(jump, stepped["label"] == jump["n"]).select("node", F.least("label", "far").alias("label"), "before")
        jumped = written(jumped, "components")
        labels = jumped.select("node", "label")
        if jumped.where("label != before").isEmpty():
            return labels.withColumnRenamed("label", "component")
