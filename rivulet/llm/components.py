"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import work_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges ``a``-``b``; nodes that are connected share a label.

    Nodes must be well-mixed integers such as hashes.  In each step every node joins the smallest of its
    neighbours and itself, and the edges are drawn between the joined nodes; that leaves a fraction of the
    nodes, so the number of steps grows with the logarithm of the longest path.  Every step is a written
    table, so a lost executor costs one step at most.
    """
    spark = edges.sparkSession
    path = work_dir(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges-0")
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")), "labels-0")
    step = 0
    while not edges.isEmpty():
        step += 1
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        joined = stored(ends.groupBy(F.col("e.a").alias("from")).agg(F.min("e.b").alias("least")).select("from", F.least("from", "least").alias("to")), f"joined-{step}")
        labels = stored(
            labels.join(joined, F.col("label") == F.col("from"), "left").select("node", F.coalesce("to", "label").alias("label")), f"labels-{step}"
        )
        first = edges.join(joined, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        moved = first.join(joined, F.col("b") == F.col("from")).select("a", F.col("to").alias("b")).where("a <> b")
        edges = stored(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"edges-{step}")
    return labels
