"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.rows import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex: vertex, component. ``edges`` has a and b.

    Every vertex points to the smallest one known to be in its component. Each round joins those
    pointers to the edges, keeps the edges between different components only, and follows pointers
    of pointers, so the rounds grow with the logarithm of the longest path. Vertices of any degree
    are fine: neighbours are only ever reduced to their minimum.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    label = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    while not edges.isEmpty():
        # edges now link components; each hooks onto its smallest neighbour if that is smaller
        hook = edges.groupBy("a").agg(F.min("b").alias("b"))
        hook = saved(hook)
        while True:  # follow hooks to their ends
            up = hook.toDF("b", "c")
            further = saved(hook.join(up, "b", "left").select("a", F.coalesce("c", "b").alias("b"), F.col("c").isNotNull().alias("moved")))
            hook = further.select("a", "b")
            if further.where("moved").isEmpty():
                break
        to = hook.toDF("component", "root")
        label = saved(label.join(to, "component", "left").select("vertex", F.coalesce("root", "component").alias("component")))
        ends = edges.join(hook.toDF("a", "ra"), "a", "left").join(hook.toDF("b", "rb"), "b", "left").select(
            F.coalesce("ra", "a").alias("a"), F.coalesce("rb", "b").alias("b")).where("a != b")
        edges = saved(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return label
