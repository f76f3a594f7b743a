"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipplan.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component.

    ``edges`` has two columns of identifiers; direction, repeats and loops don't
    matter. Nodes that are missing from the result are their own component.

    Every round first hangs each node's larger neighbours on its smallest neighbour,
    then each node and its smaller neighbours, until all edges point at the smallest
    node of their component. The rounds grow with the logarithm of the longest path,
    and each is written to the shared folder, so lineage stays short.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = written(
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct(), "links"
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = hung.groupBy("hi").agg(F.min("lo").alias("m"))
        pairs = hung.join(least, "hi")
        edges = written(
            pairs.select("lo", "m").where("lo <> m").toDF("hi", "lo").union(least.toDF("hi", "lo")).distinct(), "links"
        )
