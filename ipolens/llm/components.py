"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected to, as ``doc_id`` and ``class_id``.

    ``links`` has the columns ``a`` and ``b``. Each round hangs the neighbours
    of every node onto its smallest one, first the larger neighbours and then
    the smaller ones, until every node hangs directly on the smallest of its
    component. Rounds grow with the logarithm of the longest path, no step
    gathers a component in one task, and nothing but the end of the work is
    told to the driver.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).filter("node > low")
    while True:
        both = edges.union(edges.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
        larger = both.filter("other > node").join(lowest, "node").select(F.col("other").alias("node"), "low").distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = stored(smaller.filter("node > low").union(lowest).distinct(), "components")
        # Done when every id hangs on one other, or has others hanging on it, but not both.
        ends = edges.selectExpr("node as id", "1 as hangs", "0 as holds").union(edges.selectExpr("low", "0", "1"))
        ids = ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
        if ids.filter("hangs + holds > 1").isEmpty():
            return edges.select(F.col("node").alias("doc_id"), F.col("low").alias("class_id")).union(
                edges.select("low", "low").distinct())
