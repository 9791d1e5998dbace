"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tuneloom.llm.workspace import Materializer
from tuneloom.operators.joins import skew_aware_join


def connected_components(pairs: DataFrame, store: Materializer) -> DataFrame:
    """Given (`row`, `other`) edges, return each connected `row` with `root`, the smallest node in its component.

    Roots themselves are omitted. Each step is materialized, so losing an executor recomputes at most part of one step.
    """
    edges = pairs.select(
        greatest("row", "other").alias("high"), least("row", "other").alias("low")
    )
    for step in cycle([_large_star, _small_star]):
        edges = store(edges.filter(col("high") != col("low")).distinct())
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        nodes = store(
            endpoints.groupBy("node").agg(
                F.min("low").alias("least"), count("*").alias("degree")
            )
        )
        if nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty():
            return edges.toDF("row", "root")
        edges = step(edges, nodes).toDF("high", "low")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, nodes.withColumnRenamed("node", "low"), "low", "degree", "high"
    )
    return joined.select("high", "least")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_aware_join(
        edges, nodes.withColumnRenamed("node", "high"), "high", "degree", "low"
    )
    return joined.select("low", "least").union(nodes.select("node", "least"))
