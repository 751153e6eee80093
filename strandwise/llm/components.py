"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    nvl,
    posexplode,
    when,
)

from strandwise.llm.frames import broadcast_or_salted_join, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to the minimum id in its component.

    The minimum id is returned as ``component_id`` and has no row of its own. The number of
    iterations grows with the logarithm of the component size, and no step collects all of a
    node's edges in a single task.
    """
    edges = links.select(greatest(*links.columns).alias("node"), least(*links.columns))
    edges = stored(edges.toDF("node", "parent").filter("node != parent").distinct())
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        edges = stored(next(steps)(edges).toDF("node", "parent").distinct())
    return edges.toDF("doc_id", "component_id")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    new_child = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return broadcast_or_salted_join(edges, _min_parents(edges), "node").select(
        new_child, "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    return broadcast_or_salted_join(edges, min_parents, "parent", "left").select(
        "node", nvl("lowest", "parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        (count("*") * F.max("is_child")).alias("links")
    )
    return degrees.filter("links > 1").count() == 0
