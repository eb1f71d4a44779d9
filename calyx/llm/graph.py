"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calyx.session import write_table


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Each row ``a, b`` with the smallest ``b`` of its ``a``; a frequent ``a`` is aggregated in parts."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the smallest node it can reach.

    Each step moves links towards the smallest neighbour, until all links of a
    component meet in its root. Two sums a step reach the driver. Links from a
    node to itself and repeated links don't matter; no links give no rows.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before: tuple[int, object] = (0, None)  # of a table without links
    while True:
        both = _towards_smallest(now.union(now.select("b", "a")))
        far = both.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a <> b").distinct()
        near = _towards_smallest(far)
        now = write_table(near.select("a", F.col("least").alias("b"))
                          .union(near.where("b <> least").select("b", "least")).distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        before = state


def merged_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots``, as :func:`components` gives them, after more links ``a, b``.

    Only the roots that the links lead to are joined anew, so the work follows
    the new links and not the components there are. Nodes may be new.
    """
    ends = links
    for end in "ab":
        ends = (ends.join(roots.select(F.col("node").alias(end), F.col("root").alias("_root")), end, "left")
                .withColumn(end, F.coalesce("_root", end)).drop("_root"))
    higher = components(ends)
    moved = higher.select(F.col("node").alias("root"), F.col("root").alias("_to"))
    return write_table(roots.join(moved, "root", "left").select("node", F.coalesce("_to", "root").alias("root"))
                       .union(higher.join(roots, "node", "left_anti")), "components")
