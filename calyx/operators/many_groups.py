"""Nearest group means and silhouettes for any number of groups.

The group means are a written table. They come to the driver in blocks of
about ``BLOCK`` and enter a plan as literals; each row keeps the smallest
distance of all blocks so far. A handful of groups is one block, and so one
pass. More blocks take more passes, and the rows are written in between, so
neither the driver nor a plan ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from calyx.functions.distance import sq_distance
from calyx.operators.bounded import collect_bounded
from calyx.session import write_table

BLOCK = 500


def group_means(rows: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """A written table of each non-null group: ``key, n, point`` (the means) and ``spread`` (summed population variance)."""
    spread = reduce(lambda a, b: a + b, [F.var_pop(c) for c in cols])
    return write_table(rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in cols]).alias("point"), spread.alias("spread")), "group-means")


def _blocks(groups: DataFrame) -> Iterator[list[Row]]:
    parts = -(-groups.count() // BLOCK)
    for part in range(parts):
        # Dealt by hash, so a block can only be a little larger than asked for.
        yield collect_bounded(groups.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part), 4 * BLOCK + 100, "a block of groups")


def _with_least(rows: DataFrame, groups: DataFrame, offer: Callable[[Row], Column], out: str) -> DataFrame:
    """Add ``out``, the least of what all groups offer; nulls are no offers."""
    found = None
    for block in _blocks(groups):
        if found is not None:
            rows = write_table(rows.withColumn(out, found), "nearest-so-far")
        offers = [offer(group) for group in sorted(block, key=lambda r: r["key"])] + ([F.col(out)] if found is not None else [])
        found = offers[0] if len(offers) == 1 else F.least(*offers)
    return rows.withColumn(out, found) if found is not None else rows.withColumn(out, F.lit(None))


def with_nearest_group(rows: DataFrame, distance: Callable[[Sequence[float]], Column], groups: DataFrame, out: str) -> DataFrame:
    """Add the key of the group whose ``point`` is nearest (ties to the smallest key; null without groups).

    ``distance`` gives the distance of a row to a point.
    """
    if groups.isEmpty():
        return rows.withColumn(out, F.lit(None).cast(groups.schema["key"].dataType))
    kind = groups.schema["key"].dataType
    near = _with_least(rows, groups, lambda g: F.struct(distance(g["point"]).alias("d"), F.lit(g["key"]).cast(kind).alias("key")), "_nearest")
    return near.withColumn(out, F.col("_nearest.key")).drop("_nearest")


def silhouette_of_groups(rows: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """``n, silhouette`` over the rows with a group, as :func:`calyx.operators.evaluation.silhouette` defines it."""
    rows = rows.where(F.col(key).isNotNull()).select(key, *cols)
    groups = group_means(rows, cols, key)
    near = _with_least(rows, groups, lambda g: F.when(F.col(key) != F.lit(g["key"]), sq_distance(cols, g["point"]) + F.lit(g["spread"])), "_b")
    own = near.join(groups, F.col(key) == groups["key"])
    to_mean = reduce(lambda a, b: a + b, [(F.col(c) - F.col("point")[i]) * (F.col(c) - F.col("point")[i]) for i, c in enumerate(cols)])
    a = F.when(F.col("n") > 1, (to_mean + F.col("spread")) * F.col("n") / (F.col("n") - 1))
    top = F.greatest("_a", "_b")
    score = F.when(F.col("_b").isNotNull(), F.when(F.col("_a").isNull() | (top == 0), 0.0).otherwise((F.col("_b") - F.col("_a")) / top))
    return own.withColumn("_a", a).agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("silhouette"))
