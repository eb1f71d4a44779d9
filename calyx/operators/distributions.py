"""Ranks of values within groups of any size, and distances between distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calyx.operators.quantiles import value_band
from calyx.session import write_table


def with_shares(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n``, ``below`` and ``up_to``: a group's size and the shares of it below a value and up to it.

    ``counted`` is a written table with one row ``keys..., value, copies`` for
    each distinct value. Running sums go over bands of nearly equal values
    first and then within a band, so no task sorts a large group whole. In a
    group without copies the shares are null.
    """
    banded = counted.withColumn("_band", value_band("value"))
    so_far = Window.unboundedPreceding, Window.currentRow
    group = Window.partitionBy(*keys)
    bands = (banded.groupBy(*keys, "_band").agg(F.sum("copies").alias("_held"))
             .withColumns({"n": F.sum("_held").over(group), "_before": F.sum("_held").over(group.orderBy("_band").rowsBetween(*so_far)) - F.col("_held")})
             .drop("_held"))
    up_to = F.col("_before") + F.sum("copies").over(Window.partitionBy(*keys, "_band").orderBy("value").rowsBetween(*so_far))
    return (banded.join(bands, [*keys, "_band"]).withColumn("_rank", up_to)
            .withColumns({"up_to": F.try_divide("_rank", "n"), "below": F.try_divide(F.col("_rank") - F.col("copies"), "n")})
            .drop("_band", "_before", "_rank"))


def greatest_share_gaps(samples: DataFrame, base: DataFrame, by: Sequence[str]) -> DataFrame:
    """Kolmogorov-Smirnov distance of each group's values from those of ``base``: ``by..., feature, n, distance``.

    ``samples`` has rows ``by..., feature, value`` and ``base`` rows
    ``feature, value``. Both shares only change at values, and the base's
    share never falls, so the greatest gap lies at a value of the sample or
    just below one. The distance is null if the base has no values.
    """
    copies = F.count(F.lit(1)).alias("copies")
    own = write_table(samples.groupBy(*by, "feature", "value").agg(copies), "sample-values")
    # The sample's values enter the base without copies, to find their place in it.
    places = base.groupBy("feature", "value").agg(copies).union(own.select("feature", "value", F.lit(0).cast("long")).distinct())
    held = write_table(places.groupBy("feature", "value").agg(F.sum("copies").alias("copies")), "base-values")
    told = with_shares(held, ["feature"]).select("feature", "value", F.col("up_to").alias("_up_to"), F.col("below").alias("_below"))
    gap = F.greatest(F.abs(F.col("up_to") - F.col("_up_to")), F.abs(F.col("below") - F.col("_below")))
    return with_shares(own, [*by, "feature"]).join(told, ["feature", "value"]).groupBy(*by, "feature").agg(F.max("n").alias("n"), F.max(gap).alias("distance"))
