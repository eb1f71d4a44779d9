"""Exact quantiles by rank, in one plan for every size.

The p-quantile of n values is the value of rank ``ceil(p*n)`` in ascending
order, with no interpolation; equal values each take a rank (Spark's
``percentile_disc``). ``percentile_disc`` gathers every distinct value of a
group in one buffer, which does not survive a large group. Here:

1. copies of a value are counted, so ties cost nothing from here on;
2. values are counted per band of nearly equal size, and a running sum over
   a group's bands (some thousands at most) finds the band of each rank;
3. a running sum over the distinct values of those bands alone picks the value.

So no task sorts more than one band of one group, and nothing reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bands for each factor e in size: values of one band lie within 1.6 % of each other.
BANDS_PER_E = 64
#: Above the highest band number that a double can reach.
BAND_SHIFT = 50_000


def value_band(value: str) -> Column:
    """A number that never falls as the value grows; zero is a band of its own."""
    size = F.floor(F.least(F.log(F.abs(value)) * BANDS_PER_E, F.lit(float(BAND_SHIFT)))) + BAND_SHIFT
    return F.when(F.col(value) > 0, size).when(F.col(value) < 0, -size).otherwise(F.lit(0))


def _rank(p: float, n: str) -> Column:
    """``ceil(p * n)`` in decimal arithmetic (0.3 * 10 is 3), and at least 1."""
    return F.greatest(F.lit(1), F.ceil(F.lit(Decimal(str(p))) * F.col(n))).cast("long")


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles per group and column: ``(by..., feature, p, value)``.

    Null and NaN values are ignored. Groups with no values give no rows; a
    null group key is a group.
    """
    keys = [*by, "feature"]
    counted = (df.select(*by, *cols).unpivot(list(by), list(cols), "feature", "value")
               .where(F.col("value").isNotNull() & ~F.isnan("value"))
               .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_copies")).withColumn("_band", value_band("value")))

    group = Window.partitionBy(*keys)
    so_far = Window.unboundedPreceding, Window.currentRow
    ranks = F.array(*[F.struct(F.lit(float(p)).alias("p"), _rank(p, "_n").alias("_rank")) for p in probs])
    wanted = (counted.groupBy(*keys, "_band").agg(F.sum("_copies").alias("_held"))
              .withColumns({"_n": F.sum("_held").over(group),
                            "_below": F.sum("_held").over(group.orderBy("_band").rowsBetween(*so_far)) - F.col("_held")})
              .select(*keys, "_band", "_held", "_below", F.inline(ranks))
              .where((F.col("_rank") > F.col("_below")) & (F.col("_rank") <= F.col("_below") + F.col("_held"))))

    on = [*keys, "_band"]
    wanted = wanted.select(*[F.col(k).alias(f"_of_{k}") for k in on], "_below", "p", "_rank")
    inside = Window.partitionBy(*on, "p").orderBy("value").rowsBetween(*so_far)
    reached = F.col("_below") + F.sum("_copies").over(inside)
    return (counted.join(wanted, [counted[k].eqNullSafe(wanted[f"_of_{k}"]) for k in on])
            .withColumn("_reached", reached)
            .where((F.col("_reached") >= F.col("_rank")) & (F.col("_reached") - F.col("_copies") < F.col("_rank")))
            .select(*keys, "p", "value"))


def exact_group_quantile(df: DataFrame, by: Sequence[str], value: str, p: float = 0.5, out: str | None = None) -> DataFrame:
    """Exact p-quantile of one column for each group: ``(by..., out)``.

    As :func:`exact_quantiles`, in one column per group.
    """
    return exact_quantiles(df, [value], [p], by).select(*by, F.col("value").alias(out or f"{value}_p"))
