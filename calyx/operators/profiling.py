"""Descriptive statistics, correlation and quantiles of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calyx.functions.features import stack_rows


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, per group.

    One aggregation with every statistic of every column (partial and
    final hash aggregate), then reshaped to one row per ``(by..., feature)``.
    The stddev divides by n-1 and is null for a single row.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"mean_{c}"),
                 F.stddev_samp(c).alias(f"sd_{c}"), F.min(c).alias(f"min_{c}"),
                 F.max(c).alias(f"max_{c}")]
    wide = df.groupBy(*by).agg(*aggs)
    fields = [
        ("feature", [F.lit(c) for c in cols]),
        ("n", [F.col(f"n_{c}") for c in cols]),
        ("mean", [F.col(f"mean_{c}") for c in cols]),
        ("stddev", [F.col(f"sd_{c}") for c in cols]),
        ("min", [F.col(f"min_{c}") for c in cols]),
        ("max", [F.col(f"max_{c}") for c in cols]),
    ]
    return wide.select(*by, stack_rows(len(cols), fields))


def pearson_r(a: str, b: str) -> Column:
    """Pearson r of two columns, NaN when either is constant, null below 2 rows.

    Written as ``covar_samp / (sd_a * sd_b)`` with a guarded division:
    ``corr`` raises on a constant column under ANSI mode.
    """
    n = F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), 1))
    r = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
    return F.when(n < 2, F.lit(None).cast("double")).when(r.isNull(), F.lit(float("nan"))).otherwise(r)


def correlation_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                       ordered: bool = True) -> DataFrame:
    """Pearson correlation of column pairs, per group, in long form.

    ``ordered=True`` gives every ordered pair (d*d rows, unit diagonal, NaN for
    two columns with fewer than two rows);
    otherwise the d*(d-1)/2 pairs ``a`` before ``b``, with the row count n.
    All pairs come from one aggregation pass.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), *[pearson_r(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    r = {pair: F.col(f"_r{i}") for i, pair in enumerate(pairs)}
    if ordered:  # a column agrees with itself; too few rows say nothing about two
        nan = F.lit(float("nan"))
        r = {(a, b): F.lit(1.0) if a == b else F.coalesce(r.get((a, b), r.get((b, a))), nan) for a in cols for b in cols}
    out = wide.select(*by, "_n", stack_rows(len(r), [("feature_a", [F.lit(a) for a, _ in r]), ("feature_b", [F.lit(b) for _, b in r]),
                                                     ("r", list(r.values()))]))
    if ordered:
        return out.drop("_n")
    return out.select(*by, "feature_a", "feature_b", F.col("_n").alias("n"), "r")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000, by: Sequence[str] = ()) -> DataFrame:
    """Approximate quantiles, rank error at most n / ``accuracy``.

    ``percentile_approx`` keeps a mergeable summary per task, so the work is
    one scan with partial aggregation. Output ``(by..., feature, p, value)``.
    """
    arr = F.array(*[F.lit(float(p)) for p in probs])
    wide = df.groupBy(*by).agg(*[F.percentile_approx(c, arr, accuracy).alias(f"_q_{c}") for c in cols])
    fields = [("feature", [F.lit(c) for c in cols]), ("_qs", [F.col(f"_q_{c}") for c in cols])]
    long = wide.select(*by, stack_rows(len(cols), fields))
    return long.select(*by, "feature", F.posexplode("_qs").alias("_i", "value")) \
        .select(*by, "feature", F.element_at(arr, F.col("_i") + 1).alias("p"), "value")
