"""Small summaries of measurements that answer quantiles for any period later.

A summary is a KLL sketch: its size stays bounded however many values it has
seen, and merged sketches are as good as one of all values. With ``SIZE`` the
rank of an answer is off by far less than 1 % of the values; up to ``SIZE``
values are kept as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calyx.functions.features import stack_rows

SIZE = 1000


def summarise(rows: DataFrame, by: Sequence[str | Column], cols: Sequence[str], size: int = SIZE) -> DataFrame:
    """``by..., feature, n, summary`` of each group; later groups can be appended to a stored table."""
    wide = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(c, size).alias(c) for c in cols])
    keys = [c for c in wide.columns if c != "_n" and c not in cols]
    return wide.select(*keys, stack_rows(len(cols), [("feature", [F.lit(c) for c in cols]), ("n", [F.col("_n") for _ in cols]),
                                                     ("summary", [F.col(c) for c in cols])]))


def summary_quantiles(summaries: DataFrame, by: Sequence[str | Column], probs: Sequence[float], size: int = SIZE) -> DataFrame:
    """``by..., feature, p, n, value``, from stored summaries alone."""
    merged = summaries.groupBy(*by, "feature").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("summary", size).alias("summary"))
    answers = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.kll_sketch_get_quantile_double("summary", F.lit(float(p))).alias("value")) for p in probs])
    keys = [c for c in merged.columns if c not in ("n", "summary")]
    return merged.select(*keys, "n", F.inline(answers)).select(*keys, "p", "n", "value")
