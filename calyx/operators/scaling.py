"""Feature scaling: fitted on one frame, applied to any other.

A fit is one aggregation returning a few numbers per feature (model-sized);
a transform is a projection with those numbers inlined as literals, so it
fuses with neighbouring projections into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.operators.bounded import collect_bounded


@dataclass(frozen=True)
class MinMaxModel:
    """Per-feature data bounds and the target range ``[lo, hi]``."""
    cols: tuple[str, ...]
    mins: tuple[float | None, ...]
    maxs: tuple[float | None, ...]
    lo: float = 0.0
    hi: float = 1.0

    def column(self, i: int, src: Column | None = None) -> Column:
        x = F.col(self.cols[i]) if src is None else src
        mn, mx = self.mins[i], self.maxs[i]
        if mn is None or mx is None:
            return F.lit(None).cast("double")
        if mx == mn:
            return F.when(x.isNotNull(), F.lit((self.hi + self.lo) / 2.0))
        return (x - F.lit(mn)) / F.lit(mx - mn) * F.lit(self.hi - self.lo) + F.lit(self.lo)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column by its rescaled value."""
        return df.withColumns({c: self.column(i) for i, c in enumerate(self.cols)})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.mins[i], self.maxs[i], self.lo, self.hi) for i, c in enumerate(self.cols)]
        return spark.createDataFrame(rows, "feature string, min double, max double, lo double, hi double")


def _number(c: str) -> Column:
    """The column with NaN treated as missing (Spark orders NaN above every number)."""
    return F.when(~F.isnan(c), F.col(c))


def minmax_fit(df: DataFrame, cols: Sequence[str], lo: float = 0.0, hi: float = 1.0) -> MinMaxModel:
    """Learn each column's min and max (one aggregation); NaN is ignored by the fit."""
    row = collect_bounded(df.agg(*[F.min(_number(c)) for c in cols], *[F.max(_number(c)) for c in cols]), 1)[0]
    d = len(cols)
    return MinMaxModel(tuple(cols), tuple(row[:d]), tuple(row[d:]), lo, hi)


@dataclass(frozen=True)
class StandardModel:
    """Per-feature mean and sample stddev; the transform divides by the stddev.

    ``with_mean`` subtracts the mean first. A stddev of zero (constant
    feature or one row) gives 0.0.
    """
    cols: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]
    with_mean: bool = False

    def column(self, i: int, src: Column | None = None) -> Column:
        x = F.col(self.cols[i]) if src is None else src
        mean, sd = self.means[i], self.stds[i]
        centred = x - F.lit(mean) if self.with_mean and mean is not None else x
        if sd is None or sd == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return centred / F.lit(sd)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(i) for i, c in enumerate(self.cols)})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.means[i], self.stds[i]) for i, c in enumerate(self.cols)]
        return spark.createDataFrame(rows, "feature string, mean double, stddev double")


def standard_fit(df: DataFrame, cols: Sequence[str], with_mean: bool = False) -> StandardModel:
    """Learn each column's mean and sample stddev (n-1), one aggregation."""
    row = collect_bounded(df.agg(*[F.avg(c) for c in cols], *[F.stddev_samp(c) for c in cols]), 1)[0]
    d = len(cols)
    stds = tuple(0.0 if s is None else s for s in row[d:])
    return StandardModel(tuple(cols), tuple(row[:d]), stds, with_mean)


@dataclass(frozen=True)
class RangeUnitModel:
    """Min-max to [0, 1] followed by unit-variance scaling, fused.

    Dividing ``(x - min) / (max - min)`` by its sample stddev cancels the
    range, leaving ``(x - min) / sd(x)``: one aggregation (min and stddev
    of the raw feature) fits both stages. A feature with sd 0 maps to 0.
    """
    cols: tuple[str, ...]
    mins: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    def column(self, i: int, src: Column | None = None) -> Column:
        x = F.col(self.cols[i]) if src is None else src
        mn, sd = self.mins[i], self.stds[i]
        if mn is None:
            return F.lit(None).cast("double")
        if sd is None or sd == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mn)) / F.lit(sd)

    def scale_point(self, point: Sequence[float]) -> list[float]:
        """Scale one raw point (a centre, say) the same way as the rows."""
        out = []
        for v, mn, sd in zip(point, self.mins, self.stds):
            out.append(0.0 if not sd else (v - mn) / sd)
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(i) for i, c in enumerate(self.cols)})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.mins[i], self.stds[i]) for i, c in enumerate(self.cols)]
        return spark.createDataFrame(rows, "feature string, min double, stddev double")


def range_unit_fit(df: DataFrame, cols: Sequence[str]) -> RangeUnitModel:
    """Fit :class:`RangeUnitModel`: min (NaN ignored) and sample stddev of each raw column."""
    row = collect_bounded(df.agg(*[F.min(_number(c)) for c in cols], *[F.stddev_samp(c) for c in cols]), 1)[0]
    d = len(cols)
    return RangeUnitModel(tuple(cols), tuple(row[:d]), tuple(0.0 if s is None else s for s in row[d:]))
