"""The measurement features and the tests a usable value must pass."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four measured lengths, in the order every vector and report uses.
FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def is_ok_value(col: str | Column) -> Column:
    """True when a value is present, not NaN and above zero.

    NaN sorts above every number in Spark, so ``x > 0`` alone would let it
    through; the explicit NaN test is needed.
    """
    x = F.col(col) if isinstance(col, str) else col
    return x.isNotNull() & ~F.isnan(x) & (x > 0)


def all_ok(cols: Sequence[str] = FEATURES) -> Column:
    """True when every listed feature passes :func:`is_ok_value`."""
    return reduce(lambda a, b: a & b, [is_ok_value(c) for c in cols])


def valid_rows(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Keep rows whose features are all present, not NaN and positive."""
    return df.where(all_ok(cols))


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str] = FEATURES,
            name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot feature columns into ``(ids..., feature, value)`` rows."""
    return df.unpivot(list(ids), list(cols), name, value)


def stack_rows(n_items: int, fields: Sequence[tuple[str, Sequence[Column]]]) -> Column:
    """A ``stack`` generator that turns one wide row into ``n_items`` rows.

    ``fields`` holds ``(output name, [one column per item])``. Used to
    reshape aggregates with one group of columns per feature into one row
    per feature without another pass over the data.
    """
    args: list[Column] = [F.lit(n_items)]
    for i in range(n_items):
        for _, cols in fields:
            args.append(cols[i])
    return F.stack(*args).alias(*[name for name, _ in fields])
