"""Bringing a provably small result to the driver, with a checked size.

Models and lookup tables (centres, per-cluster statistics, distinct labels)
are small by construction, yet nothing about the data promises it. Every
collect in this package goes through :func:`collect_bounded`, which fetches
at most ``limit + 1`` rows and fails loudly when the bound is exceeded,
rather than pulling an unbounded result through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class TooManyRows(RuntimeError):
    """A result meant to be small was not."""


def collect_bounded(df: DataFrame, limit: int, what: str = "result") -> list[Row]:
    """Collect ``df`` when it has at most ``limit`` rows, else raise."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRows(f"{what} has more than {limit} rows; refusing to collect it")
    return rows
