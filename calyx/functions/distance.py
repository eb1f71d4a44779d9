"""Distances to a small, fixed set of centres as plain column expressions.

Centres are model-sized (k points of d values), so they are inlined as
literals: the assignment stays inside whole-stage code generation and needs
neither a join nor a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sq_distance(cols: Sequence[str | Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from the row's features to ``centre``."""
    terms = []
    for c, v in zip(cols, centre):
        x = F.col(c) if isinstance(c, str) else c
        d = x - F.lit(float(v))
        terms.append(d * d)
    return reduce(lambda a, b: a + b, terms)


def nearest_centre(cols: Sequence[str | Column], centres: Mapping[int, Sequence[float]]) -> Column:
    """``struct(sq_distance, cluster)`` of the nearest centre.

    The first place of the smallest distance decides, so a tie goes to the
    lowest id. Distances lie in an array of plain numbers: comparing a
    struct for each centre takes several times as long.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    ids = sorted(centres)
    distances = F.array(*[sq_distance(cols, centres[cid]) for cid in ids])
    smallest = F.array_min(distances)
    place = F.coalesce(F.array_position(distances, smallest), F.lit(1)).cast("int")  # without distances the lowest id
    return F.struct(smallest.alias("sq_distance"), F.element_at(F.array(*[F.lit(int(cid)).cast("int") for cid in ids]), place).alias("cluster"))


def array_sq_distance(vec: Column, centre: Sequence[float]) -> Column:
    """Squared distance between an array column and a literal point."""
    lit = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(F.zip_with(vec, lit, lambda a, b: (a - b) * (a - b)),
                       F.lit(0.0), lambda acc, t: acc + t)
