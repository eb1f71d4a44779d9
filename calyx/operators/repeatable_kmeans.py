"""Seeded k-means whose result depends on the rows alone, not on how they are stored.

Order, copies spread over files and the number of partitions change nothing:

* equal rows are counted first, so a fit works on distinct points with weights;
* starting centres are drawn as in k-means++, by a hash of seed, step and point:
  the draw is the smallest of all points' waiting times, one aggregate a step;
* sums are decimal or whole numbers, which add up to the same in any order.

All seeds are fitted together. In a step each task compares its points with
the centres of all seeds and gives one row of sums for each centre. The
centres are data of the tasks, not part of an expression, so Spark need not
compile a new plan in each step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calyx.functions.distance import nearest_centre
from calyx.operators.bounded import collect_bounded
from calyx.operators.clustering import MAX_CENTRES
from calyx.operators.readings import in_even_tasks
from calyx.operators.scaling import RangeUnitModel, minmax_fit

WEIGHT = "weight"
#: Points summed at once in doubles, which is exact for whole numbers up to 2**53; no part of a number is above 2**38.
BLOCK = 1 << 14


@dataclass(frozen=True)
class SeededFit:
    """Centres from one seed, and the summed squared distance of all rows to their nearest one."""
    seed: int
    centres: dict[int, list[float]]
    total: float


def weighted_points(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct points and how many rows have each."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(WEIGHT))


def _exact_sum(x: Column) -> Column:
    return F.sum(x.cast("decimal(38,18)"))


def exact_range_unit_fit(points: DataFrame, cols: Sequence[str]) -> RangeUnitModel:
    """As ``range_unit_fit``, from weighted points and to the last digit the same for the same rows."""
    bounds = minmax_fit(points, cols)
    share = [F.col(WEIGHT) * bounds.column(i) for i in range(len(cols))]
    sums = [_exact_sum(s) for s in share] + [_exact_sum(s * bounds.column(i)) for i, s in enumerate(share)]
    n, *found = collect_bounded(points.agg(F.sum(WEIGHT), *sums), 1)[0]
    stds = []
    for low, high, one, two in zip(bounds.mins, bounds.maxs, found, found[len(cols):]):
        if not n or n < 2 or low == high:
            stds.append(0.0)
        else:
            variance = (Fraction(two) - Fraction(one) ** 2 / n) / (n - 1)
            stds.append(math.sqrt(max(variance, 0)) * (high - low))
    return RangeUnitModel(tuple(cols), bounds.mins, tuple(stds))


def _starts(points: DataFrame, cols: Sequence[str], k: int, seeds: Sequence[int]) -> dict[int, dict[int, list[float]]]:
    """Up to ``k`` distinct points for each seed, far ones likelier; fewer if there are fewer."""
    centres: dict[int, dict[int, list[float]]] = {seed: {} for seed in seeds}
    for step in range(k):
        draws = []
        for seed in seeds:
            luck = (F.pmod(F.xxhash64(F.lit(seed), F.lit(step), *cols), F.lit(1 << 52)) + 0.5) / float(1 << 52)
            chance = F.col(WEIGHT) * (nearest_centre(cols, centres[seed])["sq_distance"] if step and centres[seed] else F.lit(1.0))
            draws.append(F.min(F.when(chance > 0, F.struct((-F.log(luck) / chance).alias("wait"), *cols))))
        for seed, drawn in zip(seeds, collect_bounded(points.agg(*draws), 1)[0]):
            if drawn is not None:
                centres[seed][step] = [drawn[c] for c in cols]
    return centres


def _parts(x: np.ndarray) -> np.ndarray:
    """Numbers as quarters and the rest in units of ``2**-40``: whole numbers, so sums don't depend on the order."""
    quarters = np.floor(4 * x)
    return np.stack([quarters, np.rint((4 * x - quarters) * 2.0**38)])


def _value(quarters: int, rest: int) -> Fraction:
    return Fraction((quarters << 38) + rest, 1 << 40)


def _block_sums(weight: np.ndarray, x: np.ndarray, grids: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """For each grid of centres a row for each centre: weight of its points, and parts of their sums and squared distances."""
    shares = np.concatenate([weight[None], *map(_parts, np.nan_to_num(weight * x)), np.zeros((2, weight.size))])
    for grid in grids:
        apart = np.stack([sum((a - b) ** 2 for a, b in zip(x, centre)) for centre in grid])
        near = apart.argmin(axis=0)  # ties go to the first
        shares[-2:] = _parts(np.nan_to_num(weight * apart.min(axis=0)))
        yield ((near == np.arange(len(grid))[:, None]).astype(float) @ shares.T).astype(np.int64)


def _nearest(points: DataFrame, cols: Sequence[str], centres: Sequence[dict[int, list[float]]]) -> tuple[dict[tuple[int, int], list[float]], list[float]]:
    """Mean of the rows nearest to each centre, by place in ``centres`` and cluster, and each place's summed squared distance."""
    ids = [sorted(c) for c in centres]
    grids = [np.array([c[i] for i in own]) for c, own in zip(centres, ids)]
    names = [f"_{i}" for i in range(2 * len(cols) + 3)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((len(grid), len(names)), np.int64) for grid in grids]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                weight, *x = (column.to_numpy(zero_copy_only=False).astype(float) for column in batch.slice(at, BLOCK).columns)
                for total, more in zip(found, _block_sums(weight, np.stack(x), grids)):
                    total += more
        keys = np.array([(i, cluster) for i, own in enumerate(ids) for cluster in own])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.hstack([keys, np.concatenate(found)]).T], names=["fit", "cluster", *names])

    schema = ", ".join(f"{c} long" for c in ("fit", "cluster", *names))
    each = points.select(WEIGHT, *cols).mapInArrow(sums, schema).repartition(1)  # a few rows from each task
    rows = collect_bounded(each.groupBy("fit", "cluster").agg(*[F.sum(c).alias(c) for c in names]), MAX_CENTRES, "clusters")
    means, totals = {}, [Fraction(0)] * len(centres)
    for fit, cluster, n, *parts in rows:
        *summed, apart = (_value(a, b) for a, b in zip(parts[::2], parts[1::2]))
        totals[fit] += apart
        if n:
            means[fit, cluster] = [float(x / n) for x in summed]
    return means, [float(t) for t in totals]


def repeatable_fits(points: DataFrame, cols: Sequence[str], k: int, seeds: Sequence[int], max_steps: int = 100, tol: float = 1e-4) -> list[SeededFit]:
    """One k-means fit for each seed on weighted points, each until no centre moves more than ``tol``.

    A centre without rows stays where it is. Fewer distinct points than ``k``
    give as many centres as there are points, and no points give no fits.
    """
    points = in_even_tasks(points.select(WEIGHT, *cols)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = _starts(points, cols, k, seeds)
        if not all(centres.values()):
            return []
        moving = list(seeds)
        for _ in range(max_steps):
            means, _ = _nearest(points, cols, [centres[seed] for seed in moving])
            still = []
            for i, seed in enumerate(moving):
                new = {c: means.get((i, c), point) for c, point in centres[seed].items()}
                if max(math.dist(new[c], point) for c, point in centres[seed].items()) > tol:
                    still.append(seed)
                centres[seed] = new
            moving = still
            if not moving:
                break
        _, totals = _nearest(points, cols, [centres[seed] for seed in seeds])
    finally:
        points.unpersist()
    return [SeededFit(seed, centres[seed], total) for seed, total in zip(seeds, totals)]


def tightest(fits: Sequence[SeededFit], margin: float = 1e-4) -> SeededFit:
    """The fit with the lowest seed among those whose total is within ``margin`` of the smallest."""
    least = min(fit.total for fit in fits)
    return min((fit for fit in fits if fit.total <= least * (1 + margin)), key=lambda fit: fit.seed)
