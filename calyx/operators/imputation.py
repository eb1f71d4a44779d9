"""Missing measurements filled by linear functions of the measured ones.

For each set of measured features there is one least-squares function for
each of the others. All of them follow from the means and covariances of the
complete rows, so fitting is one aggregate whatever the number of rows, and
filling is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calyx.functions.features import is_ok_value
from calyx.operators.bounded import collect_bounded


@dataclass(frozen=True)
class GapFiller:
    """Means and covariances of complete rows; ``means`` is None if there were none."""
    cols: tuple[str, ...]
    means: np.ndarray | None
    covariance: np.ndarray | None

    def function(self, gap: int, measured: Sequence[int]) -> tuple[float, np.ndarray]:
        """Constant term and weights of the measured features for one missing feature, by places in ``cols``.

        Features that follow from each other leave the weights open; the smallest ones are taken.
        """
        spread = np.sqrt(np.diag(self.covariance))
        spread[spread == 0] = 1.0
        scaled, at = self.covariance / np.outer(spread, spread), list(measured)
        weights = np.linalg.pinv(scaled[np.ix_(at, at)], rcond=1e-10, hermitian=True) @ scaled[at, gap] * spread[gap] / spread[at]
        return float(self.means[gap] - weights @ self.means[at]), weights

    def value(self, gap: int) -> Column:
        """The feature if it was measured, else its function of what was; null if nothing was."""
        found = F.when(is_ok_value(self.cols[gap]), F.col(self.cols[gap]))
        others = [i for i in range(len(self.cols)) if i != gap]
        for size in range(len(others), 0, -1) if self.means is not None else ():
            for measured in combinations(others, size):  # larger sets first, so the first that fits has all that was measured
                constant, weights = self.function(gap, measured)
                known = reduce(lambda a, b: a & b, [is_ok_value(self.cols[i]) for i in measured])
                found = found.when(known, sum((F.col(self.cols[i]) * float(w) for i, w in zip(measured, weights)), F.lit(constant)))
        return found

    def fill(self, df: DataFrame, count: str = "n_filled") -> DataFrame:
        """Fill the gaps of each row and count them; filled values never help to fill others."""
        gaps = sum((~is_ok_value(c)).cast("int") for c in self.cols)
        return df.withColumns({c: self.value(i) for i, c in enumerate(self.cols)} | {count: gaps})


def fit_gap_filler(complete: DataFrame, cols: Sequence[str]) -> GapFiller:
    """Learn from rows without gaps."""
    d = len(cols)
    pairs = [F.covar_pop(a, b) for a in cols for b in cols]
    n, *found = collect_bounded(complete.agg(F.count(F.lit(1)), *[F.avg(c) for c in cols], *pairs), 1)[0]
    return GapFiller(tuple(cols), np.array(found[:d]), np.array(found[d:]).reshape(d, d)) if n else GapFiller(tuple(cols), None, None)
