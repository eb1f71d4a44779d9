"""A clustering that outlives its session: scaling and centres as two small tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from calyx.operators.bounded import collect_bounded
from calyx.operators.clustering import MAX_CENTRES, assign
from calyx.operators.scaling import RangeUnitModel
from calyx.session import write_table


class BadModel(ValueError):
    """Saved tables that don't make up a usable model."""


@dataclass(frozen=True)
class ClusterModel:
    """Feature scaling and the cluster centres in scaled space."""
    scaler: RangeUnitModel
    centres: dict[int, list[float]]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``<folder>/scaling`` (a row per feature) and ``<folder>/centres`` (a row per cluster and feature)."""
        features = list(enumerate(self.scaler.cols))
        points = [(int(cluster), c, float(point[i])) for cluster, point in self.centres.items() for i, c in features]
        write_table(self.scaler.to_frame(spark).join(spark.createDataFrame(features, "place int, feature string"), "feature"), "scaling", folder=folder)
        write_table(spark.createDataFrame(points, "cluster int, feature string, value double"), "centres", folder=folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ClusterModel:
        """The model saved in ``folder``; raises :class:`BadModel` if a part is missing or not a number."""
        scaling = sorted(collect_bounded(spark.read.parquet(f"{folder}/scaling"), MAX_CENTRES, "features"), key=lambda r: r["place"])
        cols = tuple(r["feature"] for r in scaling)
        points: dict[int, dict[str, float]] = {}
        for r in collect_bounded(spark.read.parquet(f"{folder}/centres"), MAX_CENTRES * max(1, len(cols)), "centre coordinates"):
            points.setdefault(r["cluster"], {})[r["feature"]] = r["value"]
        numbers = [x for r in scaling for x in (r["min"], r["stddev"])] + [x for p in points.values() for x in p.values()]
        if not points or any(set(p) != set(cols) for p in points.values()) or any(x is None or not math.isfinite(x) for x in numbers):
            raise BadModel(f"no whole model in {folder}")
        return cls(RangeUnitModel(cols, tuple(r["min"] for r in scaling), tuple(r["stddev"] for r in scaling)),
                   {cluster: [p[c] for c in cols] for cluster, p in sorted(points.items())})

    def score(self, rows: DataFrame, cluster: str = "cluster", distance: str = "sq_distance") -> DataFrame:
        """Add each row's nearest centre and the squared distance to it in scaled space; the features stay as they are."""
        scaled = [f"_scaled_{c}" for c in self.scaler.cols]
        ready = rows.withColumns({s: self.scaler.column(i) for i, s in enumerate(scaled)})
        return assign(ready, scaled, self.centres, cluster, distance).drop(*scaled)
