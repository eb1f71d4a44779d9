"""K-means: Lloyd iterations from given centres, and seeded MLlib k-means.

Each Lloyd step is a nearest-centre projection (centres inlined as
literals) followed by a grouped mean: a partial aggregate per task, a
shuffle of k rows per task, and k x d numbers back to the driver. The
input is persisted once for the iterations and released afterwards;
lineage does not grow between steps because centres are constants.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calyx.functions.distance import nearest_centre
from calyx.operators.bounded import collect_bounded
from calyx.operators.readings import in_even_tasks

MAX_CENTRES = 10_000


@dataclass
class KMeansResult:
    """Final centres (id -> point), the steps taken and whether it converged."""
    centres: dict[int, list[float]]
    steps: int
    converged: bool
    history: list[float] = field(default_factory=list)


def assign(df: DataFrame, cols: Sequence[str], centres: Mapping[int, Sequence[float]],
           cluster: str = "cluster", distance: str | None = None) -> DataFrame:
    """Append the id of the nearest centre (ties to the lowest id)."""
    near = nearest_centre(cols, centres)
    out = df.withColumn("_near", near).withColumn(cluster, F.col("_near.cluster"))
    if distance:
        out = out.withColumn(distance, F.col("_near.sq_distance"))
    return out.drop("_near")


def centre_means(df: DataFrame, cols: Sequence[str], centres: Mapping[int, Sequence[float]]):
    """Per cluster: row count and mean of each column, for one assignment."""
    assigned = assign(df, cols, centres, "_c")
    rows = collect_bounded(
        assigned.groupBy("_c").agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols]),
        MAX_CENTRES, "clusters")
    return {r["_c"]: (r["_n"], [r[c] for c in cols]) for r in rows}


def lloyd(df: DataFrame, cols: Sequence[str], start: Mapping[int, Sequence[float]],
          max_steps: int = 20, tol: float = 1e-4, persist: bool = True) -> KMeansResult:
    """Lloyd's k-means from given starting centres.

    Each step assigns every row to its nearest centre (Euclidean, ties to
    the lowest id) and moves each centre to the mean of its rows; an empty
    cluster keeps its centre. Stops after ``max_steps`` or when no centre
    moves more than ``tol``.
    """
    centres = {int(k): [float(v) for v in p] for k, p in start.items()}
    data = df.select(*cols)
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    steps, converged, history = 0, False, []
    try:
        for _ in range(max_steps):
            stats = centre_means(data, cols, centres)
            moved = 0.0
            new = {}
            for cid, point in centres.items():
                if cid in stats:
                    mean = stats[cid][1]
                    moved = max(moved, math.sqrt(sum((a - b) ** 2 for a, b in zip(mean, point))))
                    new[cid] = mean
                else:
                    new[cid] = point
            centres = new
            steps += 1
            history.append(moved)
            if moved <= tol:
                converged = True
                break
    finally:
        if persist:
            data.unpersist()
    return KMeansResult(centres, steps, converged, history)


def centres_of_model(centre_sets: DataFrame, model_id: int, cols: Sequence[str]) -> dict[int, list[float]]:
    """The centres of one saved model as ``{cluster: point}``."""
    rows = collect_bounded(centre_sets.where(F.col("model_id") == model_id).select("cluster", *cols)
                           .dropDuplicates(["cluster"]), MAX_CENTRES, "centres")
    if not rows:
        raise ValueError(f"no centres saved for model {model_id}")
    return {int(r["cluster"]): [float(r[c]) for c in cols] for r in rows}


def all_models(centre_sets: DataFrame, cols: Sequence[str]) -> dict[int, dict[int, list[float]]]:
    """Every saved model: ``{model_id: {cluster: point}}``."""
    rows = collect_bounded(centre_sets.select("model_id", "cluster", *cols)
                           .dropDuplicates(["model_id", "cluster"]), MAX_CENTRES, "centres")
    models: dict[int, dict[int, list[float]]] = {}
    for r in rows:
        models.setdefault(int(r["model_id"]), {})[int(r["cluster"])] = [float(r[c]) for c in cols]
    return models


def feature_vectors(df: DataFrame, cols: Sequence[str], out: str = "_features") -> DataFrame:
    """The columns packed into one MLlib vector column (and nothing else)."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df.select(*cols)).select(out)


def seeded_kmeans(df: DataFrame, cols: Sequence[str] | None, k: int, seed: int,
                  max_iter: int = 20, tol: float = 1e-4, vectors: DataFrame | None = None):
    """MLlib k-means (k-means|| initialisation), as the original workflow fits it.

    Returns the fitted ``KMeansModel``. Pass ``vectors`` (from
    :func:`feature_vectors`) to fit several models on one assembled frame.
    Leave them unpersisted: MLlib then keeps its own ready points for the
    steps, where it would decode a persisted frame again in each. Results
    depend on partitioning as well as the seed.
    """
    from pyspark.ml.clustering import KMeans

    vec = feature_vectors(df, cols) if vectors is None else vectors
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=vec.columns[0],
                  predictionCol="_prediction").fit(in_even_tasks(vec))


def model_centres(model) -> dict[int, list[float]]:
    """Centres of an MLlib k-means model as ``{cluster: point}``."""
    return {i: [float(v) for v in c] for i, c in enumerate(model.clusterCenters())}
