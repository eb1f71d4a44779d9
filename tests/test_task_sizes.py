"""Jobs that keep rows in memory deal them to tasks by their number, however small they are on disk."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from calyx.operators import readings as operators
from calyx.operators import repeatable_kmeans
from calyx.plans import clusters, models, readings


@pytest.fixture
def folder(spark, scratch):
    """Stored readings made up for the test: 600 of 120 specimens in three taxa, every tenth one corrected."""
    first = spark.range(600).select(
        F.col("id").alias("reading_id"), F.lit(1).alias("revision"), (F.col("id") % 120).alias("specimen_id"),
        *[(1.0 + F.col("id") % 3 + F.lit(i)).alias(c) for i, c in enumerate(clusters.FEATURES)], F.lit("a").alias("label"))
    second = first.where("reading_id % 10 = 0").withColumns({"revision": F.lit(2), "petal_width": F.col("petal_width") + 1})
    first.union(second).coalesce(1).write.parquet(f"{scratch}/specimen_readings.parquet")
    spark.range(120).select(F.col("id").alias("specimen_id"), F.concat(F.lit("t"), F.col("id") % 3).alias("taxon_code")) \
        .write.parquet(f"{scratch}/specimens.parquet")
    return scratch


@pytest.fixture
def fitted(monkeypatch):
    """Rows to a task and storage of every frame that a model is fitted on, with at most 100 rows to a task."""
    monkeypatch.setattr(operators, "TASK_ROWS", 100)
    seen = []
    for kind in (KMeans, RandomForestClassifier):
        def fit(self, df, params=None, whole=kind.fit):
            rows = df.groupBy(F.spark_partition_id()).count().collect()
            seen.append((max(r["count"] for r in rows), df.storageLevel.useMemory))
            return whole(self, df, params)
        monkeypatch.setattr(kind, "fit", fit)
    return seen


def test_corrected_readings_are_grouped_in_small_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr(operators, "TASK_ROWS", 100)
    found = readings.revision_changes(spark, folder)
    assert found.rdd.getNumPartitions() == 7  # 660 rows
    assert {(r.reading_id, r.revisions, r.n_changed, r.changed_petal_width) for r in found.collect()} == {(i, 2, 1, True) for i in range(0, 600, 10)}


def test_label_crosstab_fits_on_small_tasks(spark, folder, fitted):
    assert sum(r.n for r in clusters.seeded_cluster_label_crosstab(spark, folder).collect()) == 600
    assert len(fitted) == 1 and fitted[0][0] <= 110


def test_classifier_fits_on_small_tasks(spark, folder, fitted):
    assert models.taxon_classifier(spark, folder, trees=2, depth=2).count() == 600
    assert len(fitted) == 1 and fitted[0][0] <= 110


def test_k_sweep_leaves_the_storage_of_points_to_the_fit(spark, folder, fitted):
    found = clusters.kmeans_k_sweep(spark, folder, ks=range(2, 4)).collect()
    assert [(r.k, r.n) for r in found] == [(2, 600), (3, 600)]
    assert len(fitted) == 2 and all(rows <= 110 and not stored for rows, stored in fitted)


def test_repeatable_fits_keep_few_points_in_a_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(operators, "TASK_ROWS", 100)
    seen = []

    def starts(points, *rest, whole=repeatable_kmeans._starts):
        seen.append(max(r["count"] for r in points.groupBy(F.spark_partition_id()).count().collect()))
        return whole(points, *rest)

    monkeypatch.setattr(repeatable_kmeans, "_starts", starts)
    spark.range(600).select((F.col("id") % 2 * 1000 + F.col("id")).cast("double").alias("x"), F.lit(2).alias("weight")).coalesce(1).write.parquet(f"{scratch}/points")
    fit, = repeatable_kmeans.repeatable_fits(spark.read.parquet(f"{scratch}/points"), ["x"], 2, [5])
    assert sorted(x for x, in fit.centres.values()) == [299.0, 1300.0]
    assert fit.total == 2 * 2 * sum((2 * i - 299) ** 2 for i in range(300))
    assert seen[0] <= 110
