"""Jobs that fit a model once and use it, exports and repairs, each checked against its own promises."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES
from calyx.operators.saved_models import BadModel, ClusterModel
from calyx.operators.scaling import RangeUnitModel
from calyx.plans import clusters, exports, models, repairs, uploads
from calyx.sources.delimited import read_published, write_delimited


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def numbers(df, *cols) -> np.ndarray:
    return np.array([[r[c] for c in cols] for r in df.collect()], float)


def test_all_cluster_reports_tell_of_the_same_fit(spark, folder):
    reports = models.seeded_cluster_reports(spark, folder)
    rows = reports["predictions"].collect()
    sizes = Counter(r.cluster for r in rows)
    assert 1 < len(sizes) <= 3
    assert {r.cluster: r.n for r in reports["sizes"].collect()} == sizes
    assert {(r.label, r.cluster): r.n for r in reports["label_counts"].collect()} == Counter((r.label, r.cluster) for r in rows)
    centres = {r.cluster: np.array([r[c] for c in FEATURES]) for r in reports["centres"].collect()}
    points, own = np.array([[r[c] for c in FEATURES] for r in rows]), np.array([r.cluster for r in rows])
    means = {c: points[own == c].mean(axis=0) for c in sizes}
    assert all(np.allclose(means[c], centres[c], atol=1e-2) for c in sizes)
    # The mean silhouette straight from all pairs of rows.
    apart = np.square(points[:, None] - points[None]).sum(axis=2)
    mean_to = {c: apart[:, own == c].sum(axis=1) for c in sizes}
    a = np.array([mean_to[c][i] / max(sizes[c] - 1, 1) for i, c in enumerate(own)])
    b = np.array([min(mean_to[d][i] / sizes[d] for d in sizes if d != c) for i, c in enumerate(own)])
    score = np.where([sizes[c] > 1 for c in own], (b - a) / np.maximum(a, b), 0)  # a lone row scores 0
    assert math.isclose(reports["silhouette"].first()["silhouette"], score.mean(), rel_tol=1e-6)


def test_uploads_are_scored_by_the_saved_model_alone(spark, folder):
    got = models.upload_cluster_scoring(spark, folder)
    rows = {r.line_id: r for r in got.collect()}
    scaled = {r.line_id: [r[c] for c in FEATURES] for r in uploads.scale_uploads_with_reading_bounds(spark, folder).collect()}
    centres = {r.cluster: [r[c] for c in FEATURES] for r in clusters.lloyd_centres_given_start(spark, folder).collect()}
    assert rows.keys() == scaled.keys() and rows
    for line, point in scaled.items():
        distance, cluster = min((math.dist(point, c) ** 2, i) for i, c in centres.items())
        assert rows[line].cluster == cluster and math.isclose(rows[line].sq_distance, distance, rel_tol=1e-9, abs_tol=1e-12)


def test_saved_model_comes_back_or_is_refused(spark, scratch):
    model = ClusterModel(RangeUnitModel(("b", "a"), (0.1, -1.0), (2.0, 0.0)), {4: [0.1, 0.2], 0: [1 / 3, 5.0]})
    model.save(spark, f"{scratch}/whole")
    assert ClusterModel.load(spark, f"{scratch}/whole") == model
    broken = ClusterModel(model.scaler, {0: [float("nan"), 1.0]})  # damaged on purpose
    broken.save(spark, f"{scratch}/broken")
    with pytest.raises(BadModel):
        ClusterModel.load(spark, f"{scratch}/broken")


def test_published_files_keep_every_character(spark, scratch):
    labels = ["iris-ñ", 'a;b"c', "", None, " x ", "line\nbreak\r\nend", "\\", '"', "sepal_length", "#1", "a\\\";", "null"]  # made up to upset readers
    rows = [(0.1 + 0.2, 1e-300, float(i), None if i == 2 else 1 / 3, label) for i, label in enumerate(labels * 2)]
    df = spark.createDataFrame(rows, "sepal_length double, sepal_width double, petal_length double, petal_width double, label string")
    write_delimited(df.repartition(3), f"{scratch}/out")
    assert Counter(map(tuple, read_published(spark, f"{scratch}/out").collect())) == Counter(rows)
    write_delimited(df.limit(0), f"{scratch}/none")
    assert read_published(spark, f"{scratch}/none").count() == 0


def test_restored_uploads_read_as_the_lines_parse(spark, folder, monkeypatch):
    monkeypatch.setattr(exports, "PART_LINES", 7)
    scanned = exports.csv_scan(spark, folder)
    parsed = uploads.upload_line_parse(spark, folder)
    # The two readers treat NaN spellings, quotes and spaces in their own ways; plain rows must agree.
    text = lambda df: Counter((r.file_id, *[None if r[c] is None or math.isnan(r[c]) else r[c] for c in FEATURES]) for r in df.collect())
    assert scanned.count() == parsed.count()
    assert sum((text(scanned) & text(parsed)).values()) > 0.95 * parsed.count()


def test_classifier_is_tested_on_unseen_specimens(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = models.taxon_classifier(spark, folder).select("reading_id", "specimen_id", "taxon_code", "role", "predicted").collect()
    roles = {}
    for r in rows:
        assert roles.setdefault(r.specimen_id, r.role) == r.role
        assert (r.role == "unidentified") == (r.taxon_code is None)
    tests, known = sum(r == "test" for r in roles.values()), sum(r != "unidentified" for r in roles.values())
    assert abs(tests - 0.2 * known) <= 4 * math.sqrt(0.16 * known)
    assert {r.predicted for r in rows} <= {r.taxon_code for r in rows if r.role == "train"}
    nearest = {r.reading_id: r.predicted for r in clusters.taxon_centroid_assignment(spark, folder).collect()}
    held = [r for r in rows if r.role == "test"]
    share = sum(r.predicted == r.taxon_code for r in held) / len(held)
    assert share >= sum(nearest[r.reading_id] == r.taxon_code for r in held) / len(held) - 0.05


def test_components_are_uncorrelated_and_free_of_units(spark, folder, scratch):
    first = models.reading_principal_components(spark, folder).orderBy("reading_id")
    one, two = numbers(first, "pc1", "pc2").T
    assert abs(one.mean()) < 1e-9 and abs(two.mean()) < 1e-9 and abs(np.corrcoef(one, two)[0, 1]) < 1e-9
    assert one.var() >= two.var() > 0
    source = spark.read.parquet(f"{folder}/specimen_readings.parquet")
    source.withColumn("petal_width", F.col("petal_width") * 10).write.parquet(f"{scratch}/specimen_readings.parquet")
    other = numbers(models.reading_principal_components(spark, scratch).orderBy("reading_id"), "pc1", "pc2")
    assert np.allclose(other, np.stack([one, two], axis=1), atol=1e-8)


def test_axes_point_the_same_way_every_time():
    axes = models.principal_axes(np.array([[1, -0.5, 0], [-0.5, 1, 0], [0, 0, 0.2]]))
    assert np.allclose(axes[0], [math.sqrt(0.5), -math.sqrt(0.5), 0])


def test_correction_log_leads_back_to_the_delivered_values(spark, folder):
    tables = repairs.repaired_tables(spark, folder)
    now = {r.reading_id: r.asDict() for r in tables["readings"].collect()}
    log = tables["corrections"].collect()
    assert log and Counter(r.reading_id for r in log) == {i: r["n_repaired"] for i, r in now.items() if r["n_repaired"]}
    for r in log:
        assert now[r.reading_id][r.feature] == r.new_value == r.old_value / 10
        now[r.reading_id][r.feature] = r.old_value
    delivered = {r.reading_id: r for r in clusters.valid_base(spark, folder).collect()}
    assert now.keys() == delivered.keys() and all(now[i][c] == delivered[i][c] for i in now for c in FEATURES)
