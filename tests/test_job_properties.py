"""Jobs whose result is not fixed exactly, checked against what they promise."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES
from calyx.operators.clustering import assign
from calyx.operators.scaling import range_unit_fit
from calyx.plans import clusters, common, features, labels, profiles, streams


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_within_bounds(spark, folder):
    got = {r["site_id"]: r for r in profiles.approx_distinct_specimens_by_site(spark, folder).collect()}
    exact = common.readings(spark, folder).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("specimen_id").alias("s"),
        F.count_distinct("label").alias("l")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["site_id"]]
        assert g["n_rows"] == r["n"]
        for est, true in ((g["specimens_est"], r["s"]), (g["labels_est"], r["l"])):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_approx_quantiles_rank_error(spark, folder):
    valid = common.valid(spark, folder).select(*FEATURES).toPandas()
    n = len(valid)
    for r in profiles.approx_feature_quantiles(spark, folder).collect():
        xs = np.sort(valid[r["feature"]].to_numpy())
        lo = np.searchsorted(xs, r["value"], "left") + 1
        hi = np.searchsorted(xs, r["value"], "right")
        assert hi >= lo, "the value must occur in the data"
        target = math.ceil(r["p"] * n)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_stratified_sample(spark, folder):
    sample = features.stratified_sample_by_taxon(spark, folder)
    rows = sample.collect()
    assert len({r["reading_id"] for r in rows}) == len(rows)
    valid = features.with_specimen_taxon(common.valid(spark, folder), common.specimens(spark, folder))
    truth = {r["reading_id"]: r for r in valid.select("reading_id", "taxon_code", *FEATURES).collect()}
    sizes = {}
    for r in truth.values():
        sizes[r["taxon_code"]] = sizes.get(r["taxon_code"], 0) + 1
    counts = {}
    for r in rows:
        assert tuple(r) == tuple(truth[r["reading_id"]])
        counts[r["taxon_code"]] = counts.get(r["taxon_code"], 0) + 1
    for code, size in sizes.items():
        sd = math.sqrt(size * 0.05 * 0.95)
        assert abs(counts.get(code, 0) - 0.05 * size) <= 4 * sd + 2


def test_seeded_workflow_centres_are_means(spark, folder):
    out = clusters.cluster_workflow_seeded(spark, folder).collect()
    valid = common.valid(spark, folder).select(*FEATURES)
    assert len(out) <= 3
    assert sum(r["n"] for r in out) == valid.count()
    scaled = range_unit_fit(valid, FEATURES).transform(valid)
    centres = {r["cluster"]: [r[c] for c in FEATURES] for r in out}
    means = assign(scaled, FEATURES, centres).groupBy("cluster").agg(*[F.avg(c).alias(c) for c in FEATURES])
    for m in means.collect():
        moved = math.sqrt(sum((m[c] - centres[m["cluster"]][i]) ** 2 for i, c in enumerate(FEATURES)))
        assert moved <= 1e-3


def test_seeded_crosstab_counts_every_valid_reading(spark, folder):
    out = clusters.seeded_cluster_label_crosstab(spark, folder).collect()
    assert sum(r["n"] for r in out) == common.valid(spark, folder).count()
    assert {r["cluster"] for r in out} <= {0, 1, 2}


def test_k_sweep_rows(spark, folder):
    out = clusters.kmeans_k_sweep(spark, folder, ks=range(2, 5)).collect()
    assert [r["k"] for r in out] == [2, 3, 4]
    for r in out:
        assert -1 <= r["silhouette"] <= 1 and r["mean_sq_distance"] > 0 and r["n_clusters"] <= r["k"]


def test_stream_kmeans_update_keeps_centres(spark, folder):
    out = streams.stream_kmeans_update(spark, folder).collect()
    assert sorted(r["cluster"] for r in out) == [0, 1, 2, 3, 4]
    assert all(r["weight"] > 0 for r in out)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_label_confusion_shares(spark, data_root, sub):
    folder = f"{data_root}/{sub}"
    rows = labels.label_confusion_by_instrument(spark, folder).collect()
    assert sum(r["n"] for r in rows) == common.current(spark, folder).count()
    totals: dict = {}
    for r in rows:
        totals[r["instrument"]] = totals.get(r["instrument"], 0.0) + r["share"]
        known = r["label_code"] is not None and r["taxon_code"] is not None
        assert (r["agrees"] is None) == (not known)
    assert all(math.isclose(t, 1.0, rel_tol=1e-12) for t in totals.values())


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_zscore_drift_weighted_mean_is_zero(spark, data_root, sub):
    rows = features.feature_zscore_drift_by_month(spark, f"{data_root}/{sub}").collect()
    assert sum(r["n"] for r in rows) == common.valid(spark, f"{data_root}/{sub}").count()
    for c in FEATURES:
        sums: dict = {}
        for r in rows:
            if r[c] is not None:
                n, s = sums.get(r["taxon_code"], (0, 0.0))
                sums[r["taxon_code"]] = (n + r["n"], s + r["n"] * r[c])
        assert all(abs(s / n) < 1e-9 for n, s in sums.values())
