"""Repeatable clusters, filled gaps and stored summaries, each checked against its own promises."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES, valid_rows
from calyx.operators.clustering import centres_of_model, lloyd
from calyx.operators.repeatable_kmeans import exact_range_unit_fit, repeatable_fits, tightest, weighted_points
from calyx.operators.scaling import range_unit_fit
from calyx.operators.stored_quantiles import summarise, summary_quantiles
from calyx.plans import common, models, repairs, timeline
from calyx.sources.uploads import recover_number


def test_clusters_do_not_depend_on_how_rows_are_stored(spark):
    rng = random.Random(5)
    rows = [(rng.gauss(x, 0.3), rng.gauss(y, 0.3)) for x, y in ((0, 0), (4, 1), (2, 5)) for _ in range(60)] * 2

    def fitted(df):
        points = weighted_points(df, ["x", "y"])
        scaler = exact_range_unit_fit(points, ["x", "y"])
        return scaler, repeatable_fits(scaler.transform(points), ["x", "y"], 3, [1, 2])

    one = spark.createDataFrame(rows, "x double, y double").coalesce(1)
    other = spark.createDataFrame(rows[::-1], "x double, y double").repartition(16)
    scaler, fits = fitted(one)
    assert (scaler, fits) == fitted(other)
    usual = range_unit_fit(one, ["x", "y"])
    assert scaler.mins == usual.mins and np.allclose(scaler.stds, usual.stds, rtol=1e-9)
    points = np.array([scaler.scale_point(r) for r in rows])
    kept = tightest(fits)
    apart = np.stack([((points - c) ** 2).sum(axis=1) for c in kept.centres.values()])
    assert math.isclose(apart.min(axis=0).sum(), kept.total, rel_tol=1e-6)
    assert sorted(np.bincount(apart.argmin(axis=0))) == [120, 120, 120]


def test_few_points_or_none(spark):
    rows = spark.createDataFrame([(1.0, 2.0)] * 3 + [(1.0, 5.0)], "x double, y double")
    for df, centres in ((rows, 2), (rows.limit(3), None), (rows.limit(0), 0)):
        points = weighted_points(df, ["x", "y"])
        fits = repeatable_fits(exact_range_unit_fit(points, ["x", "y"]).transform(points), ["x", "y"], 3, [7])
        assert centres is None or sum(len(f.centres) for f in fits) == centres


def test_published_clusters_are_tight(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tables = models.repeatable_cluster_tables(spark, folder, seeds=range(103, 106))
    repaired = repairs.unit_slip_repair(spark, folder)
    scaler = range_unit_fit(repaired, FEATURES)
    rows = scaler.transform(repaired).join(tables["readings"], "reading_id").collect()
    assert len(rows) == repaired.count()
    points, own = np.array([[r[c] for c in FEATURES] for r in rows]), np.array([r.cluster for r in rows])
    means = np.array([points[own == c].mean(axis=0) for c in range(3)])
    apart = np.sqrt(((points[:, None] - means) ** 2).sum(axis=2))
    assert (apart[np.arange(len(own)), own] <= apart.min(axis=1) + 0.01).all()
    start = {k: scaler.scale_point(p) for k, p in centres_of_model(common.centre_sets(spark, folder), 101, FEATURES).items()}
    given = np.array(list(lloyd(scaler.transform(repaired), FEATURES, start).centres.values()))
    reached = ((points[:, None] - given) ** 2).sum(axis=2).min(axis=1).sum()
    assert (apart[np.arange(len(own)), own] ** 2).sum() <= 1.02 * reached
    assert tables["fits"].count() == 3 and tables["centres"].count() == 3


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_gaps_follow_the_least_squares_functions(spark, data_root, name):
    folder = f"{data_root}/{name}"
    filled = {r.reading_id: r for r in repairs.complete_readings(spark, folder).collect()}
    whole = {r.reading_id: [r[c] for c in FEATURES] for r in repairs.unit_slip_repair(spark, folder).collect()}
    assert {i: [r[c] for c in FEATURES] for i, r in filled.items() if r.n_filled == 0} == whole
    known, delivered = np.array(list(whole.values())), {r.reading_id: r for r in common.current(spark, folder).collect()}
    usable = {i: [j for j, c in enumerate(FEATURES) if r[c] is not None and r[c] > 0] for i, r in delivered.items()}
    assert filled.keys() == {i for i, have in usable.items() if have}
    seen = 0
    for i, r in filled.items():
        have = usable[i]
        assert r.n_filled == 4 - len(have)
        point = np.array([r[c] for c in FEATURES])
        for gap in set(range(4)) - set(have):
            design = np.column_stack([np.ones(len(known)), known[:, have]])
            weights = np.linalg.lstsq(design, known[:, gap], rcond=None)[0]
            assert math.isclose(point[gap], weights @ [1, *point[have]], rel_tol=1e-6, abs_tol=1e-8)
            seen += 1
    assert seen


def _off(values: list[float], value: float, p: float) -> int:
    """By how many ranks a value misses the one asked for."""
    low, high, asked = bisect_left(values, value) + 1, bisect_right(values, value), math.ceil(p * len(values))
    assert low <= high
    return max(low - asked, asked - high, 0)


def test_quartiles_from_stored_summaries(spark, data_root):
    folder = f"{data_root}/sf0.01"
    values = defaultdict(list)
    records = valid_rows(common.readings(spark, folder)).dropDuplicates(["reading_id", "revision"])
    for r in records.select(F.trunc(F.to_date("loaded_at"), "quarter").alias("quarter"), "site_id", *FEATURES).collect():
        for c in FEATURES:
            values[r.quarter, r.site_id, c].append(r[c])
    got = timeline.quantiles_from_stored_summaries(spark, folder).collect()
    assert len(got) == 3 * len(values)
    for r in got:
        own = sorted(values[r.quarter, r.site_id, r.feature])
        assert r.n == len(own) and _off(own, r.value, r.p) <= max(1, 0.01 * r.n)


def test_merged_summaries_stay_small_and_close(spark):
    rows = spark.range(300_000).select((F.col("id") % 40).alias("day"), F.pmod(F.xxhash64("id"), F.lit(1_000_000)).cast("double").alias("x"))
    summaries = summarise(rows, ["day"], ["x"])
    assert summaries.agg(F.max(F.length("summary"))).first()[0] < 50_000
    values = sorted(r.x for r in rows.select("x").collect())
    for r in summary_quantiles(summaries, [F.lit(1).alias("all")], (0.25, 0.5, 0.75)).collect():
        assert r.n == len(values) and _off(values, r.value, r.p) <= 0.01 * len(values)


def test_numbers_that_the_declared_schema_loses(spark):
    # Made-up fields as people type them.
    want = {"5,1": 5.1, " 5.1cm": 5.1, "5.1 CM ": 5.1, "\t5,1 cm ": 5.1, "5.1": 5.1, "+5e-1": 0.5, "5": 5.0, "1,234.5": None, "1,2,3": None,
            "cm": None, "": None, "5.1cmcm": None, "5 1": None, "-": None, "NA": None, ",5": 0.5, "5.1mm": None}
    got = spark.createDataFrame([(f,) for f in want], "f string").select("f", recover_number(F.col("f")).alias("x")).collect()
    assert {r.f: r.x for r in got} == want
