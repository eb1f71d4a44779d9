"""Operators on small rows built here, including the awkward cases."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from calyx.functions.labels import clean_label_text, label_code_map
from calyx.operators.clustering import assign, lloyd, model_centres, seeded_kmeans
from calyx.operators.profiling import approx_quantiles, correlation_matrix, describe
from calyx.operators.quantiles import exact_group_quantile, exact_quantiles
from calyx.operators.readings import current_readings, quarantine_reason
from calyx.operators.scaling import MinMaxModel, RangeUnitModel, minmax_fit, range_unit_fit, standard_fit

NAN = float("nan")

# Twelve points in three well separated groups; row 8 carries a wrong label on purpose.
SEPARABLE = [
    (1, 1.0, 10.0, "a"), (2, 1.0, 12.0, "a"), (3, 3.0, 10.0, "a"), (4, 3.0, 12.0, "a"),
    (5, 11.0, 30.0, "b"), (6, 11.0, 32.0, "b"), (7, 13.0, 30.0, "b"), (8, 13.0, 32.0, "c"),
    (9, 21.0, 16.0, "c"), (10, 21.0, 18.0, "c"), (11, 23.0, 16.0, "c"), (12, 23.0, 18.0, "c"),
]


@pytest.fixture
def sep(spark):
    return spark.createDataFrame(SEPARABLE, "id bigint, x double, y double, label string")


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_describe_separable(sep):
    rows = {r["feature"]: r for r in describe(sep, ["x", "y"]).collect()}
    assert rows["x"]["n"] == 12
    assert rows["x"]["mean"] == pytest.approx(12.0)
    assert rows["y"]["mean"] == pytest.approx(19.666666666666668)
    assert rows["x"]["stddev"] == pytest.approx(8.591750800516843, rel=1e-12)
    assert rows["y"]["stddev"] == pytest.approx(8.814588458740982, rel=1e-12)


def test_describe_null_nan_one_and_no_rows(spark):
    r = describe(one_col(spark, [1.0, None, NAN]), ["x"]).collect()[0]
    assert r["n"] == 2 and r["min"] == 1.0
    assert math.isnan(r["mean"]) and math.isnan(r["stddev"]) and math.isnan(r["max"])
    assert describe(one_col(spark, [5.0]), ["x"]).collect()[0]["stddev"] is None
    empty = describe(one_col(spark, []), ["x"]).collect()[0]
    assert empty["n"] == 0 and empty["mean"] is None and empty["max"] is None


@pytest.mark.parametrize("n, expected", [(4, [1, 2, 3]), (6, [2, 3, 5]), (10, [3, 5, 8])])
def test_exact_quartiles(spark, n, expected):
    df = one_col(spark, [float(i) for i in range(1, n + 1)])
    got = {r["p"]: r["value"] for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert [got[p] for p in (0.25, 0.5, 0.75)] == expected


def test_separable_quartiles(sep):
    got = {(r["feature"], r["p"]): r["value"] for r in exact_quantiles(sep, ["x", "y"], [0.25, 0.5, 0.75]).collect()}
    assert [got[("x", p)] for p in (0.25, 0.5, 0.75)] == [3, 11, 21]
    assert [got[("y", p)] for p in (0.25, 0.5, 0.75)] == [12, 16, 30]


def rank_of(p, n):
    return max(1, math.ceil(Decimal(str(p)) * n))


def test_rank_is_exact(spark):
    assert rank_of(0.3, 10) == 3
    assert rank_of(0.1, 30) == 3
    assert rank_of(0.5, 1) == 1
    for p, n in [(0.3, 10), (0.1, 30), (0.5, 1)]:
        got = exact_quantiles(one_col(spark, [float(i) for i in range(1, n + 1)]), ["x"], [p]).collect()
        assert [r["value"] for r in got] == [rank_of(p, n)]


def test_quantiles_of_extreme_values(spark):
    values = [-math.inf, -1e308, -2.5, -5e-324, -0.0, 0.0, 5e-324, 1e-9, 2.5, 2.5, 2.51, 1e308, math.inf]
    probs = [round((i + 1) / len(values) - 0.01, 4) for i in range(len(values))]
    got = {r["p"]: r["value"] for r in exact_quantiles(one_col(spark, values[::-1]), ["x"], probs).collect()}
    assert [got[p] for p in probs] == values


def test_tied_values_take_no_more_jobs(spark):
    """The quantiles are one lazy plan: building it starts no job, whatever the values."""
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("quantile-plan", "building only")
    df = spark.range(50_000).select(F.when(F.col("id") % 10 < 9, 1.5).otherwise(F.col("id") / 4.0).alias("x"))
    out = exact_quantiles(df, ["x"], [0.5, 0.95])
    assert not tracker.getJobIdsForGroup("quantile-plan")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    values = sorted(1.5 if i % 10 < 9 else i / 4 for i in range(50_000))
    assert {r["p"]: r["value"] for r in out.collect()} == {p: values[rank_of(p, 50_000) - 1] for p in (0.5, 0.95)}


def brute_quantile(values, p):
    xs = sorted(v for v in values if not math.isnan(v))
    return xs[rank_of(p, len(xs)) - 1]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=400),
       st.lists(st.sampled_from([0.01, 0.1, 0.25, 0.3, 0.5, 0.7, 0.99, 1.0]), min_size=1, max_size=4, unique=True))
def test_exact_quantiles_match_sorting(spark, values, probs):
    vals = [v / 4.0 for v in values]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(vals)], "g int, x double")
    out = exact_quantiles(df, ["x"], probs, by=["g"]).collect()
    got = {(r["g"], r["p"]): r["value"] for r in out}
    assert len(got) == len(out)
    for g in range(3):
        group = [v for i, v in enumerate(vals) if i % 3 == g]
        for p in probs:
            if group:
                assert got[(g, p)] == brute_quantile(group, p)
            else:
                assert (g, p) not in got


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(7)
    vals = rng.normal(size=5000).round(3)
    df = one_col(spark, [float(v) for v in vals])
    srt = np.sort(vals)
    for r in approx_quantiles(df, ["x"], [0.05, 0.5, 0.95], accuracy=10_000).collect():
        lo = np.searchsorted(srt, r["value"], "left") + 1
        hi = np.searchsorted(srt, r["value"], "right")
        target = math.ceil(r["p"] * len(vals))
        assert lo - 0.001 * len(vals) <= target <= hi + 0.001 * len(vals)


def test_correlation_constant_and_separable(spark, sep):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    r = {(x["feature_a"], x["feature_b"]): x["r"] for x in correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "a")] == 1.0 and r[("b", "b")] == 1.0
    assert math.isnan(r[("a", "b")]) and math.isnan(r[("b", "a")])
    r2 = correlation_matrix(sep, ["x", "y"], ordered=False).collect()[0]
    assert r2["n"] == 12 and r2["r"] == pytest.approx(0.288094418250994, rel=1e-12)


def test_correlation_unchanged_by_scaling(sep):
    scaled = sep.select((F.col("x") * 3 + 5).alias("x"), (F.col("y") * 0.5 - 1).alias("y"))
    a = correlation_matrix(sep, ["x", "y"], ordered=False).collect()[0]["r"]
    b = correlation_matrix(scaled, ["x", "y"], ordered=False).collect()[0]["r"]
    assert a == pytest.approx(b, rel=1e-12)


def test_minmax_edge_cases(spark):
    const = one_col(spark, [7.0, 7.0, 7.0])
    assert [r["x"] for r in minmax_fit(const, ["x"]).transform(const).collect()] == [0.5, 0.5, 0.5]
    gap = one_col(spark, [1.0, NAN, 3.0])
    out = [r["x"] for r in minmax_fit(gap, ["x"]).transform(gap).collect()]
    assert out[0] == 0.0 and math.isnan(out[1]) and out[2] == 1.0


def test_standard_edge_cases(spark):
    df = one_col(spark, [1.0, 2.0, 3.0])
    assert [r["x"] for r in standard_fit(df, ["x"]).transform(df).collect()] == [1.0, 2.0, 3.0]
    const = one_col(spark, [7.0, 7.0, 7.0])
    assert [r["x"] for r in standard_fit(const, ["x"]).transform(const).collect()] == [0.0, 0.0, 0.0]
    gap = one_col(spark, [1.0, NAN, 3.0])
    assert all(math.isnan(r["x"]) for r in standard_fit(gap, ["x"]).transform(gap).collect())


def test_fused_scaling_equals_two_stages(sep):
    fused = {r["id"]: (r["x"], r["y"]) for r in range_unit_fit(sep, ["x", "y"]).transform(sep).collect()}
    mm = minmax_fit(sep, ["x", "y"]).transform(sep)
    two = standard_fit(mm, ["x", "y"]).transform(mm)
    for r in two.collect():
        assert fused[r["id"]] == pytest.approx((r["x"], r["y"]), rel=1e-12)
    assert fused[5] == pytest.approx((1.1639071281488333, 2.268965827913045), rel=1e-12)
    row5 = {r["id"]: r for r in mm.collect()}[5]
    assert (row5["x"], row5["y"]) == pytest.approx((0.4545454545454546, 0.9090909090909092), rel=1e-12)


# Statistics and one row as printed by the original workflow (its first flower).
PRINTED_MIN = (4.3, 2.0, 1.0, 0.1)
PRINTED_MAX = (7.9, 4.4, 6.9, 2.5)
PRINTED_STD = (0.8280661279778637, 0.43359431136217375, 1.764420419952262, 0.7631607417008414)
PRINTED_RAW = (5.1, 3.5, 1.4, 0.2)
PRINTED_MINMAX = (0.22222222222222213, 0.6249999999999999, 0.06779661016949151, 0.04166666666666667)
PRINTED_STANDARD = (0.9661064170727516, 3.459454980596082, 0.22670333865826722, 0.13103399393571005)
PRINTED_CENTRES = {
    0: (1.8524227952354766, 1.5608731400546614, 1.9391232003091075, 1.7502397761412691),
    1: (0.8525889130667034, 3.2703381083234975, 0.2629758728435899, 0.1886889512674225),
    2: (3.0273164148614913, 2.584108038536165, 2.5632934314201807, 2.465821522244725),
}


def test_printed_goldens(spark):
    cols = ("a", "b", "c", "d")
    df = spark.createDataFrame([PRINTED_RAW], ", ".join(f"{c} double" for c in cols))
    mm = MinMaxModel(cols, PRINTED_MIN, PRINTED_MAX).transform(df).collect()[0]
    assert tuple(mm) == pytest.approx(PRINTED_MINMAX, abs=1e-12)
    std = RangeUnitModel(cols, PRINTED_MIN, PRINTED_STD).transform(df)
    assert tuple(std.collect()[0]) == pytest.approx(PRINTED_STANDARD, abs=1e-12)
    assert assign(std, cols, PRINTED_CENTRES).collect()[0]["cluster"] == 1


def test_assignment_tie_goes_to_lowest_id(spark):
    df = one_col(spark, [2.0])
    assert assign(df, ["x"], {0: [3.0], 1: [1.0]}).collect()[0]["cluster"] == 0


def test_seeded_kmeans_fewer_points_than_k_and_bad_k(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (9.0,)], "x double")
    assert len(model_centres(seeded_kmeans(df, ["x"], k=5, seed=1))) == 3
    with pytest.raises(Exception):
        seeded_kmeans(df, ["x"], k=1, seed=1)


def brute_lloyd(points, start, steps=20, tol=1e-4):
    centres = {k: np.array(v, float) for k, v in start.items()}
    pts = np.array(points, float)
    ids = sorted(centres)
    for _ in range(steps):
        d = np.stack([((pts - centres[k]) ** 2).sum(1) for k in ids], 1)
        near = np.array(ids)[d.argmin(1)]
        moved, new = 0.0, {}
        for k in ids:
            mine = pts[near == k]
            new[k] = mine.mean(0) if len(mine) else centres[k]
            moved = max(moved, float(np.sqrt(((new[k] - centres[k]) ** 2).sum())))
        centres = new
        if moved <= tol:
            break
    return centres


def test_lloyd_matches_numpy_and_keeps_empty_clusters(spark):
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal(c, 0.5, size=(60, 2)) for c in ((0, 0), (5, 5), (0, 6))]).round(2)
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double")
    start = {0: [0.0, 0.0], 1: [5.0, 5.0], 2: [0.5, 5.0], 3: [100.0, 100.0]}
    fit = lloyd(df, ["x", "y"], start)
    want = brute_lloyd(pts, start)
    for k in start:
        assert fit.centres[k] == pytest.approx(list(want[k]), abs=1e-9)
    assert fit.centres[3] == [100.0, 100.0]


def brute_silhouette(points, labels):
    pts = np.array(points, float)
    labs = np.array(labels)
    scores = []
    for i, x in enumerate(pts):
        d = ((pts - x) ** 2).sum(1)
        own = labs == labs[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[labs == c].mean() for c in set(labels) if c != labs[i])
        top = max(a, b)
        scores.append(0.0 if top == 0 else (b - a) / top)
    return float(np.mean(scores)), scores


def test_current_readings_keeps_highest_revision_and_is_idempotent(spark):
    rows = [(1, 1, 5.0), (1, 2, 6.0), (1, 2, 6.0), (2, 1, None), (2, 1, None), (3, 3, 1.0), (3, 1, 2.0)]
    df = spark.createDataFrame(rows, "reading_id bigint, revision int, v double")
    cur = current_readings(df)
    assert sorted(map(tuple, cur.collect())) == [(1, 2, 6.0), (2, 1, None), (3, 3, 1.0)]
    assert sorted(map(tuple, current_readings(cur).collect())) == sorted(map(tuple, cur.collect()))


def test_quarantine_reasons(spark):
    cols = ["a", "b"]
    rows = [(1.0, 2.0), (None, NAN), (NAN, -1.0), (0.0, 3.0), (-2.0, 0.0)]
    reason, n_bad = quarantine_reason(cols)
    got = [(r[0], r[1]) for r in spark.createDataFrame(rows, "a double, b double")
           .select(reason, n_bad).collect()]
    assert got == [(None, None), ("null_feature", 2), ("nan_feature", 2), ("nonpositive_feature", 1),
                   ("nonpositive_feature", 2)]


def test_label_cleaning(spark):
    # Made-up spellings: decomposed accent, no-break spaces, underscores, case, a missing accent.
    decomposed = "florens-rose\u0301e"
    composed = "florens-ros\u00e9e"
    nbsp = "\u00a0florens alba\u00a0"
    typed = ["Florens_Alba", nbsp, decomposed, composed, "florens-rosee", "FLORENS  _ REGIA", "unknown", ""]
    assert clean_label_text(decomposed) == composed
    labels = spark.createDataFrame([(t,) for t in typed], "label string")
    taxa = spark.createDataFrame([("florens-alba",), (composed,), ("florens-regia",)], "taxon_code string")
    got = {r["label"]: r["taxon_code"] for r in label_code_map(labels, taxa).collect()}
    assert got == {"Florens_Alba": "florens-alba", nbsp: "florens-alba", decomposed: composed,
                   composed: composed, "florens-rosee": None, "FLORENS  _ REGIA": "florens-regia",
                   "unknown": None, "": None}


def test_previous_row_with_a_hot_key(spark):
    from calyx.operators.sequence import with_previous
    # Key 1 holds most rows; few partitions force its rows across partition boundaries.
    rows = [(1, t, i) for i, t in enumerate(range(0, 300, 3))] + [(2, 5, 1000), (2, 1, 1001), (3, 7, 1002)]
    df = spark.createDataFrame(rows, "k int, t int, id int")
    got = {r["id"]: r["prev_id"] for r in with_previous(df, "k", ["t", "id"], ["id"], partitions=7).collect()}
    want = {}
    for k in (1, 2, 3):
        ordered = sorted((t, i) for kk, t, i in rows if kk == k)
        for j, (_, i) in enumerate(ordered):
            want[i] = ordered[j - 1][1] if j else None
    assert got == want


def brute_ari(a, b):
    from itertools import combinations
    pairs = list(combinations(range(len(a)), 2))
    same_a = [a[i] == a[j] for i, j in pairs]
    same_b = [b[i] == b[j] for i, j in pairs]
    index = sum(x and y for x, y in zip(same_a, same_b))
    sa, sb, total = sum(same_a), sum(same_b), len(pairs)
    expected = sa * sb / total
    top = (sa + sb) / 2
    return None if top == expected else (index - expected) / (top - expected)


@pytest.mark.parametrize("p", [0.5, 0.25, 0.9])
def test_group_quantile_matches_sorting(spark, p):
    # One group far larger than the others, ties, a null key, and null and NaN values to be ignored.
    rows = [("hot", float(v % 7)) for v in range(40)] + [("a", 2.0), ("a", 2.0), ("a", 1.0)] + \
        [("b", 5.0)] + [(None, 3.0), (None, 1.0)] + [("c", None), ("c", NAN)] + [("d", NAN), ("d", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["q"] for r in
           exact_group_quantile(df, ["g"], "x", p, out="q").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        xs = sorted(x for k, x in rows if k == g and x is not None and not math.isnan(x))
        if xs:
            want[g] = xs[rank_of(p, len(xs)) - 1]
    assert got == want


def test_previous_row_across_batches_and_null_keys(spark):
    import datetime as dt
    import random

    from calyx.operators.sequence import with_previous
    rng = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    # Key 1 is hot; None is a key of its own; times repeat, so the id breaks ties.
    keys = [1] * 300 + [None] * 40 + [2] * 30 + [3] + [4] * 5
    rows = [(k, base + dt.timedelta(hours=rng.randrange(50)), i) for i, k in enumerate(keys)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, id bigint")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = with_previous(df, "k", ["t", "id"], ["id", "t"], partitions=6).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    got = {r["id"]: (r["prev_id"], r["prev_t"]) for r in out}
    want = {}
    for k in set(keys):
        ordered = sorted((t, i) for kk, t, i in rows if kk == k)
        for j, (t, i) in enumerate(ordered):
            want[i] = (ordered[j - 1][1], ordered[j - 1][0]) if j else (None, None)
    assert len(out) == len(rows)
    assert got == want


def test_previous_row_with_columns_that_are_not_carried(spark):
    from calyx.operators.sequence import with_previous
    rows = spark.range(120_000).selectExpr("if(id % 3 = 0, 1, id % 50) as k", "id as t", "concat('note ', id) as note")
    found = with_previous(rows, "k", ["t"], ["t"], partitions=6)
    want = F.lag("t").over(Window.partitionBy("k").orderBy("t"))
    assert found.withColumn("want", want).where(~F.col("prev_t").eqNullSafe(F.col("want"))).count() == 0


def test_correlation_of_a_single_row(spark):
    import math
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    r = {(x["feature_a"], x["feature_b"]): x["r"] for x in correlation_matrix(one, ["a", "b"]).collect()}
    assert r["a", "a"] == r["b", "b"] == 1.0 and math.isnan(r["a", "b"]) and math.isnan(r["b", "a"])
