"""Saved models applied to deliveries with repeats, corrections and gaps."""

from __future__ import annotations

import math

import pytest

from calyx.functions.features import FEATURES
from calyx.plans import clusters

POINT = ", ".join(f"{c} double" for c in FEATURES)


@pytest.fixture
def store(spark, scratch):
    """Two saved models and a few readings, made up for the test."""
    centres = [(1, 0, 1.0), (1, 1, 3.0), (1, 2, 90.0), (2, 5, 2.0), (2, 5, 2.0)]
    readings = [
        (10, 1, 1.0), (10, 1, 1.0),       # delivered twice
        (11, 1, 80.0), (11, 2, 3.5),      # corrected
        (12, 1, 2.0),                     # as near to centre 0 as to centre 1
        (13, 1, 4.0), (13, 2, None),      # the correction lacks a feature
        (14, 1, math.nan), (15, 1, 0.0),
        (None, 1, 3.0), (None, 1, 3.0),   # without an id they count as one reading
    ]
    spark.createDataFrame([(m, c, x, x, x, x) for m, c, x in centres], f"model_id bigint, cluster int, {POINT}") \
        .write.parquet(f"{scratch}/centre_sets.parquet")
    spark.createDataFrame([(r, v, x, x, x, x) for r, v, x in readings], f"reading_id bigint, revision int, {POINT}") \
        .write.parquet(f"{scratch}/specimen_readings.parquet")
    return scratch


def test_spread_around_saved_centres(spark, store):
    found = sorted(map(tuple, clusters.model_inertia_comparison(spark, store).collect()))
    # Squared distances: 0, 1, 4 and 0 to the first model, 4, 9, 0 and 4 to the second.
    assert found == [(1, 3, 4, 1.25), (2, 1, 4, 4.25)]


def test_sizes_around_saved_centres(spark, store):
    found = sorted(map(tuple, clusters.cluster_sizes_by_model(spark, store).collect()))
    assert found == [(1, 0, 2), (1, 1, 2), (1, 2, 0), (2, 5, 4)]
