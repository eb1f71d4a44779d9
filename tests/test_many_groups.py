"""Nearest means and silhouettes agree whatever the number of blocks."""

from __future__ import annotations

import math
import random

import pytest

from calyx.functions.distance import sq_distance
from calyx.operators.many_groups import group_means, silhouette_of_groups, with_nearest_group


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    made = [(f"g{i % 90:02}", i % 90 + rng.random(), rng.random() * 9) for i in range(700)] + [("alone", 500.0, 1.0), (None, 3.0, 3.0)]
    return spark.createDataFrame(made, "name string, x double, y double")


def test_none_or_one_group(rows):
    none = rows.where("name is null")
    near = with_nearest_group(none, lambda p: sq_distance(["x", "y"], p), group_means(none, ["x", "y"], "name"), "near")
    assert [r.near for r in near.collect()] == [None]
    assert tuple(silhouette_of_groups(none, ["x", "y"], "name").first()) == (0, None)
    assert tuple(silhouette_of_groups(rows.where("name = 'g01'"), ["x", "y"], "name").first()) == (8, None)
