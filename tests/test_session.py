"""Written tables and how long they last."""

from __future__ import annotations

import os
import time

import pytest

from calyx.session import scratch_tables, shared_dir, write_table


def files(spark):
    return {os.path.join(at, f) for at, _, names in os.walk(shared_dir(spark).removeprefix("file:")) for f in names}


def test_only_results_outlast_the_block(spark):
    before = files(spark)
    with scratch_tables(spark, "results", "outer") as results:
        with scratch_tables(spark, "results", "inner") as inner:
            passing = write_table(spark.range(5), "passing")
            doubled = write_table(passing.selectExpr("2 * id as id"), "doubled", folder=inner)
        kept = write_table(doubled.selectExpr("id + 1 as id"), "kept", folder=results)
    assert sorted(r.id for r in kept.collect()) == [1, 3, 5, 7, 9]
    left = files(spark) - before
    assert left and all("/results/outer-" in f and "/kept/" in f for f in left)


def test_shuffle_files_go_once_a_table_is_written(spark):
    def left():
        """Shuffle files of the block; removal goes on in the background for a moment."""
        for _ in range(50):
            if not (found := shuffled() - before):
                break
            time.sleep(0.1)
        return found

    shuffled = lambda: {f for _, _, names in os.walk(local) for f in names if f.startswith("shuffle_") and f.endswith(".data")}
    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()[0].getPath()
    before = shuffled()
    with scratch_tables(spark, "results", "shuffled") as results:
        write_table(spark.range(1000).repartition(4, "id"), "passing")
        assert not left()
        kept = write_table(spark.range(1000).repartition(4, "id"), "kept", folder=results)
    assert not left() and kept.count() == 1000


def test_tables_go_after_an_error_and_later_ones_stay(spark):
    before = files(spark)
    with pytest.raises(ValueError), scratch_tables(spark, "results", "failing"):
        write_table(spark.range(5), "passing")
        raise ValueError
    assert files(spark) == before
    assert write_table(spark.range(3), "later").count() == 3
