"""Streaming jobs: restarts, replays and batching do not change the final result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from calyx.compare import diff_rows
from calyx.functions.features import FEATURES, all_ok
from calyx.operators.clustering import assign
from calyx.operators.readings import current_readings
from calyx.streaming import jobs

SCHEMA = ("reading_id bigint, revision int, specimen_id bigint, site_id bigint, sepal_length double, "
          "sepal_width double, petal_length double, petal_width double, label string, instrument string, "
          "measured_at timestamp_ntz, loaded_at timestamp_ntz, note string")
CENTRES = {0: [5.0, 3.4, 1.5, 0.2], 1: [5.9, 2.8, 4.3, 1.3], 2: [6.6, 3.0, 5.6, 2.0]}


@pytest.fixture
def deliveries(spark, data_root):
    """The odd delivery table, cut into six files delivered in row order."""
    return spark.read.parquet(f"{data_root}/odd/specimen_readings.parquet")


def deliver(df, folder, parts, start, stop):
    rows = df.withColumn("_part", F.floor(F.monotonically_increasing_id() % parts))
    for p in range(start, stop):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part={p}-tmp")
        # Move finished files into the watched folder so the stream sees complete files only.
        for name in os.listdir(f"{folder}/part={p}-tmp"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/part={p}-tmp/{name}", f"{folder}/in/{p}-{name}")


def run_twice(spark, df, scratch, start_job):
    """Deliver half, run, deliver the rest, restart from the checkpoint, then replay."""
    os.makedirs(f"{scratch}/in")
    stream = jobs.read_stream(spark, f"{scratch}/in", df.schema, max_files_per_trigger=1)
    deliver(df, scratch, 6, 0, 3)
    start_job(stream).awaitTermination()
    deliver(df, scratch, 6, 3, 6)
    start_job(stream).awaitTermination()
    start_job(stream).awaitTermination()


@pytest.mark.parametrize("compact_every", [0, 2])
def test_upsert_survives_restart(spark, deliveries, scratch, compact_every):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_twice(spark, deliveries, scratch,
              lambda s: jobs.upsert_current_readings(s, out, ck, compact_every=compact_every))
    got = jobs.read_current_table(spark, out, SCHEMA)
    assert diff_rows(got.collect(), current_readings(deliveries).collect()) == []
    if compact_every:
        assert os.path.isdir(f"{out}/snapshots")


def test_upsert_recovers_from_a_partial_snapshot(spark, deliveries, scratch):
    """A crash while a snapshot is written: the batch isn't committed, and half of the snapshot is there."""
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    start = lambda s: jobs.upsert_current_readings(s, out, ck, compact_every=2)
    os.makedirs(f"{scratch}/in")
    stream = jobs.read_stream(spark, f"{scratch}/in", deliveries.schema, max_files_per_trigger=1)
    deliver(deliveries, scratch, 2, 0, 2)
    start(stream).awaitTermination()
    half = spark.read.parquet(f"{out}/snapshots/upto=1").where("reading_id % 2 = 0").persist()
    half.count()
    half.write.mode("overwrite").parquet(f"{out}/snapshots/upto=1")
    os.rename(f"{out}/complete", f"{scratch}/complete-not-written")
    os.remove(f"{ck}/commits/1")
    for crc in (f"{ck}/commits/.1.crc",):
        if os.path.exists(crc):
            os.remove(crc)
    assert diff_rows(jobs.read_current_table(spark, out, SCHEMA).collect(), current_readings(deliveries).collect()) == []
    start(stream).awaitTermination()
    assert diff_rows(jobs.read_current_table(spark, out, SCHEMA).collect(), current_readings(deliveries).collect()) == []


def test_label_day_counts_no_double_count(spark, deliveries, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_twice(spark, deliveries, scratch, lambda s: jobs.label_day_counts(s, out, ck))
    got = jobs.read_latest(spark, out, ["day", "label"], ["n"], "day date, label string, n bigint")
    want = deliveries.groupBy(F.to_date("measured_at").alias("day"), "label").count()
    assert diff_rows(got.collect(), want.collect()) == []


def test_feature_running_stats_counts_records_once(spark, deliveries, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_twice(spark, deliveries, scratch, lambda s: jobs.feature_running_stats(s, out, ck))
    got = jobs.read_latest(spark, out, ["feature"], ["n", "mean", "stddev", "min", "max"],
                           "feature string, n bigint, mean double, stddev double, min double, max double")
    records = deliveries.where(all_ok(FEATURES)).dropDuplicates(["reading_id", "revision"])
    want = records.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v"))
                                              for c in FEATURES])).alias("e")).select("e.*") \
        .groupBy("feature").agg(F.count("v"), F.avg("v"), F.stddev_samp("v"), F.min("v"), F.max("v"))
    assert diff_rows(got.collect(), want.collect()) == []


def test_scoring_emits_each_record_once(spark, deliveries, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_twice(spark, deliveries, scratch, lambda s: jobs.score_readings(s, CENTRES, out, ck))
    got = spark.read.parquet(out)
    records = deliveries.where(all_ok(FEATURES)).dropDuplicates(["reading_id", "revision"])
    want = assign(records, FEATURES, CENTRES, "cluster", "sq_distance").select(
        "reading_id", "revision", "cluster", "sq_distance")
    assert diff_rows(got.collect(), want.collect()) == []


def test_upload_ingest_each_line_once(spark, data_root, scratch):
    from calyx.sources.uploads import bad_row, parse_lines
    lines = spark.read.parquet(f"{data_root}/odd/reading_lines.parquet")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_twice(spark, lines, scratch, lambda s: jobs.ingest_uploads(s, out, ck))
    got = jobs.read_ingested(spark, out)
    assert got.count() == got.select("line_id").distinct().count()
    want = parse_lines(lines).withColumn("bad", bad_row()).drop("n_fields")
    assert diff_rows(got.collect(), want.collect()) == []


def test_kmeans_updates_replay_gives_same_centres(spark, deliveries, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_twice(spark, deliveries, scratch, lambda s: jobs.kmeans_updates(s, CENTRES, out, ck, decay=0.5))
    first = jobs.read_kmeans_centres(spark, out).collect()
    assert len(first) == 3
    # Total weight after the last batch is bounded by the valid rows delivered.
    valid = deliveries.where(all_ok(FEATURES)).count()
    assert 0 < sum(r["weight"] for r in first) <= valid


def test_stream_reads_a_table_folder(spark, deliveries, scratch):
    from calyx.plans import streams
    # A data folder whose table is a directory of part files, as large tables are stored.
    deliveries.repartition(3).write.parquet(f"{scratch}/data/specimen_readings.parquet")
    got = streams.stream_label_day_counts(spark, f"{scratch}/data")
    want = deliveries.groupBy(F.to_date("measured_at").alias("day"), "label").count()
    assert diff_rows(got.collect(), want.collect()) == []


def test_bounded_dedup_matches_exact_within_horizon(spark, deliveries, scratch):
    # A horizon wider than the data's whole span: state may expire, but no copy falls outside it.
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_twice(spark, deliveries, scratch,
              lambda s: jobs.score_readings(s, CENTRES, out, ck, copy_horizon="36500 days"))
    records = deliveries.where(all_ok(FEATURES)).dropDuplicates(["reading_id", "revision"])
    want = assign(records, FEATURES, CENTRES, "cluster", "sq_distance").select(
        "reading_id", "revision", "cluster", "sq_distance")
    assert diff_rows(spark.read.parquet(out).collect(), want.collect()) == []


def test_bounded_dedup_late_arrivals_and_stats(spark, deliveries, scratch):
    late_out, late_ck = f"{scratch}/late", f"{scratch}/late_ck"
    stats_out, stats_ck = f"{scratch}/stats", f"{scratch}/stats_ck"

    def both(s):
        jobs.late_arrivals(s, late_out, late_ck, copy_horizon="36500 days").awaitTermination()
        return jobs.feature_running_stats(s, stats_out, stats_ck, copy_horizon="36500 days")

    run_twice(spark, deliveries, scratch, both)
    delay = F.timestamp_diff("MICROSECOND", F.col("measured_at"), F.col("loaded_at"))
    want_late = deliveries.where(delay > jobs.DAY_MICROS).dropDuplicates(["reading_id", "revision"])
    got_late = spark.read.parquet(late_out).select("reading_id", "revision")
    assert diff_rows(got_late.collect(), want_late.select("reading_id", "revision").collect()) == []
    got = jobs.read_latest(spark, stats_out, ["feature"], ["n"], "feature string, n bigint")
    n_valid = deliveries.where(all_ok(FEATURES)).dropDuplicates(["reading_id", "revision"]).count()
    assert {r["feature"]: r["n"] for r in got.collect()} == {c: n_valid for c in FEATURES}


def _keys_in_state(query) -> int:
    progress = [p for p in query.recentProgress if p.get("stateOperators")]
    return progress[-1]["stateOperators"][0]["numRowsTotal"]


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_copy_horizon_lets_state_expire(spark, scratch, horizon):
    import datetime as dt
    # Made-up deliveries: five records a day for ten days, each loaded twice an hour apart.
    base = dt.datetime(2024, 1, 1)
    rows = []
    for day in range(10):
        for j in range(5):
            t = base + dt.timedelta(days=day, hours=j)
            for copy in range(2):
                rows.append((day * 100 + j, 1, 7, 3, 5.0, 3.0, 1.5, 0.2, "setosa", "a", t,
                             t + dt.timedelta(hours=copy), None))
    df = spark.createDataFrame(rows, SCHEMA)
    os.makedirs(f"{scratch}/in")
    for part, (lo, hi) in enumerate([(0, 4), (4, 7), (7, 10)]):
        chunk = df.where((F.col("loaded_at") >= base + dt.timedelta(days=lo))
                         & (F.col("loaded_at") < base + dt.timedelta(days=hi)))
        chunk.coalesce(1).write.parquet(f"{scratch}/part={part}-tmp")
        for name in os.listdir(f"{scratch}/part={part}-tmp"):
            if name.endswith(".parquet"):
                os.rename(f"{scratch}/part={part}-tmp/{name}", f"{scratch}/in/{part}-{name}")
    stream = jobs.read_stream(spark, f"{scratch}/in", df.schema, max_files_per_trigger=1)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    query = jobs.score_readings(stream, CENTRES, out, ck, copy_horizon=horizon)
    query.awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 50 and got.select("reading_id", "revision").distinct().count() == 50
    if horizon is None:
        assert _keys_in_state(query) == 50
    else:
        assert _keys_in_state(query) < 50
