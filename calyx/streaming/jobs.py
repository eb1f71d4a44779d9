"""Streaming jobs over delivered records and raw upload lines.

Every job keeps its progress in a checkpoint folder and can be stopped
and restarted at any point without losing or double-counting rows:

* Append-only outputs go to the parquet file sink, whose commit log makes
  each micro-batch visible exactly once.
* Merged or running results are written by ``foreachBatch`` into one
  folder per batch id, always overwritten: a batch replayed after a crash
  rewrites the same folder with the same rows. Readers collapse the
  folders (the highest revision per reading, or the latest running value
  per key), so the merge is the same whatever the batching or the order.
* Deduplication and running aggregates keep their state in the state
  store (RocksDB), which is checkpointed with the offsets. Exact
  deduplication keeps every key; see :func:`distinct_records` for the
  bounded form when copies are known to arrive close together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from calyx.functions.distance import nearest_centre
from calyx.functions.features import FEATURES, all_ok
from calyx.operators.readings import current_readings
from calyx.sources.uploads import bad_row, parse_lines

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def read_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_folder_writer(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``root/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    return write


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(root)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


# Merge of delivered records into a table of current readings.
#
# Layout under the table root: ``batches/batch_id=<b>`` holds each batch
# collapsed to one row per reading; ``snapshots/upto=<b>`` holds the merged
# table as of batch b. Every ``compact_every`` batches the job writes a new
# snapshot from the previous one and the batches since, so a reader scans
# one snapshot plus a few recent batches however long the stream has run.
# ``complete`` lists the finished snapshots; one that a crash cut short is not
# in it, so nobody reads it and the replayed batch writes it again.

def _latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Batch id of the newest snapshot (strictly before ``before`` when given)."""
    try:
        snaps = spark.read.parquet(f"{root}/complete")
    except Exception as err:  # no snapshot written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if before is not None:
        snaps = snaps.where(F.col("upto") < before)
    return snaps.agg(F.max("upto")).first()[0]


def _merged(spark: SparkSession, root: str, upto: int | None, schema: str) -> DataFrame:
    """Current readings from the newest snapshot at or before ``upto`` and the batches after it."""
    snap = _latest_snapshot(spark, root, None if upto is None else upto + 1)
    batches = _read_batches(spark, f"{root}/batches", schema)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    parts = batches
    if snap is not None:
        parts = batches.where(F.col("batch_id") > snap)
        snapshot = spark.read.parquet(f"{root}/snapshots/upto={snap}").withColumn("batch_id", F.lit(-1))
        parts = parts.unionByName(snapshot)
    return current_readings(parts.drop("batch_id"))


def upsert_current_readings(deliveries: DataFrame, table_root: str, checkpoint: str,
                            available_now: bool = True, compact_every: int = 10,
                            schema: str | None = None) -> StreamingQuery:
    """Merge arriving records by reading_id, keeping the highest revision.

    Each batch is collapsed to one row per reading and written to its own
    folder; every ``compact_every`` batches the merged table is written as
    a snapshot. Replaying a batch rewrites the same folders with the same
    rows.
    """
    spark = deliveries.sparkSession
    ddl = schema or ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in deliveries.schema.fields)

    def write(batch: DataFrame, batch_id: int) -> None:
        current_readings(batch).write.mode("overwrite").parquet(f"{table_root}/batches/batch_id={batch_id}")
        due = compact_every and (batch_id + 1) % compact_every == 0
        if due and _latest_snapshot(spark, table_root, batch_id + 1) != batch_id:
            _merged(spark, table_root, batch_id, ddl).write.mode("overwrite") \
                .parquet(f"{table_root}/snapshots/upto={batch_id}")
            spark.createDataFrame([(batch_id,)], "upto int").coalesce(1).write.mode("append").parquet(f"{table_root}/complete")

    return _start(deliveries.writeStream.foreachBatch(write), checkpoint, available_now)


def read_current_table(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """The merged table: the highest revision of every reading delivered so far."""
    return _merged(spark, table_root, None, schema)


# Upload lines parsed as they arrive.

def ingest_uploads(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving upload lines; good rows to ``root/typed``, bad ones to ``root/quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).withColumn("bad", bad_row()).drop("n_fields").persist()
        try:
            parsed.where(~F.col("bad")).write.mode("overwrite").parquet(f"{root}/typed/batch_id={batch_id}")
            parsed.where(F.col("bad")).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()
    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


UPLOAD_ROW_SCHEMA = ("line_id bigint, file_id bigint, sepal_length double, sepal_width double, "
                     "petal_length double, petal_width double, label string, bad boolean")


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Typed and quarantined rows together, each line once."""
    good = _read_batches(spark, f"{root}/typed", UPLOAD_ROW_SCHEMA)
    bad = _read_batches(spark, f"{root}/quarantine", UPLOAD_ROW_SCHEMA)
    both = good.unionByName(bad).drop("batch_id")
    return both.dropDuplicates(["line_id"])


# Running counts with state: the latest value of each key wins on read.

def running_counts(keyed: DataFrame, keys: Sequence[str], aggs: Sequence, root: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """A stateful aggregation in update mode; each batch writes the keys it changed."""
    counts = keyed.groupBy(*keys).agg(*aggs)
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(root))
    return _start(writer, checkpoint, available_now)


def read_latest(spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str],
                schema: str) -> DataFrame:
    """The value each key had in the last batch that updated it."""
    batches = _read_batches(spark, root, schema)
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def label_day_counts(deliveries: DataFrame, root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Rows per measurement day and typed label; no watermark, so late rows still count."""
    keyed = deliveries.select(F.to_date("measured_at").alias("day"), "label")
    return running_counts(keyed, ["day", "label"], [F.count(F.lit(1)).alias("n")], root, checkpoint,
                          available_now)


def site_hourly_loads(deliveries: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Rows and late rows per site and hour of load time."""
    delay = F.timestamp_diff("MICROSECOND", F.col("measured_at"), F.col("loaded_at"))
    ts = F.col("loaded_at")
    # Truncated from its own fields, so the hour stays timestamp_ntz whatever the session zone.
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    keyed = deliveries.select("site_id", hour.alias("hour"),
                              (delay > DAY_MICROS).alias("_late"))
    return running_counts(keyed, ["site_id", "hour"],
                          [F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("_late"), 1)).alias("n_late")],
                          root, checkpoint, available_now)


# Append-only outputs with deduplicated records.

RECORD_KEY = ("reading_id", "revision")


def distinct_records(deliveries: DataFrame, copy_horizon: str | None = None) -> DataFrame:
    """Each delivered ``(reading_id, revision)`` once.

    With no horizon every key ever seen stays in the state store, so a
    copy is dropped however late it comes; the state grows with the number
    of distinct records and is spread over the state partitions. When
    copies are known to be loaded within ``copy_horizon`` (for example
    ``"7 days"``) of each other, a watermark on ``loaded_at`` lets the
    state of a key expire once the stream has moved that far past it.
    Records loaded more than the horizon before the newest load seen are
    then dropped as late, so a horizon suits streams delivered in load
    order give or take the horizon.
    """
    if copy_horizon is None:
        return deliveries.dropDuplicates(list(RECORD_KEY))
    # Watermarks need a session-zone timestamp; the cast keeps the order of load times.
    stamped = deliveries.withColumn("_loaded", F.col("loaded_at").cast("timestamp"))
    return stamped.withWatermark("_loaded", copy_horizon) \
        .dropDuplicatesWithinWatermark(list(RECORD_KEY)).drop("_loaded")


def score_readings(deliveries: DataFrame, centres: Mapping[int, Sequence[float]], path: str, checkpoint: str,
                   available_now: bool = True, copy_horizon: str | None = None) -> StreamingQuery:
    """Nearest saved centre for every valid delivered record, each record once."""
    near = nearest_centre(FEATURES, centres)
    scored = distinct_records(deliveries.where(all_ok(FEATURES)), copy_horizon) \
        .select("reading_id", "revision", near.alias("_n")) \
        .select("reading_id", "revision", F.col("_n.cluster").alias("cluster"),
                F.col("_n.sq_distance").alias("sq_distance"))
    writer = scored.writeStream.format("parquet").option("path", path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def late_arrivals(deliveries: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  copy_horizon: str | None = None) -> StreamingQuery:
    """Every distinct record loaded more than 24 hours after it was measured."""
    delay = F.timestamp_diff("MICROSECOND", F.col("measured_at"), F.col("loaded_at"))
    late = distinct_records(deliveries.where(delay > DAY_MICROS), copy_horizon).select(
        "reading_id", "revision", "site_id", "measured_at", "loaded_at",
        (delay / F.lit(float(HOUR_MICROS))).alias("delay_hours"))
    writer = late.writeStream.format("parquet").option("path", path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def feature_running_stats(deliveries: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True, copy_horizon: str | None = None) -> StreamingQuery:
    """Running n, mean, stddev, min and max per feature over distinct valid records."""
    records = distinct_records(deliveries.where(all_ok(FEATURES)), copy_horizon)
    long = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])).alias("e")) \
        .select("e.*")
    aggs = [F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min"), F.max("value").alias("max")]
    return running_counts(long, ["feature"], aggs, root, checkpoint, available_now)


# Incremental k-means with forgetting.

def kmeans_updates(deliveries: DataFrame, start: Mapping[int, Sequence[float]], root: str, checkpoint: str,
                   decay: float = 0.9, available_now: bool = True) -> StreamingQuery:
    """Move k-means centres with every batch of valid records, older batches weighted down.

    For each batch, rows go to their nearest current centre; a centre with
    weight w and m new rows of mean x becomes ``(decay*w*c + m*x) /
    (decay*w + m)`` with weight ``decay*w + m``. The centres after batch b
    are written to ``root/batch_id=b``; a replayed batch starts from the
    centres of the batch before it, so restarts give the same centres.
    """
    spark = deliveries.sparkSession
    schema = "cluster int, weight double, " + ", ".join(f"{c} double" for c in FEATURES)

    def previous(batch_id: int) -> dict[int, tuple[float, list[float]]]:
        state = {int(k): (0.0, [float(v) for v in p]) for k, p in start.items()}
        if batch_id == 0:
            return state
        # Every batch writes its folder, so the one before is read directly; listing all
        # folders is only the fallback, as it grows with the life of the stream.
        try:
            rows = spark.read.schema(schema).parquet(f"{root}/batch_id={batch_id - 1}").collect()
        except Exception as err:  # that folder is missing
            if "PATH_NOT_FOUND" not in str(err):
                raise
            done = _read_batches(spark, root, schema)
            last = done.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
            rows = [] if last is None else done.where(F.col("batch_id") == last).collect()
        for r in rows:
            state[int(r["cluster"])] = (r["weight"], [r[c] for c in FEATURES])
        return state

    def write(batch: DataFrame, batch_id: int) -> None:
        state = previous(batch_id)
        centres = {k: p for k, (_, p) in state.items()}
        near = nearest_centre(FEATURES, centres)
        stats = batch.where(all_ok(FEATURES)).select(near.getField("cluster").alias("cluster"), *FEATURES) \
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("m"), *[F.avg(c).alias(c) for c in FEATURES]) \
            .collect()
        seen = {int(r["cluster"]): r for r in stats}
        rows = []
        for k, (w, point) in sorted(state.items()):
            w0 = decay * w
            if k in seen:
                m = seen[k]["m"]
                point = [(w0 * p + m * seen[k][c]) / (w0 + m) for p, c in zip(point, FEATURES)]
                w0 += m
            rows.append((k, float(w0), *[float(v) for v in point]))
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return _start(deliveries.writeStream.foreachBatch(write), checkpoint, available_now)


def read_kmeans_centres(spark: SparkSession, root: str) -> DataFrame:
    """The centres after the last completed batch."""
    schema = "cluster int, weight double, " + ", ".join(f"{c} double" for c in FEATURES)
    done = _read_batches(spark, root, schema)
    last = done.agg(F.max("batch_id")).first()[0]
    return done.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
