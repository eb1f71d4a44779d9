"""Streaming jobs run over a data folder until every delivered row has arrived.

Each function streams one table of ``data_dir`` (the file is picked by
name, so new files of the same name pattern would be picked up too),
keeps its checkpoint and output in a fresh folder under the shared folder,
runs until the input is drained (``availableNow``), and returns the final
result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES
from calyx.operators.clustering import centres_of_model
from calyx.plans import common
from calyx.session import fresh_path
from calyx.streaming import jobs

READINGS_SCHEMA = ("reading_id bigint, revision int, specimen_id bigint, site_id bigint, sepal_length double, "
                   "sepal_width double, petal_length double, petal_width double, label string, instrument string, "
                   "measured_at timestamp_ntz, loaded_at timestamp_ntz, note string")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def _stream_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table as a file stream: its folder of part files, or the one file by name."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    if _is_directory(spark, path):
        return jobs.read_stream(spark, path, schema)
    return jobs.read_stream(spark, data_dir, schema, glob=f"{table}.parquet")


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_path(spark, "streams", name)
    return f"{root}/out", f"{root}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_current_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "current_readings")
    _run(jobs.upsert_current_readings(_stream_of(spark, data_dir, "specimen_readings"), out, ck))
    return jobs.read_current_table(spark, out, READINGS_SCHEMA)


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "upload_ingest")
    _run(jobs.ingest_uploads(_stream_of(spark, data_dir, "reading_lines"), out, ck))
    return jobs.read_ingested(spark, out)


def stream_label_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "label_day_counts")
    _run(jobs.label_day_counts(_stream_of(spark, data_dir, "specimen_readings"), out, ck))
    return jobs.read_latest(spark, out, ["day", "label"], ["n"], "day date, label string, n bigint")


def stream_site_hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "site_hourly_loads")
    _run(jobs.site_hourly_loads(_stream_of(spark, data_dir, "specimen_readings"), out, ck))
    return jobs.read_latest(spark, out, ["site_id", "hour"], ["n_rows", "n_late"],
                            "site_id bigint, hour timestamp_ntz, n_rows bigint, n_late bigint")


def stream_cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    centres = centres_of_model(common.centre_sets(spark, data_dir), 102, FEATURES)
    out, ck = _folders(spark, "cluster_scoring")
    _run(jobs.score_readings(_stream_of(spark, data_dir, "specimen_readings"), centres, out, ck))
    return spark.read.parquet(out)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "late_arrivals")
    _run(jobs.late_arrivals(_stream_of(spark, data_dir, "specimen_readings"), out, ck))
    return spark.read.parquet(out)


def stream_feature_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "feature_running_stats")
    _run(jobs.feature_running_stats(_stream_of(spark, data_dir, "specimen_readings"), out, ck))
    return jobs.read_latest(spark, out, ["feature"], ["n", "mean", "stddev", "min", "max"],
                            "feature string, n bigint, mean double, stddev double, min double, max double")


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    start = centres_of_model(common.centre_sets(spark, data_dir), 102, FEATURES)
    out, ck = _folders(spark, "kmeans_update")
    _run(jobs.kmeans_updates(_stream_of(spark, data_dir, "specimen_readings"), start, out, ck))
    return jobs.read_kmeans_centres(spark, out).select("cluster", *FEATURES, F.col("weight"))
