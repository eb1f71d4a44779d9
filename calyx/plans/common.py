"""Loading the measurement tables and the derived frames most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calyx.functions.features import FEATURES, valid_rows
from calyx.operators.readings import current_readings
from calyx.session import write_table
from calyx.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered measurement row, copies and revisions included."""
    return read_table(spark, data_dir, "specimen_readings")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading: its highest revision."""
    return current_readings(readings(spark, data_dir))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings whose four features are present, not NaN and positive."""
    return valid_rows(current(spark, data_dir), FEATURES)


def valid_once(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Columns of the valid current readings, written, for jobs that pass over them more than once.

    The deliveries are read and deduplicated a single time.
    """
    return write_table(valid(spark, data_dir).select(*cols), "valid-readings")


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxa")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "field_sites")


def centre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "centre_sets")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")
