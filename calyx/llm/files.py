"""Binary files written and read by Spark itself, so any storage that Spark reaches will do.

Each row becomes one file. Spark's committer publishes them, so a retried or
lost task leaves no half-written file behind. Spark's text writer ends every
row with a line separator; here that is a mark that belongs to the format of
the file, given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.session import fresh_path


def write_files(content: DataFrame, name: str, end_mark: bytes) -> str:
    """Write the binary column ``content`` of each row, then ``end_mark``, to a file of its own; return the folder."""
    path = fresh_path(content.sparkSession, "files", name)
    (content.select(F.col("content").cast("string").alias("value")).write
     .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end_mark.decode("latin-1"))
     .text(path))
    return path


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``content`` of every file below ``path``; none gives an empty table."""
    return spark.read.format("binaryFile").load(path).select("content")
