"""Delimited text files read under a declared schema.

The schema is given, never inferred, so no extra pass over the files runs;
header names are ignored and columns bind by position. In the default
``PERMISSIVE`` mode an unparsable number becomes null, short rows are
padded with nulls and extra fields are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from calyx.functions.features import FEATURES

# Schema of a measurement upload: four lengths and the typed taxon label.
READING_SCHEMA = StructType(
    [StructField(c, DoubleType(), True) for c in FEATURES] + [StructField("label", StringType(), True)])


def read_delimited(spark: SparkSession, paths: str | list[str], schema: StructType = READING_SCHEMA,
                   sep: str = ";", header: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Read delimited text with a header line under ``schema``."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", header).option("mode", mode)
            .option("enforceSchema", True)
            .csv(paths))


#: How published files quote: a value with a separator, quote or line break stands in quotes, and quotes in it are doubled.
EXACT = {"sep": ";", "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
         "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Lines a published file has at most. A file is read by one task, as quoted values may hold line breaks.
FILE_LINES = 2_000_000


def write_delimited(df: DataFrame, path: str, cols: Sequence[str] = READING_SCHEMA.fieldNames()) -> None:
    """Publish ``cols`` as ``;``-delimited UTF-8 files with a header line each.

    A null is an empty field and an empty text is a pair of quotes, so
    :func:`read_published` gives back every value exactly.
    """
    df.select(*cols).write.options(**EXACT, nullValue="", emptyValue='""', maxRecordsPerFile=FILE_LINES).csv(path)


def read_published(spark: SparkSession, path: str, schema: StructType = READING_SCHEMA) -> DataFrame:
    """Read files of :func:`write_delimited` under their schema; any line that doesn't fit it is an error."""
    # Empty fields are null whatever nullValue is; as an empty text it would also take in the pairs of quotes.
    return spark.read.schema(schema).options(**EXACT, nullValue="\0null\0", emptyValue="", multiLine=True, mode="FAILFAST", enforceSchema=True).csv(path)
