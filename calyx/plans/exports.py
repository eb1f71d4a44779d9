"""Jobs on delimited files: clean readings published, and uploads restored and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES
from calyx.functions.labels import label_code_map, with_taxon_code
from calyx.plans import common
from calyx.session import fresh_path
from calyx.sources.delimited import READING_SCHEMA, read_delimited, read_published, write_delimited

#: Data lines of an upload that go to one file.
PART_LINES = 1_000_000


def clean_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid current readings with their canonical label as delimited files; return what the files hold.

    Any tool that reads ``;``-delimited text can load them: four lengths and
    a label, which is empty when the typed one names no known taxon.
    """
    codes = label_code_map(common.readings(spark, data_dir), common.taxa(spark, data_dir))
    rows = with_taxon_code(common.valid(spark, data_dir).select("label", *FEATURES), codes)
    path = fresh_path(spark, "published", "clean-readings")
    write_delimited(rows.select(*FEATURES, F.col("taxon_code").alias("label")), path)
    return read_published(spark, path)


def restore_upload_files(lines: DataFrame, path: str) -> None:
    """Write stored upload lines back as text files, in folders ``file_id=<id>/part=<k>``.

    A long upload becomes several files, each with the upload's header line
    first, so that many tasks can write and read it.
    """
    part = F.when(F.col("line_no") > 1, F.floor((F.col("line_no") - 2) / PART_LINES)).otherwise(0).cast("int")
    numbered = lines.select("file_id", "line_no", "line", part.alias("part"))
    later = numbered.where("part > 0").select("file_id", "part").distinct()
    heads = numbered.where("line_no = 1").drop("part").join(later, "file_id").select("file_id", "line_no", "line", "part")
    (numbered.union(heads).repartition("file_id", "part").sortWithinPartitions("file_id", "part", "line_no")
     .select("file_id", "part", "line").write.partitionBy("file_id", "part").text(path))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads restored as files and read by the delimited-file reader, which keeps unreadable numbers as nulls."""
    path = fresh_path(spark, "restored", "uploads")
    restore_upload_files(common.upload_lines(spark, data_dir), path)
    return read_delimited(spark, path).select(F.col("file_id").cast("bigint").alias("file_id"), *READING_SCHEMA.fieldNames())
