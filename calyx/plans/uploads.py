"""Jobs on raw upload lines: parsing, audits, profiles and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES, stack_rows, to_long
from calyx.functions.labels import label_code_map, with_taxon_code
from calyx.operators.distributions import greatest_share_gaps
from calyx.operators.readings import quarantine_reason
from calyx.operators.scaling import range_unit_fit
from calyx.plans import common
from calyx.session import fresh_path, write_table
from calyx.sources.uploads import bad_row, header_text, parse_lines, recover_number, typed_lines, usable_rows


def upload_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw upload lines as typed five-column readings, written as a table."""
    rows = parse_lines(common.upload_lines(spark, data_dir)).drop("n_fields")
    return write_table(rows, "upload_rows", sort_by=["line_id"])


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload file: header, data rows and rows that break the five-field schema.

    One aggregation by file over all lines, without a join: the header is
    line 1, the counts come from the data lines. Files with bad rows are
    reported, not dropped; a file without data rows has n_rows 0.
    """
    lines = common.upload_lines(spark, data_dir)
    typed = typed_lines(lines.select("file_id", "file_name", "line_no", "line",
                                     header_text(F.col("line")).alias("_header")),
                        keep=("file_id", "file_name", "line_no", "_header"))
    return typed.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        F.max(F.when(F.col("line_no") == 1, F.col("_header"))).alias("header"),
        F.count(F.when(F.col("_data"), 1)).alias("n_rows"),
        F.count(F.when(F.col("_data") & bad_row(), 1)).alias("n_bad"))


def upload_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed feature of the uploads: nulls, NaN, and moments of the rest."""
    rows = parse_lines(common.upload_lines(spark, data_dir))
    aggs = []
    for c in FEATURES:
        x = F.col(c)
        ok = F.when(~F.isnan(x), x)
        aggs += [F.count(F.when(x.isNull(), 1)).alias(f"_null_{c}"),
                 F.count(F.when(F.isnan(x), 1)).alias(f"_nan_{c}"),
                 F.count(ok).alias(f"_n_{c}"), F.avg(ok).alias(f"_mean_{c}"),
                 F.stddev_samp(ok).alias(f"_sd_{c}"), F.min(ok).alias(f"_min_{c}"),
                 F.max(ok).alias(f"_max_{c}")]
    wide = rows.agg(*aggs)
    names = ["n_null", "n_nan", "n", "mean", "stddev", "min", "max"]
    tags = ["null", "nan", "n", "mean", "sd", "min", "max"]
    fields = [("feature", [F.lit(c) for c in FEATURES])] + [
        (name, [F.col(f"_{tag}_{c}") for c in FEATURES]) for name, tag in zip(names, tags)]
    return wide.select(stack_rows(len(FEATURES), fields))


def scale_uploads_with_reading_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale freshly parsed upload rows with the scaler fitted on valid current readings."""
    scaler = range_unit_fit(common.valid(spark, data_dir), FEATURES)
    rows = usable_rows(common.upload_lines(spark, data_dir), keep=("line_id",))
    return scaler.transform(rows.select("line_id", *FEATURES))


def upload_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed upload rows per label as written (null is one group)."""
    return parse_lines(common.upload_lines(spark, data_dir)).groupBy("label") \
        .agg(F.count(F.lit(1)).alias("n"))


def upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines as clean readings with known taxa, and unusable ones set aside with the reason.

    Numbers with a decimal comma or a unit are recovered. Two tables in one
    folder: ``clean`` has the usable lines, ``quarantine`` the others with
    their original text and ``reason``. Both are returned as one; an unknown
    label makes no line unusable.
    """
    rows = typed_lines(common.upload_lines(spark, data_dir), ("line_id", "file_id", "line"), recover_number).where("_data")
    codes = label_code_map(rows, common.taxa(spark, data_dir))
    told = ["line_id", "file_id", *FEATURES, "taxon_code"]
    judged = with_taxon_code(rows, codes).select(*told, "line", quarantine_reason(FEATURES)[0].alias("reason"))
    folder = fresh_path(spark, "results", "upload-intake")
    clean = write_table(judged.where("reason is null").select(*told), "clean", folder=folder)
    unusable = write_table(judged.where("reason is not null"), "quarantine", folder=folder)
    return clean.withColumn("reason", F.lit(None).cast("string")).union(unusable.select(*told, "reason"))


def upload_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each file's features depart from the stored readings (Kolmogorov-Smirnov distance, 0 to 1).

    A file far from what a model was trained on should not be scored by it.
    """
    uploaded = usable_rows(common.upload_lines(spark, data_dir), keep=("file_id",))
    stored = common.valid(spark, data_dir).select(*FEATURES)
    return greatest_share_gaps(to_long(uploaded.select("file_id", *FEATURES), ["file_id"]), to_long(stored, []), ["file_id"]).select(
        "file_id", "feature", "n", "distance")
