"""Jobs on typed taxon labels: census of spellings and cleaned-label counts.

Cleaning a label (see :mod:`calyx.functions.labels`) is applied to the
distinct spellings only: each job aggregates by the raw label (and its
other keys) first, maps the few spellings, and aggregates again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES
from calyx.functions.labels import label_code_map, with_taxon_code
from calyx.operators.readings import with_specimen_taxon
from calyx.plans import common


def _coded(spark: SparkSession, data_dir: str, df: DataFrame, out: str = "taxon_code") -> DataFrame:
    """Attach the cleaned code of ``df.label``, via the map of all delivered spellings."""
    codes = label_code_map(common.readings(spark, data_dir), common.taxa(spark, data_dir))
    return with_taxon_code(df, codes, "label", out)


def canonical_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings per cleaned taxon code (null for unknown or missing labels)."""
    per_label = common.current(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    return _coded(spark, data_dir, per_label).groupBy("taxon_code") \
        .agg(F.sum("_n").cast("bigint").alias("n"))


def label_variant_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct typed label with its cleaned code, usage count and exactness."""
    per_label = common.readings(spark, data_dir).where(F.col("label").isNotNull()) \
        .groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return _coded(spark, data_dir, per_label).select(
        "label", "taxon_code", "n", F.coalesce(F.col("label") == F.col("taxon_code"), F.lit(False))
        .alias("is_canonical"))


def label_vs_curated_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned field label against the specimen's curated taxon, counted."""
    per = common.current(spark, data_dir).groupBy("label", "specimen_id").agg(F.count(F.lit(1)).alias("_n"))
    per = with_specimen_taxon(per, common.specimens(spark, data_dir), "taxon_code")
    coded = _coded(spark, data_dir, per, "label_code")
    return coded.groupBy("label_code", "taxon_code").agg(F.sum("_n").cast("bigint").alias("n"))


def label_confusion_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned field label against the curated taxon, per instrument.

    One row per ``(instrument, label_code, taxon_code)`` seen among current
    readings, nulls as their own values: the count, whether the label
    agrees with the curation (null when either side is unknown), and the
    count's share of the instrument's current readings. Devices that mostly
    produce wrong labels stand out by their share of disagreeing rows.
    Readings are first counted per instrument, spelling and specimen, so
    the specimen join and the label mapping see aggregated rows only.
    """
    per = common.current(spark, data_dir).groupBy("instrument", "label", "specimen_id") \
        .agg(F.count(F.lit(1)).alias("_n"))
    per = with_specimen_taxon(per, common.specimens(spark, data_dir), "taxon_code")
    counts = _coded(spark, data_dir, per, "label_code") \
        .groupBy("instrument", "label_code", "taxon_code").agg(F.sum("_n").cast("bigint").alias("n"))
    from pyspark.sql import Window
    device = Window.partitionBy("instrument")
    return counts.select("instrument", "label_code", "taxon_code", "n",
                         (F.col("label_code") == F.col("taxon_code")).alias("agrees"),
                         (F.col("n") / F.sum("n").over(device)).alias("share"))


def monthly_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measurements per month of measurement and cleaned label."""
    per = common.valid(spark, data_dir).groupBy(
        F.trunc(F.to_date("measured_at"), "month").alias("month"), "label").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in FEATURES])
    coded = _coded(spark, data_dir, per)
    return coded.groupBy("month", "taxon_code").agg(
        F.sum("_n").cast("bigint").alias("n"),
        *[(F.sum(f"_s_{c}") / F.sum("_n")).alias(c) for c in FEATURES])


def taxon_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cleaned label among the current readings of each region."""
    per = common.current(spark, data_dir).groupBy("site_id", "label").agg(F.count(F.lit(1)).alias("_n"))
    site = common.sites(spark, data_dir).select(F.col("site_id").alias("_site"), "region_code")
    per = per.join(site, per["site_id"] == site["_site"], "left")
    coded = _coded(spark, data_dir, per).groupBy("region_code", "taxon_code") \
        .agg(F.sum("_n").cast("bigint").alias("n"))
    from pyspark.sql import Window
    region = Window.partitionBy("region_code")
    return coded.withColumn("share", F.col("n") / F.sum("n").over(region))

