"""Profiling jobs: moments, quantiles, correlation and grouped summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES, to_long
from calyx.operators.bounded import collect_bounded
from calyx.operators.profiling import approx_quantiles, correlation_matrix, describe
from calyx.operators.quantiles import exact_quantiles
from calyx.operators.readings import with_specimen_taxon
from calyx.plans import common
from calyx.session import write_table
from calyx.sources.tables import read_table

QUARTILES = (0.25, 0.5, 0.75)
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _valid_features(spark, data_dir, cols=()):
    return common.valid(spark, data_dir).select(*cols, *FEATURES)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: n, mean, sample stddev, min, max and exact quartiles."""
    base = write_table(_valid_features(spark, data_dir), "valid_features")
    stats = describe(base, FEATURES)
    q = exact_quantiles(base, FEATURES, QUARTILES).groupBy("feature").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
          for p, name in zip(QUARTILES, ("q1", "median", "q3"))])
    return stats.join(q, "feature", "left").select(
        "feature", "n", "mean", "stddev", "min", "max", "q1", "median", "q3")


def feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deciles of each feature: the value of rank ceil(p*n)."""
    base = write_table(_valid_features(spark, data_dir), "valid_features")
    return exact_quantiles(base, FEATURES, DECILES).select("feature", "p", "value")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of each feature with rank error at most n / 10000 (one pass)."""
    return approx_quantiles(_valid_features(spark, data_dir), FEATURES, PERCENTILES, accuracy=10_000)


def approx_distinct_specimens_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, and HyperLogLog estimates of distinct specimens and labels, per site.

    The sketches merge in the partial aggregate, so the site holding a
    tenth of the rows costs no more than any other.
    """
    return common.readings(spark, data_dir).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("specimen_id", 0.01).alias("specimens_est"),
        F.approx_count_distinct("label", 0.01).alias("labels_est"))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the four features, every ordered pair."""
    return correlation_matrix(_valid_features(spark, data_dir), FEATURES)


def _with_taxon(spark, data_dir, cols=("reading_id",)):
    return with_specimen_taxon(common.valid(spark, data_dir).select(*cols, "specimen_id", *FEATURES),
                               common.specimens(spark, data_dir))


def correlation_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each unordered feature pair within each curated taxon."""
    return correlation_matrix(_with_taxon(spark, data_dir), FEATURES, by=["taxon_code"], ordered=False)


def profile_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and feature: n, mean, sample stddev, min and max."""
    return describe(_valid_features(spark, data_dir, ("site_id",)), FEATURES, by=["site_id"])


def profile_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curated taxon and feature: n, mean, stddev, min, max and exact median."""
    base = write_table(_with_taxon(spark, data_dir).drop("reading_id", "specimen_id"), "valid_by_taxon")
    stats = describe(base, FEATURES, by=["taxon_code"])
    med = exact_quantiles(base, FEATURES, (0.5,), by=["taxon_code"]).select(
        "taxon_code", "feature", F.col("value").alias("median"))
    return stats.join(med, [stats["taxon_code"].eqNullSafe(med["taxon_code"]),
                            stats["feature"] == med["feature"]], "left").select(
        stats["taxon_code"], stats["feature"], "n", "mean", "stddev", "min", "max", "median")


def unit_slip_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values at least five times that feature's exact median."""
    base = write_table(_valid_features(spark, data_dir, ("reading_id",)), "valid_features")
    medians = {r["feature"]: r["value"] for r in collect_bounded(
        exact_quantiles(base, FEATURES, (0.5,)), len(FEATURES), "medians")}
    long = to_long(base, ["reading_id"], FEATURES)
    med = F.create_map(*[x for c in FEATURES for x in (F.lit(c), F.lit(medians.get(c)))])
    return long.withColumn("median", med[F.col("feature")]) \
        .where(F.col("value") >= F.lit(5.0) * F.col("median")) \
        .select("reading_id", "feature", "value", "median")


def specimen_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """One averaged measurement per specimen over its valid current readings."""
    return common.valid(spark, data_dir).groupBy("specimen_id").agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.avg(c).alias(c) for c in FEATURES])


def specimen_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specimen with two or more valid readings: the stddev of each feature."""
    return common.valid(spark, data_dir).groupBy("specimen_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.stddev_samp(c).alias(f"sd_{c}") for c in FEATURES]).where(F.col("n_readings") >= 2)


def site_taxon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings and distinct specimens per site and curated taxon.

    Readings are first counted per ``(site, specimen)``, so the join to
    specimens sees one row per pair and the distinct count is a plain count.
    """
    per = common.current(spark, data_dir).groupBy("site_id", "specimen_id").agg(F.count(F.lit(1)).alias("_n"))
    per = with_specimen_taxon(per, common.specimens(spark, data_dir))
    return per.groupBy("site_id", "taxon_code").agg(
        F.sum("_n").cast("bigint").alias("n_readings"), F.count(F.lit(1)).alias("n_specimens"))


def _means_by(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("n"),
                                 *[(F.sum(f"_s_{c}") / F.sum("_n")).alias(c) for c in FEATURES])


def _partial_sums(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in FEATURES])


def region_taxon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measurements per region and curated taxon.

    Readings are summed per ``(site, specimen)`` before the joins, so the
    joins see aggregated rows rather than every reading.
    """
    per = _partial_sums(common.valid(spark, data_dir), ["site_id", "specimen_id"])
    per = with_specimen_taxon(per, common.specimens(spark, data_dir))
    site = common.sites(spark, data_dir).select(F.col("site_id").alias("_site"), "region_code")
    per = per.join(site, per["site_id"] == site["_site"], "left")
    return _means_by(per, ["region_code", "taxon_code"])


def instrument_taxon_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measurements per instrument and curated taxon."""
    per = _partial_sums(common.valid(spark, data_dir), ["instrument", "specimen_id"])
    per = with_specimen_taxon(per, common.specimens(spark, data_dir))
    return _means_by(per, ["instrument", "taxon_code"])


def collector_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector: specimens, sites, collection span and current readings."""
    spec = common.specimens(spark, data_dir)
    summary = spec.groupBy("collector").agg(
        F.count(F.lit(1)).alias("n_specimens"), F.count_distinct("site_id").alias("n_sites"),
        F.min("collected_at").alias("first_collected"), F.max("collected_at").alias("last_collected"))
    per_spec = common.current(spark, data_dir).groupBy("specimen_id").agg(F.count(F.lit(1)).alias("_n"))
    owned = per_spec.join(spec.select("specimen_id", "collector"), "specimen_id", "inner") \
        .groupBy("collector").agg(F.sum("_n").alias("_readings"))
    return summary.join(owned, "collector", "left").select(
        "collector", "n_specimens", "n_sites", "first_collected", "last_collected",
        F.coalesce("_readings", F.lit(0)).cast("bigint").alias("n_readings"))


def embedding_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every embedding position."""
    emb = read_table(spark, data_dir, "embeddings").select(F.col("embedding").cast("array<double>").alias("v"))
    long = emb.select(F.posexplode("v").alias("position", "x"))
    return long.groupBy("position").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"), F.max("x").alias("max"))
