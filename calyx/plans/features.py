"""Feature jobs: vectors, min-max and unit-variance scaling, grouped scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES, stack_rows
from calyx.operators.quantiles import exact_group_quantile
from calyx.operators.readings import with_specimen_taxon
from calyx.operators.scaling import minmax_fit, range_unit_fit
from calyx.plans import common
from calyx.session import write_table

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20230301


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid current reading's ordered feature vector, one row per position."""
    v = common.valid(spark, data_dir)
    return v.select("reading_id", F.posexplode(F.array(*FEATURES)).alias("position", "value")) \
        .select("reading_id", F.col("position").cast("int"), "value")


def minmax_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted min-max scaler: data bounds and target range per feature."""
    return minmax_fit(common.valid(spark, data_dir), FEATURES).to_frame(spark)


def minmax_scaled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current readings rescaled to [0, 1] per feature."""
    v = common.valid_once(spark, data_dir, "reading_id", *FEATURES)
    return minmax_fit(v, FEATURES).transform(v)


def feature_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample stddev of the min-max scaled features (the unit-variance fit).

    Scaling shifts and divides, so both follow from one aggregate of the raw
    values. A constant feature is 0.5 throughout; no rows give a null mean.
    """
    wide = common.valid(spark, data_dir).agg(*[
        f(c).alias(f"_{name}_{c}") for c in FEATURES
        for name, f in (("mean", F.avg), ("sd", F.stddev_samp), ("min", F.min), ("max", F.max))])
    width = {c: F.col(f"_max_{c}") - F.col(f"_min_{c}") for c in FEATURES}
    mean = [F.when(width[c] > 0, (F.col(f"_mean_{c}") - F.col(f"_min_{c}")) / width[c]).when(width[c] == 0, 0.5) for c in FEATURES]
    sd = [F.when(width[c] > 0, F.col(f"_sd_{c}") / width[c]).otherwise(0.0) for c in FEATURES]
    return wide.select(stack_rows(len(FEATURES), [("feature", [F.lit(c) for c in FEATURES]), ("mean", mean), ("stddev", sd)]))


def standardised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering input: ``(x - min) / sd`` per feature, nothing centred."""
    v = common.valid_once(spark, data_dir, "reading_id", *FEATURES)
    return range_unit_fit(v, FEATURES).transform(v)


def _group_stats_join(df: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Join per-group statistics back to the rows of each group.

    The statistics have one row per group and are written first. From the
    size of the files Spark chooses a broadcast, or else a shuffle join whose
    hot groups adaptive execution splits.
    """
    small = write_table(stats.withColumnRenamed(key, "_g"), "group-statistics")
    return df.join(small, df[key].eqNullSafe(small["_g"]), "left").drop("_g")


def minmax_scaled_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current readings rescaled to [0, 1] within their own site."""
    v = common.valid_once(spark, data_dir, "reading_id", "site_id", *FEATURES)
    stats = v.groupBy("site_id").agg(*[F.min(c).alias(f"_mn_{c}") for c in FEATURES],
                                     *[F.max(c).alias(f"_mx_{c}") for c in FEATURES])
    j = _group_stats_join(v, stats, "site_id")
    scaled = {c: F.when(F.col(f"_mx_{c}") == F.col(f"_mn_{c}"), F.lit(0.5))
              .otherwise((F.col(c) - F.col(f"_mn_{c}")) / (F.col(f"_mx_{c}") - F.col(f"_mn_{c}")))
              for c in FEATURES}
    return j.select("reading_id", "site_id", *[scaled[c].alias(c) for c in FEATURES])


def centred_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current readings standardised within their curated taxon (null taxon a group).

    ``(x - mean) / stddev`` with the taxon's mean and sample stddev; null
    when the stddev is 0 or undefined.
    """
    v = write_table(with_specimen_taxon(common.valid(spark, data_dir).select("reading_id", "specimen_id", *FEATURES),
                                        common.specimens(spark, data_dir)), "readings-with-taxon")
    stats = v.groupBy("taxon_code").agg(*[F.avg(c).alias(f"_m_{c}") for c in FEATURES],
                                        *[F.stddev_samp(c).alias(f"_s_{c}") for c in FEATURES])
    j = _group_stats_join(v, stats, "taxon_code")
    z = {c: F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")) for c in FEATURES}
    return j.select("reading_id", "taxon_code", *FEATURES, *[z[c].alias(f"z_{c}") for c in FEATURES])


def centred_zscores_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid current reading: its features as z-scores within the taxon."""
    z = centred_zscores(spark, data_dir)
    return z.select("reading_id", "taxon_code", *[F.col(f"z_{c}").alias(c) for c in FEATURES])


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values more than four taxon standard deviations from the taxon mean."""
    z = centred_zscores(spark, data_dir)
    long = z.select("reading_id", "taxon_code", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.col(f"z_{c}").alias("z"))
        for c in FEATURES])).alias("e")).select("reading_id", "taxon_code", "e.*")
    return long.where(F.abs("z") > 4)


def _zscore_drift(spark: SparkSession, data_dir: str, by: list[str]) -> DataFrame:
    """Mean z-score of each feature per ``(by..., month, taxon)``, against the taxon's overall level.

    z is taken against the taxon's overall mean and sample stddev (null
    taxon a group of its own; null z where the stddev is 0 or undefined).
    The mean z of a group is ``(group mean - taxon mean) / taxon stddev``,
    so readings are aggregated per group and per taxon first, and only the
    two small aggregates are joined.
    """
    v = write_table(with_specimen_taxon(
        common.valid(spark, data_dir).select(*by, "specimen_id", "measured_at", *FEATURES),
        common.specimens(spark, data_dir)), "readings-with-taxon")
    stats = v.groupBy("taxon_code").agg(*[F.avg(c).alias(f"_m_{c}") for c in FEATURES],
                                        *[F.stddev_samp(c).alias(f"_s_{c}") for c in FEATURES])
    grouped = v.groupBy(*by, F.trunc(F.to_date("measured_at"), "month").alias("month"), "taxon_code").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"_a_{c}") for c in FEATURES])
    j = _group_stats_join(grouped, stats, "taxon_code")
    z = {c: F.when(F.col(f"_s_{c}") > 0, (F.col(f"_a_{c}") - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
         for c in FEATURES}
    return j.select(*by, "month", "taxon_code", "n", *[z[c].alias(c) for c in FEATURES])


def feature_zscore_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of measurement and curated taxon: the mean z-score of each feature.

    A month whose readings sit persistently above or below their taxon's
    own level points to drift of an instrument or a protocol rather than
    to biology. See :func:`_zscore_drift`.
    """
    return _zscore_drift(spark, data_dir, [])


def instrument_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument, month and curated taxon: the mean z-score of each feature.

    The same measure as :func:`feature_zscore_drift_by_month`, split by the
    device that took the readings (null instrument a group of its own): a
    device drifting on its own stands out against the others in the same
    month, where a protocol change moves them all.
    """
    return _zscore_drift(spark, data_dir, ["instrument"])


def site_drift_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and season: the mean z-score of each feature within the curated taxon.

    Seasonal growth shifts all sites alike, a site's own conditions shift it
    in every season. Seasons are calendar quarters from December on, named by
    their months. Readings without a curated taxon are left out; a mean skips
    null z-scores. Readings are summed per site, season and taxon before they
    meet the taxon's level.
    """
    month = F.month("measured_at")
    season = F.when(month.isin(12, 1, 2), "DJF").when(month < 6, "MAM").when(month < 9, "JJA").otherwise("SON")
    v = write_table(with_specimen_taxon(
        common.valid(spark, data_dir).select("site_id", "specimen_id", season.alias("season"), *FEATURES),
        common.specimens(spark, data_dir)).where("taxon_code is not null").drop("specimen_id"), "readings-with-taxon")
    stats = v.groupBy("taxon_code").agg(*[F.avg(c).alias(f"_m_{c}") for c in FEATURES],
                                        *[F.stddev_samp(c).alias(f"_s_{c}") for c in FEATURES])
    grouped = v.groupBy("site_id", "season", "taxon_code").agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_a_{c}") for c in FEATURES])
    scored = _group_stats_join(grouped, stats, "taxon_code")

    def mean_z(c: str):
        known = F.when(F.col(f"_s_{c}") > 0, F.col("_n"))
        return (F.sum(known * (F.col(f"_a_{c}") - F.col(f"_m_{c}")) / F.col(f"_s_{c}")) / F.sum(known)).alias(c)

    return scored.groupBy("site_id", "season").agg(F.sum("_n").alias("n"), *[mean_z(c) for c in FEATURES])


def specimen_outlier_readings(spark: SparkSession, data_dir: str, k: float = 5.0,
                              min_readings: int = 5) -> DataFrame:
    """Readings far from the other readings of their own specimen.

    For each valid current reading, the squared distance of its four
    features to its specimen's mean point. Within a specimen of at least
    ``min_readings`` readings, a reading is flagged when that distance
    exceeds the specimen's median distance plus ``k`` times the median
    absolute deviation of the distances (medians by rank ``ceil(n/2)``).
    Robust to the outliers themselves, so a mis-attributed or mistyped
    reading stands out even in a specimen with few readings. Measurements
    are decimal, so a distance can sit exactly on the cut-off; it must
    exceed it by more than ``1e-9`` relative, so rounding in the means never
    decides such a reading.

    Specimen means are grouped sums joined back on the specimen id; the
    medians come from :func:`exact_group_quantile`, so a specimen holding a
    large share of the readings is never ranked by a single task.
    """
    v = common.valid(spark, data_dir).select("reading_id", "specimen_id", *FEATURES)
    means = v.groupBy("specimen_id").agg(F.count(F.lit(1)).alias("n_readings"),
                                         *[F.avg(c).alias(f"_m_{c}") for c in FEATURES])
    dist = sum(((F.col(c) - F.col(f"_m_{c}")) ** 2 for c in FEATURES), F.lit(0.0))
    # Written once: the distances feed both medians and the final comparison.
    scored = write_table(v.join(means.where(F.col("n_readings") >= min_readings), "specimen_id")
                         .select("reading_id", "specimen_id", "n_readings", dist.alias("sq_distance")),
                         "specimen_distances")
    med = exact_group_quantile(scored, ["specimen_id"], "sq_distance", 0.5, out="median_sq_distance")
    dev = scored.join(med, "specimen_id").withColumn(
        "_dev", F.abs(F.col("sq_distance") - F.col("median_sq_distance")))
    mad = exact_group_quantile(dev, ["specimen_id"], "_dev", 0.5, out="mad_sq_distance")
    cut = F.col("median_sq_distance") + F.lit(k) * F.col("mad_sq_distance")
    return dev.join(mad, "specimen_id").where(F.col("sq_distance") - cut > F.lit(1e-9) * (F.lit(1.0) + cut)).select(
        "reading_id", "specimen_id", "n_readings", "sq_distance", "median_sq_distance", "mad_sq_distance")


def stratified_sample_by_taxon(spark: SparkSession, data_dir: str,
                               fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """About ``fraction`` of the valid current readings of every curated taxon.

    A reading is kept by a seeded hash of its id, so every taxon, large or
    small, is sampled at the same rate without grouping, and a retried task
    draws the same readings again.
    """
    v = with_specimen_taxon(common.valid(spark, data_dir).select("reading_id", "specimen_id", *FEATURES),
                            common.specimens(spark, data_dir))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("reading_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return v.where(draw < F.lit(fraction)).select("reading_id", "taxon_code", *FEATURES)

