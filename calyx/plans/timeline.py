"""Time-ordered jobs: rolling means, first readings, gaps and top-k per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES, valid_rows
from calyx.operators.profiling import describe
from calyx.operators.readings import with_specimen_taxon
from calyx.operators.sequence import with_previous
from calyx.operators.stored_quantiles import summarise, summary_quantiles
from calyx.plans import common
from calyx.session import write_table


def rolling_site_means(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Trailing ``days``-day mean petal length per site, for each day with readings.

    Readings are first summed per ``(site, day)``; the range window then
    runs over at most one row per day of a site, so the site holding a
    tenth of the rows has no more window rows than any other.
    """
    per_day = common.valid(spark, data_dir).groupBy("site_id", F.to_date("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("petal_length").alias("_s"))
    per_day = per_day.withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("site_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return per_day.select("site_id", "day", F.sum("_n").over(w).cast("bigint").alias("n_30d"),
                          (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("mean_petal_length_30d"))


def largest_petals_per_taxon(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` valid readings with the longest petals in each curated taxon.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per taxon in
    each task before the shuffle, so even a taxon with most of the rows
    sends ``k`` rows per task.
    """
    v = with_specimen_taxon(common.valid(spark, data_dir).select("reading_id", "specimen_id", "petal_length"),
                            common.specimens(spark, data_dir))
    w = Window.partitionBy("taxon_code").orderBy(F.col("petal_length").desc(), F.col("reading_id").asc())
    return v.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("taxon_code", F.col("rank").cast("int"), "reading_id", "petal_length")


def first_reading_per_specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each specimen's earliest current reading (ties to the smallest id) and reading count.

    One aggregation: ``min_by`` over ``(measured_at, reading_id)`` merges in
    the partial aggregate, so a specimen with many readings is not gathered
    in one task.
    """
    cur = common.current(spark, data_dir)
    first = F.min_by(F.struct("reading_id", "measured_at", *FEATURES),
                     F.struct("measured_at", "reading_id"))
    return cur.groupBy("specimen_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("n_readings")).select(
        "specimen_id", "_f.reading_id", "_f.measured_at", *[F.col(f"_f.{c}") for c in FEATURES], "n_readings")


def reading_gap_per_specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since the previous current reading of the same specimen.

    Order is ``(measured_at, reading_id)`` within a specimen. Computed with
    :func:`calyx.operators.sequence.with_previous`, so a specimen with a
    large share of the readings is still split over many tasks.
    """
    cur = common.current(spark, data_dir).select("reading_id", "specimen_id", "measured_at")
    prev = with_previous(cur, "specimen_id", ["measured_at", "reading_id"], ["reading_id", "measured_at"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_measured_at"), F.col("measured_at")) / F.lit(3_600_000_000.0)
    return prev.select("reading_id", "specimen_id", "prev_reading_id", gap.alias("gap_hours"))


def profile_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and feature: the profile of the valid current readings as the store held them when the month ended.

    A record is current from the month it was loaded until a higher revision
    arrives. Records are profiled once per such span of months; a month's
    profile then merges the spans that cover it, of which there are at most
    as many as pairs of months.
    """
    rows = common.readings(spark, data_dir).select("reading_id", "revision", F.trunc(F.to_date("loaded_at"), "month").alias("since"), *FEATURES)
    records = rows.groupBy("reading_id", "revision").agg(F.min("since").alias("since"), *[F.first(c).alias(c) for c in FEATURES])
    higher = Window.partitionBy("reading_id").orderBy(F.desc("revision")).rowsBetween(Window.unboundedPreceding, -1)
    held = records.withColumn("until", F.min("since").over(higher)).where("until is null or until > since")
    spans = write_table(describe(valid_rows(held), FEATURES, by=["since", "until"]), "month-spans")

    months = write_table(rows.select(F.col("since").alias("month")).distinct(), "load-months")
    last = months.agg(F.max("month")).first()[0]
    end = F.coalesce(F.add_months("until", -1), F.lit(last).cast("date"))
    covered = spans.withColumn("month", F.explode(F.sequence("since", end, F.expr("interval 1 month"))))
    whole = Window.partitionBy("month", "feature")
    centred = covered.withColumn("_mean", F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole))
    squares = F.sum(F.coalesce(F.col("stddev") * F.col("stddev") * (F.col("n") - 1), F.lit(0.0)) + F.col("n") * (F.col("mean") - F.col("_mean")) ** 2)
    n = F.sum("n")
    merged = centred.groupBy("month", "feature").agg(n.alias("n"), F.max("_mean").alias("mean"), F.when(n > 1, F.sqrt(F.try_divide(squares, n - 1))).alias("stddev"),
                                                     F.min("min").alias("min"), F.max("max").alias("max"))
    asked = months.select("month", F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    return asked.join(merged, ["month", "feature"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def load_day_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table with one small summary of each feature per load day and site, over valid records of any revision.

    Copies of a record share their load day, so a new day's summaries can be
    appended without touching earlier ones.
    """
    records = valid_rows(common.readings(spark, data_dir)).select("reading_id", "revision", "loaded_at", "site_id", *FEATURES)
    return write_table(summarise(records.dropDuplicates(["reading_id", "revision"]), [F.to_date("loaded_at").alias("load_date"), "site_id"], FEATURES),
                       "load-day-summaries")


def quantiles_from_stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each feature per quarter and site, worked out from the stored summaries alone."""
    quarter = F.trunc("load_date", "quarter").alias("quarter")
    return summary_quantiles(load_day_summaries(spark, data_dir), [quarter, "site_id"], (0.25, 0.5, 0.75))
