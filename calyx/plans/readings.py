"""Jobs on delivered records: dedup, quarantine, counts and delivery quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES, all_ok, is_ok_value, stack_rows
from calyx.operators.readings import current_readings, dealt_by, quarantine_reason
from calyx.plans import common
from calyx.session import fresh_path, write_table

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def current_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per reading (highest revision), written keyed by reading_id."""
    return write_table(common.current(spark, data_dir), "current_readings", sort_by=["reading_id"])


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split current readings into a clean table and a quarantine with the reason.

    Both tables lie in one folder: ``clean`` has the columns of the
    deliveries, ``quarantine`` those and ``reason`` and ``n_bad``. The
    quarantine (reading_id, revision, reason, n_bad) is returned.
    """
    reason, n_bad = quarantine_reason(FEATURES)
    folder = fresh_path(spark, "results", "checked-readings")
    current = write_table(common.current(spark, data_dir), "current-readings")
    write_table(current.where(all_ok(FEATURES)), "clean", folder=folder)
    failed = current.where(~all_ok(FEATURES)).withColumns({"reason": reason, "n_bad": n_bad})
    return write_table(failed, "quarantine", folder=folder).select("reading_id", "revision", "reason", "n_bad")


def reading_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` current readings with the smallest reading_id, every column.

    The ids are found from their column alone, so only the rows of ``n``
    readings are read in full width, deduplicated and sorted.
    """
    rows = common.readings(spark, data_dir)
    first = rows.select(F.col("reading_id").alias("_first")).distinct().orderBy("_first").limit(n)
    shown = rows.join(F.broadcast(first), rows["reading_id"].eqNullSafe(first["_first"]), "left_semi")
    return current_readings(shown).orderBy("reading_id").limit(n)


def reading_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered, distinct records, distinct readings and valid current readings.

    One shuffle by reading_id serves both steps: rows are counted per record,
    then records per reading, with the validity of the highest revision.
    """
    per_record = (dealt_by(common.readings(spark, data_dir).select("reading_id", "revision", all_ok(FEATURES).cast("int").alias("ok")), "reading_id")
                  .groupBy("reading_id", "revision")
                  .agg(F.count(F.lit(1)).alias("rows"), F.max("ok").alias("ok")))
    per_reading = per_record.groupBy("reading_id").agg(
        F.sum("rows").alias("rows"), F.count("revision").alias("records"), F.max_by("ok", "revision").alias("ok"))
    return per_reading.agg(
        F.sum("rows").cast("bigint").alias("n_rows"), F.sum("records").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_readings"), F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("n_valid"))


def label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per label exactly as typed (null is one group)."""
    return common.readings(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records ``(reading_id, revision)`` delivered more than once, with their copies."""
    return common.readings(spark, data_dir).groupBy("reading_id", "revision") \
        .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For corrected readings: revisions, the last one, and which features it changed.

    A feature changed when its value in the highest revision differs from
    the lowest one; two nulls or two NaN are equal. Copies of a record are
    identical, so any copy stands for it. One shuffle by reading_id serves
    both the records and the readings.
    """
    records = (dealt_by(common.readings(spark, data_dir).select("reading_id", "revision", *FEATURES), "reading_id")
               .groupBy("reading_id", "revision").agg(*[F.first(c).alias(c) for c in FEATURES]))
    agg = records.groupBy("reading_id").agg(
        F.count("revision").alias("revisions"), F.max("revision").alias("last_revision"),
        *[F.max_by(c, "revision").alias(f"_hi_{c}") for c in FEATURES],
        *[F.min_by(c, "revision").alias(f"_lo_{c}") for c in FEATURES])
    changed = {c: ~F.col(f"_hi_{c}").eqNullSafe(F.col(f"_lo_{c}")) for c in FEATURES}
    return agg.where(F.col("revisions") > 1).select(
        "reading_id", F.col("revisions").cast("int").alias("revisions"), "last_revision",
        *[changed[c].alias(f"changed_{c}") for c in FEATURES],
        sum(changed[c].cast("int") for c in FEATURES).cast("int").alias("n_changed"))


def delay_micros():
    return F.timestamp_diff("MICROSECOND", F.col("measured_at"), F.col("loaded_at"))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of measurement: rows, rows loaded over 24 hours late, largest delay."""
    rows = common.readings(spark, data_dir).select(
        F.trunc(F.to_date("measured_at"), "month").alias("month"), delay_micros().alias("_d"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("_d") > DAY_MICROS, 1)).alias("n_late"),
        (F.max("_d") / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"))


def daily_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows, distinct records, re-delivered copies and revision rows.

    Rows are first counted per ``(day, reading_id, revision)`` (partial
    aggregation drops copies before the shuffle), then per day.
    """
    per_record = common.readings(spark, data_dir).groupBy(
        F.to_date("loaded_at").alias("load_date"), "reading_id", "revision").agg(
        F.count(F.lit(1)).alias("_c"))
    return per_record.groupBy("load_date").agg(
        F.sum("_c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.sum(F.when(F.col("revision") > 1, F.col("_c")).otherwise(0)).cast("bigint").alias("n_revisions"))


def feature_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, over all delivered rows: missing, NaN, non-positive and usable counts."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in FEATURES:
        x = F.col(c)
        aggs += [F.count(F.when(x.isNull(), 1)).alias(f"_null_{c}"),
                 F.count(F.when(F.isnan(x), 1)).alias(f"_nan_{c}"),
                 F.count(F.when(x.isNotNull() & ~F.isnan(x) & (x <= 0), 1)).alias(f"_np_{c}"),
                 F.count(F.when(is_ok_value(c), 1)).alias(f"_ok_{c}")]
    wide = common.readings(spark, data_dir).agg(*aggs)
    fields = [("feature", [F.lit(c) for c in FEATURES]),
              ("n_rows", [F.col("_rows") for _ in FEATURES]),
              ("n_null", [F.col(f"_null_{c}") for c in FEATURES]),
              ("n_nan", [F.col(f"_nan_{c}") for c in FEATURES]),
              ("n_nonpositive", [F.col(f"_np_{c}") for c in FEATURES]),
              ("n_ok", [F.col(f"_ok_{c}") for c in FEATURES])]
    return wide.select(stack_rows(len(FEATURES), fields))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings with no specimen, a site that disagrees with it, or no site."""
    cur = common.current(spark, data_dir).select("reading_id", "specimen_id", "site_id")
    spec = common.specimens(spark, data_dir).select(F.col("specimen_id").alias("_sid"),
                                                    F.col("site_id").alias("_spec_site"))
    site = common.sites(spark, data_dir).select(F.col("site_id").alias("_site"))
    j = cur.join(spec, cur["specimen_id"] == spec["_sid"], "left") \
        .join(site, cur["site_id"] == site["_site"], "left")
    reason = (F.when(F.col("_sid").isNull(), "no_specimen")
              .when(~F.col("_spec_site").eqNullSafe(F.col("site_id")), "site_mismatch")
              .when(F.col("_site").isNull(), "no_site"))
    return j.select("reading_id", "specimen_id", "site_id", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def readings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current reading with specimen, site and taxon details, written as a table."""
    cur = common.current(spark, data_dir).select("reading_id", "specimen_id", "site_id")
    spec = common.specimens(spark, data_dir).select(
        F.col("specimen_id").alias("_sid"), "accession", "taxon_code", "collector")
    site = common.sites(spark, data_dir).select(F.col("site_id").alias("_site"), "site_name", "region_code")
    tax = common.taxa(spark, data_dir).select(F.col("taxon_code").alias("_tc"), "common_name")
    j = (cur.join(spec, cur["specimen_id"] == spec["_sid"], "left")
         .join(site, cur["site_id"] == site["_site"], "left")
         .join(tax, F.col("taxon_code") == tax["_tc"], "left"))
    out = j.select("reading_id", "specimen_id", "accession", "taxon_code", "common_name", "collector",
                   "site_id", "site_name", "region_code")
    return write_table(out, "readings_enriched")
