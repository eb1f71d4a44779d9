"""Jobs that correct measurements and keep a record of what they changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES, is_ok_value, valid_rows
from calyx.operators.imputation import fit_gap_filler
from calyx.operators.quantiles import exact_quantiles
from calyx.operators.readings import with_specimen_taxon
from calyx.plans import common
from calyx.session import fresh_path, write_table

#: A value this many times its taxon's median was typed in millimetres.
SLIP = 5.0


def taxon_medians(rows: DataFrame) -> DataFrame:
    """One row per taxon group (null a group) with the median of each feature in ``_median_<feature>``."""
    return (exact_quantiles(rows, FEATURES, [0.5], ["taxon_code"]).groupBy(F.col("taxon_code").alias("_taxon"))
            .agg(*[F.max(F.when(F.col("feature") == c, F.col("value"))).alias(f"_median_{c}") for c in FEATURES]))


def _slipped(c: str) -> Column:
    return F.coalesce(F.col(c) >= SLIP * F.col(f"_median_{c}"), F.lit(False))


def repaired_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Valid current readings with unit slips corrected, and the log of corrections, as tables in one folder.

    ``readings`` has label, taxon and the corrected features, with
    ``n_repaired``. ``corrections`` has a row ``reading_id, feature,
    old_value, new_value`` for each changed value: putting the old values
    back gives the delivered readings.
    """
    folder = fresh_path(spark, "results", "unit-slip-repair")
    rows = write_table(with_specimen_taxon(common.valid(spark, data_dir).select("reading_id", "specimen_id", "label", *FEATURES),
                                           common.specimens(spark, data_dir)), "readings-with-taxon")
    medians = write_table(taxon_medians(rows), "taxon-medians")  # written, so that Spark knows how small it is
    judged = rows.join(medians, F.col("taxon_code").eqNullSafe(F.col("_taxon")), "left")
    slipped = {c: _slipped(c) for c in FEATURES}
    checked = judged.select("reading_id", "label", "taxon_code", *[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("old_value"), F.when(slipped[c], F.col(c) / 10).otherwise(F.col(c)).alias("new_value"),
                 slipped[c].alias("changed")).alias(c) for c in FEATURES])
    changes = F.filter(F.array(*FEATURES), lambda x: x["changed"])
    corrections = checked.select("reading_id", F.explode(changes).alias("at")).select("reading_id", "at.feature", "at.old_value", "at.new_value")
    readings = checked.select("reading_id", "label", "taxon_code", *[F.col(f"{c}.new_value").alias(c) for c in FEATURES], F.size(changes).alias("n_repaired"))
    return {"readings": write_table(readings, "readings", folder=folder), "corrections": write_table(corrections, "corrections", folder=folder)}


def unit_slip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current readings with lengths typed in millimetres brought back to centimetres."""
    return repaired_tables(spark, data_dir)["readings"].select("reading_id", *FEATURES, "n_repaired")


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings with missing lengths filled from the measured ones, so that they need not be dropped.

    A length that is null, NaN, zero or below is a gap; readings with
    nothing but gaps are left out. Unit slips are corrected first, in
    incomplete readings too. Each gap gets the least-squares linear function
    of all that its reading has measured, learned from complete readings.
    """
    some = F.greatest(*[is_ok_value(c) for c in FEATURES])
    rows = write_table(with_specimen_taxon(common.current(spark, data_dir).where(some).select("reading_id", "specimen_id", *FEATURES),
                                           common.specimens(spark, data_dir)), "measured-readings")
    medians = write_table(taxon_medians(valid_rows(rows)), "taxon-medians")
    judged = rows.join(medians, F.col("taxon_code").eqNullSafe(F.col("_taxon")), "left")
    corrected = write_table(judged.select("reading_id", *[F.when(_slipped(c), F.col(c) / 10).otherwise(F.col(c)).alias(c) for c in FEATURES]),
                            "corrected-readings")
    return fit_gap_filler(valid_rows(corrected), FEATURES).fill(corrected)
