"""From delivered measurement records to current, valid readings.

Deliveries repeat: a record ``(reading_id, revision)`` can arrive several
times (identical copies), and a reading can be corrected by a later
revision. The *current* reading is the highest revision of each
``reading_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES, all_ok, is_ok_value


#: Rows that a task groups or keeps in memory at a time.
TASK_ROWS = 250_000


def current_readings(readings: DataFrame, key: str = "reading_id",
                     version: str = "revision") -> DataFrame:
    """One row per ``key``: the row with the highest ``version``.

    Planned as ``row_number() = 1`` over ``key``: Spark adds a partial
    group limit before the shuffle, so copies and superseded revisions are
    dropped map-side and only about one row per key crosses the network.
    The result comes out hash-partitioned and sorted by ``key``. Running it
    again on its own output changes nothing.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return readings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dealt_by(readings: DataFrame, key: str) -> DataFrame:
    """The rows dealt to tasks by ``key``, about ``TASK_ROWS`` to each.

    Groups in memory take many times the room of their shuffled rows, so the
    number of tasks follows the number of rows, not their size. Counting rows
    of a stored table only reads the ends of its files.
    """
    parts = readings.count() // TASK_ROWS + 1
    return readings.repartition(parts, key) if parts > 1 else readings.repartition(key)


def in_even_tasks(df: DataFrame) -> DataFrame:
    """The rows of a stored table dealt evenly for a fit that keeps them in memory, about ``TASK_ROWS`` to a task at most.

    Spark deals files by their size on disk, and rows with few different
    values take many times that in memory. Few rows stay where they are.
    """
    parts = max(1, -(-df.count() // TASK_ROWS))
    if parts == 1:
        return df
    # In turn by each row's number: repartition(parts) would sort all rows first.
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")
    return df.withColumn("_turn", turn).repartitionById(parts, "_turn").drop("_turn")


def quarantine_reason(cols=FEATURES) -> tuple:
    """``(reason, n_bad)`` columns for readings that fail validation.

    reason is ``null_feature`` if any feature is null, else ``nan_feature``
    if any is NaN, else ``nonpositive_feature``; n_bad counts the features
    failing any test. Both are null for a valid reading.
    """
    any_null = F.greatest(*[F.col(c).isNull() for c in cols])
    any_nan = F.greatest(*[F.coalesce(F.isnan(F.col(c)), F.lit(False)) for c in cols])
    n_bad = sum((~is_ok_value(c)).cast("int") for c in cols)
    reason = (F.when(all_ok(cols), F.lit(None).cast("string"))
              .when(any_null, "null_feature")
              .when(any_nan, "nan_feature")
              .otherwise("nonpositive_feature"))
    return reason, F.when(all_ok(cols), F.lit(None).cast("int")).otherwise(n_bad.cast("int"))


def with_specimen_taxon(df: DataFrame, specimens: DataFrame, out: str = "taxon_code") -> DataFrame:
    """Attach the curated taxon of each row's specimen (null when unknown).

    A left join on ``specimen_id``; specimens grow with the data, so the
    planner chooses the strategy and adaptive execution splits a hot
    specimen.
    """
    s = specimens.select(F.col("specimen_id").alias("_sid"), F.col("taxon_code").alias(out))
    return df.join(s, df["specimen_id"] == s["_sid"], "left").drop("_sid")
