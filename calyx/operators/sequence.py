"""The previous row of the same key in a given order, without hot-key tasks.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key in one
task: a key holding a third of the table would be sorted by a single
task. Here the rows are range-partitioned on ``(key, order...)``, so a hot
key is spread over many consecutive partitions, and sorted within each
partition. One Arrow-batched pass then takes each row's predecessor from
the row before it in the partition; no second shuffle is needed, as a
window over the partition runs would require. Only the first run of a
partition can continue a key from an earlier partition: a table of one
row per partition (its first key and last row) finds those predecessors,
and is broadcast back with a bound equal to the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from calyx.session import write_table


def _shifter(key: str, carry: Sequence[str], prefix: str):
    """The per-partition pass, built as a closure so executors need no copy of this package."""
    carry = list(carry)

    def shift(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        last = None  # the previous row of this partition, as a one-row batch
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue

            def before(name):
                col = batch.column(name)
                head = last.column(name) if last is not None else pa.nulls(1, col.type)
                return pa.concat_arrays([head, col.slice(0, n - 1)])

            k, pk = batch.column(key), before(key)
            both_null = pc.and_(pc.is_null(k), pc.is_null(pk))
            same = pc.if_else(pc.or_(pc.is_null(k), pc.is_null(pk)), both_null, pc.equal(k, pk))
            if last is None:
                # The partition's first row has no row before it.
                same = pc.and_(same, pa.array([False] + [True] * (n - 1)))
            prev = [pc.if_else(same, before(c), pa.scalar(None, batch.column(c).type)) for c in carry]
            last = batch.slice(n - 1, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *prev, pc.invert(same)],
                names=[*batch.schema.names, *[f"{prefix}{c}" for c in carry], "_head"])

    return shift


def with_previous(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                  partitions: int | None = None, prefix: str = "prev_") -> DataFrame:
    """Append ``prefix + c`` for each ``c`` in ``carry``: its value in the previous row of the key.

    The first row of a key gets nulls; a null key is a key of its own.
    ``order`` must make rows of a key unique (add a tie-breaking id column).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    carry = list(carry)
    ranged = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order).withColumn("_pid", F.spark_partition_id())
    fields = df.schema.fields + [StructField(f"{prefix}{c}", df.schema[c].dataType, True) for c in carry]
    schema = StructType(fields[:len(df.columns)] + [StructField("_pid", IntegerType(), True)]
                        + fields[len(df.columns):] + [StructField("_head", BooleanType(), True)])
    # Written once, so that the partition bounds come from the very partitions that the rows went through.
    local = write_table(ranged.select(*df.columns, "_pid").mapInArrow(_shifter(key, carry, prefix), schema), "previous-rows")

    # One row per non-empty partition: its first key and its last row.
    position = F.struct(F.col(key), *[F.col(c) for c in order])
    bounds = local.groupBy("_pid").agg(
        F.min_by(F.col(key), position).alias("_first"),
        F.max_by(F.struct(F.col(key).alias("_k"), *[F.col(c).alias(f"_v{i}") for i, c in enumerate(carry)]),
                 position).alias("_last"))
    before = bounds.select("_pid", "_first", F.lag("_last").over(Window.orderBy("_pid")).alias("_b"))
    continued = before.where(F.col("_b").isNotNull() & F.col("_b._k").eqNullSafe(F.col("_first"))).select(
        F.col("_pid").alias("_fp"), F.col("_first").alias("_fk"),
        *[F.col(f"_b._v{i}").alias(f"_f{i}") for i in range(len(carry))])
    # At most one row per partition, so the broadcast is bounded by the partition count.
    joined = local.join(F.broadcast(continued), local["_pid"] == continued["_fp"], "left")
    fixed = F.col("_head") & F.col("_fp").isNotNull() & F.col(key).eqNullSafe(F.col("_fk"))
    return joined.select(*df.columns, *[
        F.when(fixed, F.col(f"_f{i}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
        for i, c in enumerate(carry)])
