"""Approximate nearest neighbours by cosine, from windows on several shifted Hilbert curves.

Each ordering projects the vectors onto a few random directions, shifts the
grid and numbers its cells along a Hilbert curve. The curve is cut into
blocks with about as many vectors each; a query is compared with the blocks
around its own. The finds of all orderings are merged and ranked by their
exact cosine.

``share`` is the part of the curve that a query sees. Clustered vectors need
little of it. Vectors that point in all directions alike have no order that a
curve could keep, and need most of it. The share is the same for every size of
table. Only a query whose windows hold fewer candidates than asked for is
compared with all rows.

Vectors that are null, zero or hold null or non-finite components take no
part. Equal scores are ordered by the smaller id. Copies of a vector are
spread along the curve by a hash of their id. Rows that repeat an id count
once. Fewer candidates than asked for are all returned; an empty table has no
neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calyx.session import write_table
from calyx.sources.tables import read_table

AXES = 4
BITS = 8
BLOCKS = 32
#: Vectors, and queries, that one task compares at once.
CHUNK = 8192


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each grid cell (a row of integers below ``2**bits``) along a Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrorings of the larger cubes
        below = (1 << level) - 1
        for axis in range(axes):
            upper = (x[axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = key << 1 | (x[axis] >> level) & 1
    return key


def curve_keys(vectors: np.ndarray, ordering: int, seed: int = 5) -> np.ndarray:
    """Keys of unit vectors on one of the shifted curves."""
    rng = np.random.default_rng((seed, ordering, vectors.shape[1]))
    directions = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(AXES, vectors.shape[1]))))[0]
    spread = 3 / np.sqrt(vectors.shape[1])
    place = (vectors @ directions / spread + 1) / 2 + rng.uniform(-0.1, 0.1, directions.shape[1])
    return hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = pa.chunked_array([column]) if isinstance(column, pa.Array) else column
    return flat.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; the largest component is divided out first, so no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _nearest(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest candidates in a group for each query in it."""
    ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy(zero_copy_only=False).astype(bool)
    order = np.lexsort((ids, asks))
    unit = _unit(_matrix(table.column("vector"), ids.size))[order]
    n = int((~asks).sum())
    ids, unit, queries, query_ids = ids[order][:n], unit[:n], unit[n:], ids[order][n:]
    out: list[tuple[int, int, float]] = []
    for at in range(0, len(queries), 256) if n else ():
        scores = queries[at:at + 256] @ unit.T
        scores[query_ids[at:at + 256, None] == ids] = -2
        for query, vector, row in zip(query_ids[at:at + 256], queries[at:at + 256], scores):
            near = np.flatnonzero(row >= (np.partition(row, n - k)[n - k] if n > k else -1.5) - 1e-12)
            near = near[row[near] > -1.5]
            exact = (unit[near] * vector).sum(axis=1)  # the same sum wherever a vector lies
            best = np.argsort(-exact, kind="stable")[:k]
            out += zip([query] * best.size, ids[near[best]], exact[best])
    query, found, score = zip(*out) if out else ((), (), ())
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})


def _found_in_windows(cut: DataFrame, k: int, share: float) -> DataFrame:
    """The ``k`` nearest candidates in each block of a query's window, which is ``share`` of its curve."""
    seen = min(BLOCKS, math.ceil(share * BLOCKS))
    first = F.greatest(F.lit(0), F.least(F.col("block") - seen // 2, F.lit(BLOCKS - seen)))
    parts, ask_parts = (F.ceil(n / CHUNK).cast("int") for n in (F.col("n") / BLOCKS, F.col("n_asks")))

    def spread(parts: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(1)), parts).cast("int")

    told = ["curve", "vec_id", "vector"]
    candidates = (cut.where("n_asks > 0").select(*told, F.lit(False).alias("asks"), "block", spread(parts).alias("part"),
                                                 F.explode(F.sequence(F.lit(0), ask_parts - 1)).alias("ask_part")))
    queries = (cut.where("asks").select(*told, F.lit(True).alias("asks"), F.explode(F.sequence(first, first + seen - 1)).alias("block"),
                                        parts.alias("parts"), spread(ask_parts).alias("ask_part"))
               .select(*told, "asks", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "ask_part"))
    return (candidates.union(queries).groupBy("curve", "block", "part", "ask_part")
            .applyInArrow(lambda table: _nearest(table, k), "query_id long, vec_id long, score double").distinct())


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, orderings: int = 4, share: float = 0.6) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows of ``vec_id, vector`` to each query row."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks")).where(usable)

    def number(batches):
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                unit = _unit(_matrix(part.column("vector"), part.num_rows))
                for ordering in range(orderings):
                    names = ["vec_id", "vector", "asks", "curve", "key"]
                    curve = np.full(part.num_rows, length * orderings + ordering, np.int64)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(curve), pa.array(curve_keys(unit, ordering))], names=names)

    place = F.col("key") * (1 << 20) + F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20))
    keyed = write_table(rows.mapInArrow(number, "vec_id long, vector array<double>, asks boolean, curve long, key long")
                        .withColumn("key", place), "curves")
    steps = [i / BLOCKS for i in range(1, BLOCKS)]
    curves = keyed.groupBy("curve").agg(F.percentile_approx("key", steps, 10_000).alias("cuts"), F.count("*").alias("n"),
                                        F.count_if("asks").alias("n_asks"))
    cut = keyed.join(curves, "curve").withColumn("block", F.size(F.filter("cuts", lambda c: c < F.col("key"))))
    found = write_table(_found_in_windows(cut, k, share), "neighbours")
    enough = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= k)
    few = write_table(rows.where("asks").select("vec_id").distinct().join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"), "few-neighbours")
    if not few.isEmpty():
        short = few.select("vec_id", F.lit(True).alias("short"))
        again = cut.join(short, "vec_id", "left").withColumn("asks", F.col("asks") & F.coalesce("short", F.lit(False)))
        found = found.union(_found_in_windows(again, k, 1.0)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
