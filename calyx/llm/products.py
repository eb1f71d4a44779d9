"""Exact search for the largest inner products of integer vectors, by bounds from coarse to fine.

Each vector is cut into equal segments, and each segment has a mean and a
deviation. Two segments are at least as far apart as their means and their
deviations are; so these statistics bound the distance of two vectors from
below and, with the vectors' own lengths, their inner product from above. A
query first reads the statistics of a few long segments of all candidates.
Those that can't reach the k-th best product found so far are dropped, the
rest are looked at again in segments half as long, and so on. What survives
the shortest segments is multiplied out.

All queries meet all candidates, in blocks of ``BLOCK`` of each, so that no
task holds more. Products are integers and exact; vectors whose products
might not fit 64 bits are refused. Equal products are ordered by the smaller
id. A row is no candidate of its own. Vectors that are null or empty, hold null components, or have no id
take no part; vectors only meet others as long as they are. Repeated rows
count once. Fewer candidates than asked for are all returned, and an empty
table gives an empty result. Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calyx.sources.tables import read_table

#: Candidates, and queries, that one task compares at once.
BLOCK = 16_384
#: Segments a vector is cut into at the coarsest level; each next level has twice as many.
COARSEST = 4
#: Share of a bound that rounding may take away.
ROUNDING = 1e-9


def segment_statistics(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Means and deviations of the segments of each vector, scaled so that their products add up to a bound.

    From coarse to fine, while segments have more than two components. The
    last segment may be padded with zeros, which change no product.
    """
    rows, size = vectors.shape
    segments = COARSEST
    while 2 * segments < size:
        width = -(-size // segments)
        padded = np.zeros((rows, width * segments))
        padded[:, :size] = vectors
        cut = padded.reshape(rows, segments, width)
        mean = cut.mean(axis=2)
        deviation = np.sqrt(np.square(cut - mean[:, :, None]).sum(axis=2))
        yield np.concatenate([mean * np.sqrt(width), deviation], axis=1)
        segments *= 2


def _products(vectors: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products; in floating point only where that is exact."""
    return (vectors.astype(np.float64, copy=False) @ query.astype(np.float64)).astype(np.int64) if exact else vectors @ query


def largest_products(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``query_id, vec_id, score`` of the ``k`` largest products of each query, at least."""
    levels, asked = list(segment_statistics(vectors)), list(segment_statistics(queries))
    size = vectors.shape[1]
    reach = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * size
    if reach >= 2**63:
        raise OverflowError("inner products may not fit 64 bits")
    exact = reach < 2**53
    slack = ROUNDING * reach
    plain = vectors.astype(np.float64) if exact else vectors
    out = []
    for row, (query_id, query) in enumerate(zip(query_ids, queries)):
        left = np.flatnonzero(ids != query_id)
        least = None
        for level, own in zip(levels, asked):
            bound = (level if left.size == ids.size else level[left]) @ own[row]
            if least is None and left.size > k:  # the most promising ones set the mark
                first = left[np.argpartition(bound, bound.size - k)[-k:]]
                least = _products(plain[first], query, exact).min()
            if least is not None:
                left = left[bound + slack >= least]
        score = _products(plain[left], query, exact)
        if score.size > k:
            near = score >= np.partition(score, score.size - k)[score.size - k]
            left, score = left[near], score[near]
        best = np.lexsort((ids[left], -score))[:k]
        out += zip([int(query_id)] * best.size, ids[left[best]].tolist(), score[best].tolist())
    return out


def _search(table: pa.Table, k: int) -> pa.Table:
    ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy(zero_copy_only=False).astype(bool)
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(ids.size, -1)
    found = largest_products(ids[~asks], vectors[~asks], ids[asks], vectors[asks], k)
    query, vector, score = zip(*found) if found else ((), (), ())
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vector, pa.int64()), "score": pa.array(score, pa.int64())})


def exact_top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products of each query row of ``vec_id, vector``.

    ``vector`` holds integers. Two numbers reach the driver: how many queries and candidates there are.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    rows = (vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(usable).withColumn("length", F.size("vector")))
    n, n_asks = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, ask_parts = -(-n // BLOCK) or 1, -(-n_asks // BLOCK) or 1

    def dealt(into: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    told = ["vec_id", "vector", "length"]
    candidates = rows.select(*told, F.lit(False).alias("asks"), dealt(parts).alias("part"), each(ask_parts).alias("ask_part"))
    queries = rows.where("asks").select(*told, "asks", each(parts).alias("part"), dealt(ask_parts).alias("ask_part"))
    found = (candidates.union(queries).groupBy("length", "part", "ask_part")
             .applyInArrow(lambda table: _search(table, k), "query_id long, vec_id long, score long").distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, with components in whole 256ths."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * 256)))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return exact_top_products(vectors, F.col("vec_id") % 50 == 0)
