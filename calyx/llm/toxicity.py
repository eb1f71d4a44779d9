"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Only positive labels are certain: text without one may still be toxic. The
classifier is a linear model over hashed lower-case words, trained with the
non-negative positive-unlabelled risk: the loss that unlabelled text takes as
clean, less the share that toxic texts among it account for (the class prior
times the positives' loss), is kept from going below zero.

A text without words scores the model's value for no evidence. With no
confirmed toxic text every score is 0. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.llm.words import Words, map_texts, mix, slices
from calyx.session import write_table
from calyx.sources.tables import read_table

BUCKET_BITS = 18


#: Lengths in bytes of the word beginnings that count beside the whole word, so that inflected forms share evidence.
BEGINNINGS = (4, 5, 6, 7)
PER_WORD = len(BEGINNINGS) + 1


def _buckets(words: Words) -> np.ndarray:
    """Feature buckets of each word: the word itself, then its beginnings."""
    head = np.zeros(words.starts.size, np.uint64)
    features = [words.hashes()]
    for at in range(max(BEGINNINGS)):
        place = words.starts + at
        inside = place < words.ends
        byte = words.data[np.where(inside, place, 0)] if words.data.size else np.zeros(0, np.uint8)
        head |= np.where(inside, byte, 0).astype(np.uint64) << np.uint64(8 * at)
        if at + 1 in BEGINNINGS:
            features.append(mix(head + np.uint64(at + 1 << 60)))
    return (np.stack(features, axis=1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word bucket and the margin of a text without evidence."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Score of each whole text, from 0 to 1."""
        words = Words(column, lower=True)
        total = np.concatenate([[0.0], np.cumsum(self.weights[_buckets(words)].sum(axis=1))])
        return _sigmoid((total[words.first[1:]] - total[words.first[:-1]]) * _damp(words.counts) + self.bias)


def _damp(counts: np.ndarray) -> np.ndarray:
    """Scale of a text's summed evidence: long texts gather more chance matches."""
    return 1 / np.sqrt(np.maximum(counts, 1) + 50.0) * 10


def telling_features(in_toxic: np.ndarray, in_any: np.ndarray, n_toxic: int, n_any: int, prior: float, lift: float = 1.5,
                     errors: float = 2.6) -> np.ndarray:
    """Buckets that are surely found more often in toxic texts than chance explains.

    The purity of a bucket is the share of toxic texts among all that have it. Its lower confidence bound (Wilson's, so many
    standard ``errors`` down) has to reach ``lift`` times the prior, or one half if that is less. So a few texts are enough
    for a bucket that hardly occurs elsewhere.
    """
    n = np.maximum(in_toxic + in_any, 1)
    part, square = in_toxic / n, errors**2
    low = (part + square / (2 * n) - errors * np.sqrt(part * (1 - part) / n + square / (4 * n**2))) / (1 + square / n)
    purity = prior * low / (1 - low) * n_any / max(n_toxic, 1)
    return (in_toxic > 1) & (purity >= min(lift * prior, 0.5))


def train_pu(codes: list[np.ndarray], n_words: np.ndarray, known: np.ndarray, prior: float, steps: int = 150,
             strength: float = 1e-4, rate: float = 0.05) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk with Adam steps over all texts.

    ``codes`` are the feature buckets of each text, ``known`` marks the confirmed toxic ones.
    """
    size = np.array([c.size for c in codes], np.int64)
    row = np.repeat(np.arange(size.size), size)
    used, code = np.unique(np.concatenate(codes), return_inverse=True)
    value = _damp(n_words)[row]
    n_p, n_u = max(known.sum(), 1), max((~known).sum(), 1)
    w, b = np.zeros(used.size), -2.0
    first, second = np.zeros(used.size + 1), np.zeros(used.size + 1)
    for step in range(1, steps + 1):
        p = _sigmoid(np.bincount(row, w[code] * value, size.size) + b)
        clean_loss = -np.log(np.maximum(1 - p, 1e-12))
        negative = clean_loss[~known].sum() / n_u - prior * clean_loss[known].sum() / n_p
        as_clean = np.where(known, -prior * p / n_p, p / n_u)
        slope = np.where(known, -prior * (1 - p) / n_p, 0.0) + as_clean if negative >= 0 else -as_clean
        grad = np.append(np.bincount(code, slope[row] * value, used.size) + strength * w, slope.sum())
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights = np.zeros(1 << BUCKET_BITS)
    weights[used] = w
    return ToxicityModel(weights, float(b))


def _sample(docs: DataFrame, labels: DataFrame, max_positive: int, max_unlabelled: int) -> tuple[DataFrame, float | None]:
    """``doc_id, known`` of the texts to learn from, and the share of toxic ones where they come from.

    If there are too many toxic texts, the languages with the most are thinned and rare ones keep all of theirs. Unlabelled
    texts and the share are thinned alike, so that the common words of a rare language do not pass for toxic.
    """
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    ids = docs.select("doc_id", lang.alias("lang"))
    pick = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) + 1) / (1 << 40)
    known = write_table(labels.join(ids, "doc_id").where("toxic in (0, 1)").groupBy("doc_id")
                        .agg(F.max("toxic").alias("toxic"), F.min("lang").alias("lang")), "toxicity-labels")
    sizes = known.groupBy("lang").agg(F.greatest(F.sum("toxic"), F.lit(1)).alias("n"))
    toxic = (known.where("toxic = 1").join(F.broadcast(sizes), "lang").select("doc_id", (pick * F.col("n")).alias("turn"))
             .orderBy("turn", "doc_id").limit(max_positive))
    n_toxic, last = toxic.agg(F.count("*"), F.max("turn")).first()
    reach = F.lit(last if n_toxic == max_positive else float("inf"))
    shares = F.broadcast(sizes.select("lang", F.least(F.lit(1.0), reach / F.col("n")).alias("share")))
    prior = known.join(shares, "lang").agg(F.sum(F.col("toxic") * F.col("share")) / F.sum("share")).first()[0]
    other = (ids.join(shares, "lang", "left").select("doc_id", (pick / F.coalesce("share", F.lit(1.0))).alias("turn"))
             .orderBy("turn", "doc_id").limit(max_unlabelled))
    return toxic.select("doc_id", F.lit(True).alias("known")).union(other.select("doc_id", F.lit(False).alias("known"))), prior


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_positive: int = 3000, max_unlabelled: int = 6000) -> ToxicityModel:
    """Learn from a bounded sample of ``doc_id, text``: confirmed toxic rows, and others as unlabelled text.

    Rows are picked by a hash of their id, so reruns learn the same; with a
    column ``lang``, rare languages keep their toxic rows. The class prior is
    the share of toxic rows among the labelled ones. Features are counted in
    Spark; the driver only gets the counts and where telling features occur.
    """
    chosen, prior = _sample(docs, labels, max_positive, max_unlabelled)
    if not prior:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), -30.0)
    sample = write_table(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")

    def occurrences(batch: pa.RecordBatch) -> dict[str, object]:
        words = Words(batch.column("text"), lower=True)
        code, toxic = _buckets(words), batch.column("known").to_numpy(zero_copy_only=False)
        both = np.unique(np.repeat(np.arange(toxic.size), words.counts * PER_WORD) << BUCKET_BITS | code.ravel())
        bucket, positive = both & ((1 << BUCKET_BITS) - 1), toxic[both >> BUCKET_BITS]
        here = np.unique(bucket)
        return {"bucket": here, "in_toxic": np.bincount(bucket[positive], minlength=1 << BUCKET_BITS)[here],
                "in_any": np.bincount(bucket[~positive], minlength=1 << BUCKET_BITS)[here]}

    counts = (map_texts(sample, occurrences, "bucket long, in_toxic long, in_any long", keep=("known",))
              .groupBy("bucket").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_any").alias("in_any")).where("in_toxic > 1").toArrow())
    bucket, in_toxic, in_any = (counts.column(c).to_numpy() for c in ("bucket", "in_toxic", "in_any"))
    size = sample.agg(F.count_if("known"), F.count_if(~F.col("known"))).first()
    telling = np.zeros(1 << BUCKET_BITS, bool)
    telling[bucket[telling_features(in_toxic, in_any, *size, prior)]] = True

    def features(batch: pa.RecordBatch) -> dict[str, object]:
        words = Words(batch.column("text"), lower=True)
        code = _buckets(words)
        codes = [(c := code[a:b].ravel())[telling[c]].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
        return {"doc_id": batch.column("doc_id"), "known": batch.column("known"), "n_words": words.counts.astype(np.int64),
                "codes": pa.array(codes, pa.binary())}

    rows = map_texts(sample, features, "doc_id long, known boolean, n_words long, codes binary", keep=("doc_id", "known")).toArrow()
    rows = sorted(zip(*(rows.column(c).to_pylist() for c in ("known", "doc_id", "n_words", "codes"))))
    return train_pu([np.frombuffer(r[3], np.int64) for r in rows], np.array([r[2] for r in rows]), np.array([r[0] for r in rows]), float(prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda batch: {"doc_id": batch.column("doc_id"), "score": shared.value.score(batch.column("text"))},
                     "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score of every document; a quarter of them, by checksum of the id, is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The documents that score below the threshold, with all columns; labels are read from ``data_dir``."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    shared = spark.sparkContext.broadcast(model)
    schema = docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(shared.value.score(part.column("text")) < threshold))

    return docs.mapInArrow(keep, schema)
