"""Language identification in two steps: language family, then the language within it.

Features are hashed byte trigrams of the lower-cased text, as shares of all
trigrams. A linear support vector machine per family picks the family; inside
it, one machine per pair of languages votes. All of them are linear, so a
text's margins are sums over its trigrams and whole texts are read once.

A text that is null or has no letter gets ``und`` and score 0. Labels that
are null are not learned; with no labelled row at all, every text is ``und``.
Repeated rows are predicted each on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calyx.llm.words import LOWER, SPACE, map_texts, text_bytes
from calyx.sources.tables import read_table

BUCKETS = 8192

#: Families of common languages by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}


def family_of(language: str) -> str:
    return next((f for f, codes in FAMILIES.items() if language in codes), language)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte, and the row offsets; the first two bytes of a row see spaces."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    data = np.where(SPACE[data], np.uint8(32), data).astype(np.uint32)
    one, two = np.full(data.size, 32, np.uint32), np.full(data.size, 32, np.uint32)
    one[1:], two[2:] = data[:-1], data[:-2]
    begin = offsets[:-1][np.diff(offsets) > 0]
    one[begin] = two[begin] = 32
    begin = offsets[:-1][np.diff(offsets) > 1]
    two[begin + 1] = 32
    code = (data | (one << np.uint32(8)) | (two << np.uint32(16))) * np.uint32(2654435761)
    return (code >> np.uint32(32 - 13)).astype(np.int64), offsets


def train_svm(x: np.ndarray, y: np.ndarray, strength: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss; ``y`` is -1 or 1, classes weigh alike.

    The weights stay a combination of the rows, so a step only needs the rows' products with each other.
    """
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    products = (x @ x.T).astype(np.float64)
    mix, b, speed, speed_b = np.zeros(y.size), 0.0, np.zeros(y.size), 0.0
    rate = 0.5 / (np.diag(products) @ weight + 1)
    for _ in range(steps):
        slack = np.maximum(0, 1 - y * (products @ mix + b)) * y * weight
        speed = 0.9 * speed + 2 * slack - strength * mix
        speed_b = 0.9 * speed_b + 2 * slack.sum()
        mix, b = mix + rate * speed, b + rate * speed_b
    return x.T @ mix, b


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and the weights of all machines, one column each."""

    languages: list[str]
    families: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        n = len(column)
        if not self.languages or not n:
            return ["und"] * n, np.zeros(n)
        code, offsets = _trigrams(column)
        size = np.maximum(np.diff(offsets), 1)
        margins = np.empty((n, self.bias.size))
        for k in range(self.bias.size):
            total = np.concatenate([[0.0], np.cumsum(self.weights[:, k][code])])
            margins[:, k] = (total[offsets[1:]] - total[offsets[:-1]]) / size + self.bias[k]
        sure = 1 / (1 + np.exp(-np.clip(3 * margins, -30, 30)))
        f = len(self.families)
        family = margins[:, :f].argmax(axis=1)
        votes = np.zeros((n, len(self.languages)))
        trust = np.ones((n, len(self.languages)))
        for k, (a, b) in enumerate(self.pairs, f):
            votes[:, a] += sure[:, k] > 0.5
            votes[:, b] += sure[:, k] <= 0.5
            trust[:, a] = np.minimum(trust[:, a], sure[:, k])
            trust[:, b] = np.minimum(trust[:, b], 1 - sure[:, k])
        member = np.array([[family_of(x) == g for x in self.languages] for g in self.families])
        best = np.where(member[family], votes + trust / 2, -1).argmax(axis=1)
        rows = np.arange(n)
        score = trust[rows, best] * (sure[rows, family] if f > 1 else 1)
        letter = pc.match_substring_regex(column, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        return [self.languages[b] if ok else "und" for b, ok in zip(best, letter)], np.where(letter, score, 0.0)


def fit_language_model(docs: DataFrame, max_per_language: int = 400, max_rows: int = 4000) -> LanguageModel:
    """Learn from ``doc_id, text, lang``, from rows picked by a hash of the id.

    Each language gives at most ``max_per_language`` rows, and fewer where all together would
    give more than ``max_rows``: so many are held and compared at once.
    """
    languages = docs.where("lang is not null").select("lang").distinct().count()
    max_per_language = max(1, min(max_per_language, max_rows // max(languages, 1)))
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (docs.where("lang is not null").select("doc_id", "lang").withColumn("n", F.row_number().over(pick))
           .where(F.col("n") <= max_per_language).select("doc_id", "lang").distinct())
    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"])

    def shares(batch: pa.RecordBatch) -> dict[str, object]:
        code, offsets = _trigrams(batch.column("text"))
        rows = [np.bincount(code[a:b], minlength=BUCKETS) / max(b - a, 1) for a, b in zip(offsets[:-1], offsets[1:])]
        return {"lang": batch.column("lang"), "shares": pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())}

    table = map_texts(sample, shares, "lang string, shares binary", keep=("lang",)).toArrow()
    lang = np.array(table.column("lang").to_pylist(), dtype=object)
    if not lang.size:
        return LanguageModel([], [], [], np.zeros((BUCKETS, 0)), np.zeros(0))
    x = np.stack([np.frombuffer(v, np.float32) for v in table.column("shares").to_pylist()])
    order = np.lexsort((x[:, ::64].sum(axis=1), lang.astype(str)))
    x, lang = x[order], lang[order]
    middle, scale = x.mean(axis=0), 1 / (np.sqrt(x.mean(axis=0)) * 0.3 + 1e-3)
    x = (x - middle) * scale
    languages = sorted(set(lang))
    families = sorted({family_of(v) for v in languages})
    own = np.array([family_of(v) for v in lang])
    pairs = [(i, j) for i, a in enumerate(languages) for j, b in enumerate(languages)
             if i < j and family_of(a) == family_of(b)]
    machines = [train_svm(x, np.where(own == g, 1.0, -1.0)) for g in families]
    for a, b in pairs:
        two = (lang == languages[a]) | (lang == languages[b])
        machines.append(train_svm(x[two], np.where(lang[two] == languages[a], 1.0, -1.0)))
    weights = np.stack([w * scale for w, _ in machines], axis=1)
    return LanguageModel(languages, families, pairs, weights, np.array([b for _, b in machines]) - middle @ weights)


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict[str, object]:
        language, score = shared.value.predict(batch.column("text"))
        return {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(language, pa.string()), "score": score}

    return map_texts(docs, predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by checksum of the id, is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return detect_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
