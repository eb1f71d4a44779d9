"""Quality rules: text statistics and decision lists learned from labelled documents.

``text_statistics`` measures whole texts. ``learn_rules`` runs sequential
covering on labelled statistics: it grows a conjunction of thresholds that
singles out low-quality rows, prunes it on rows held back from growing,
removes what it covers and starts again. ``rules_verdict`` turns the ordered
list into one Spark conditional expression, so applying it needs no Python.

Null and empty texts have zero for every statistic. Repeated rows are
measured each on its own. With no labelled rows, or none of low quality, the
list is empty and every row is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.llm.words import SPACE, Words, map_texts, mix, per_row, span_hashes, whole_windows, window_hashes
from calyx.session import write_table
from calyx.sources.tables import read_table

REPEAT_WIDTH = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
MARKS = np.isin(np.arange(256), list(b"!?"))
DIGITS = np.isin(np.arange(256), np.arange(48, 58))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks",
          "n_digits"]

#: What rules may test, each a ratio of two counts (or a count alone).
MEASURES = {
    "words": ("n_words", None),
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
}


def _statistics(batch: pa.RecordBatch) -> dict[str, object]:
    words = Words(batch.column("text"))
    data, offsets = words.data, words.offsets
    solid = ~SPACE[data]

    # Lines with a word; equal ones of a row share a key.
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    begin, end = cuts[:-1], cuts[1:].copy()
    end -= (data[end - 1] == 10) if end.size else 0
    filled = per_row(solid, cuts) > 0
    begin, end = begin[filled], end[filled]
    line_row = np.searchsorted(offsets, begin, "right") - 1
    lines = mix(span_hashes(data, begin, end) + line_row.astype(np.uint64))
    _, kept = np.unique(lines, return_index=True)
    n = batch.num_rows
    n_lines = np.bincount(line_row, minlength=n)

    # Words inside windows that a row holds twice or more.
    at = whole_windows(words.first, REPEAT_WIDTH)
    covered = np.zeros(words.starts.size + 1, np.int64)
    if at.size:
        row = words.rows()[at].astype(np.uint64)
        keys = mix(window_hashes(words.hashes(), REPEAT_WIDTH)[at] + row)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(at.size, bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + REPEAT_WIDTH, -1)
    repeat = np.cumsum(covered)[:-1] > 0

    return {
        "doc_id": batch.column("doc_id"), "n_words": words.counts.astype(np.int64),
        "word_chars": per_row(solid & ((data & 0xC0) != 0x80), offsets), "n_symbols": per_row(SYMBOLS[data], offsets),
        "n_dup_lines": n_lines - np.bincount(line_row[kept], minlength=n), "n_repeat_words": per_row(repeat, words.first),
        "n_lines": n_lines, "n_upper": per_row(UPPER[data], offsets), "n_marks": per_row(MARKS[data], offsets),
        "n_digits": per_row(DIGITS[data], offsets),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts named in ``COUNTS`` of every whole text."""
    return map_texts(docs, _statistics, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Condition:
    """``measure`` is at least (``above``) or at most ``cut``."""

    measure: str
    above: bool
    cut: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.measure] >= self.cut if self.above else values[self.measure] <= self.cut

    def column(self) -> Column:
        over, under = MEASURES[self.measure]
        value = F.col(over).cast("double")
        if under:
            value = F.when(F.col(under) > 0, value / F.col(under)).otherwise(F.lit(0.0))
        return value >= self.cut if self.above else value <= self.cut


def measures(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The values that rules test, from arrays of counts."""
    return {name: counts[a].astype(float) if b is None else
            np.divide(counts[a], counts[b], out=np.zeros(len(counts[a])), where=counts[b] > 0)
            for name, (a, b) in MEASURES.items()}


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> tuple[float, Condition | None]:
    best, found = 0.0, None
    base = bad[inside].mean()
    for name, x in values.items():
        order = np.argsort(x[inside], kind="stable")
        v, b = x[inside][order], bad[inside][order]
        total, below = b.sum(), np.cumsum(b)
        cuts = np.flatnonzero(v[1:] > v[:-1])
        for above in (True, False):
            hit = (total - below[cuts]) if above else below[cuts]
            size = (v.size - 1 - cuts) if above else cuts + 1
            gain = hit * (np.log2(np.maximum(hit, 1e-9) / size) - np.log2(base))
            if cuts.size and gain.max() > best + 1e-9:
                k = int(np.argmax(gain))
                best, found = float(gain[k]), Condition(name, above, float((v[cuts[k]] + v[cuts[k] + 1]) / 2))
    return best, found


def learn_rules(counts: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.85, min_rows: int = 5,
                max_conditions: int = 4, seed: int = 7) -> list[tuple[Condition, ...]]:
    """An ordered list of conjunctions that mark low-quality rows.

    A rule stays only if, after pruning, at least ``min_precision`` of the
    rows it covers are of low quality; the search ends with the first rule
    that falls short.
    """
    values, rules = measures(counts), []
    left = np.ones(bad.size, bool)
    rng = np.random.default_rng(seed)
    while bad[left].sum() >= min_rows:
        grow = left & (rng.random(bad.size) < 2 / 3)
        held = left & ~grow
        inside, rule = grow.copy(), []
        while len(rule) < max_conditions and 0 < bad[inside].sum() < inside.sum():
            _, found = _best_condition(values, bad, inside)
            if found is None:
                break
            rule.append(found)
            inside &= found.holds(values)

        def worth(conditions: list[Condition]) -> float:
            hit = held.copy()
            for c in conditions:
                hit &= c.holds(values)
            good = hit.sum() - bad[hit].sum()
            return (bad[hit].sum() - good) / max(hit.sum(), 1) if hit.any() else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        covers = left.copy()
        for c in rule:
            covers &= c.holds(values)
        if not rule or covers.sum() < min_rows or bad[covers].mean() < min_precision:
            break
        rules.append(tuple(rule))
        left &= ~covers
    return rules


def rules_verdict(rules: list[tuple[Condition, ...]]) -> Column:
    """True for rows to keep: the first rule that holds rejects, the default keeps."""
    verdict = None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        verdict = F.when(test, F.lit(False)) if verdict is None else verdict.when(test, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def learn_from_labels(stats: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[tuple[Condition, ...]]:
    """Rules from all labelled rows, or from about ``max_rows`` of them if there are more, drawn by a hash of their id."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, max_rows / max(known.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = stats.join(known.where(drawn), "doc_id").select(*COUNTS, "quality").toPandas().sort_values([*COUNTS, "quality"])
    return learn_rules({c: rows[c].to_numpy() for c in COUNTS}, rows["quality"].to_numpy() == 0)


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, the base filter's result and the learned verdict."""
    stats = write_table(text_statistics(read_table(spark, data_dir, "documents")), "text-statistics")
    rules = learn_from_labels(stats, read_table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return stats.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & rules_verdict(rules)).alias("kept"),
                        *COUNTS[5:])
