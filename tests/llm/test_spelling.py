"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest
from calyx.llm import spelling
from calyx.llm.spelling import letter_runs, one_letter_apart, spelling_variants
from pyspark.sql import functions as F


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def vocabulary(n, seed=1):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices("abé", k=rng.choice([1, 2, 5, 6, 7, 7, 8]))) for _ in range(n)} | {"a" * 300, "a" * 299, "b" + "a" * 299})


def test_index_finds_all_pairs_once():
    words = vocabulary(500)
    i, j = one_letter_apart(words)
    found = [(words[a], words[b]) for a, b in zip(i, j)]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if near(a, b)}
    assert all(x.size == 0 for x in one_letter_apart(["alone"]))


@pytest.mark.parametrize("block", [4096, 50])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "SHARD_WORDS", block)
    rng = random.Random(2)
    rows = [w for w in vocabulary(900, 3) for _ in range(rng.choice([1, 3, 4, 9, 20, 50]))] + [None, ""]
    n = {w: c for w, c in Counter(rows).items() if w and len(w) >= 5 and c >= 3}
    want = {}
    for word in n:
        others = sorted((-n[x], x) for x in n if near(word, x))
        chosen = others and -others[0][0] >= 2 * n[word]
        want[word] = [others[0][1] if chosen else None, None, n[word], len(others), -others[0][0] if chosen else None]
    for word in want:
        root = word
        while want[root][0]:
            root = want[root][0]
        want[word][1] = root
    got = spelling_variants(spark.createDataFrame([(w,) for w in rows], "word string")).collect()
    assert len(got) == len(want) and {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in got} == want
    assert len({r.root for r in got}) < len(got)


def test_runs_of_letters(spark):
    rows = spark.createDataFrame([("Éa BC1d_ñ-ÿß\nΣx",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(letter_runs(F.col("text"))).collect()] == [["Éa", "bc", "d", "ñ", "ÿß", "x"], None, []]
    assert spelling_variants(rows.select(F.col("text").alias("word")).limit(0)).count() == 0
