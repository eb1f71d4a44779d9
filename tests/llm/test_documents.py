"""Operators on documents against plain versions of what they compute."""

import hashlib
from collections import Counter, defaultdict

from calyx.llm.mixing import cycling_weights, mix_sources, mixed_corpus, mixed_documents, word_count
from calyx.llm.passages import corpus_without_repeats, remove_repeated_passages
from calyx.llm.quality import learn_rules, rules_verdict, text_statistics
from calyx.llm.similar import similar_documents, without_near_duplicates
from pyspark.sql import functions as F

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_similar_documents_finds_every_link(odd_docs, odd_rows, words):
    sets = []
    for i, text, *_ in odd_rows:
        w = words((text or "").translate(LOWER))
        sets.append((i, frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = defaultdict(lambda: None)
    for g, (i, _) in zip(group, sets):
        if i is not None:
            least[g] = i if least[g] is None else min(least[g], i)
    want = Counter((i, len(s), least[g] if s else i) for g, (i, s) in zip(group, sets))
    assert Counter(map(tuple, similar_documents(odd_docs).collect())) == want


def test_one_document_of_each_group_stays(spark, odd_docs):
    kept = without_near_duplicates(spark, odd_docs, "")
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == odd_docs.columns
    assert ids & set(range(10, 30)) == {10} and {4, 40} <= ids and not {5, 42} & ids


def test_rows_without_id_and_repeated_rows_stay_once(spark, odd_docs, odd_rows):
    near = [f"word{k}" for k in range(100)]
    more = [(None, " ".join(near), "s", 1), (None, " ".join([*near[:-1], "changed"]), "s", 2), (None, None, "s", 3), (None, None, "s", 4)]
    docs = odd_docs.select("doc_id", "text", "source", "size").union(spark.createDataFrame(more, "doc_id long, text string, source string, size long"))
    kept = without_near_duplicates(spark, docs, "")
    texts = [(r.doc_id, r.text) for r in corpus_without_repeats(spark, kept, "").collect()]
    repeated, alone = (next(t for i, t, *_ in odd_rows if i == want) for want in (41, None))
    assert [t for i, t in texts if i == 41] == [repeated]
    without_id = [t for i, t in texts if i is None]
    assert without_id.count(alone) == 1 and without_id.count(None) == 2 and len(without_id) == 4
    assert sum(t in (more[0][1], more[1][1]) for t in without_id) == 1


def test_repeated_windows_go(odd_docs, odd_rows, words):
    texts = [words(t) for _, t, *_ in odd_rows]
    seen = Counter(tuple(w[k:k + 35]) for w in texts for k in range(len(w) - 34))
    want = Counter()
    for (i, *_), w in zip(odd_rows, texts):
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    got = remove_repeated_passages(odd_docs).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert Counter(map(tuple, got)) == want


def test_texts_without_repeats_stay_as_they_are(spark, odd_docs, odd_rows):
    got = corpus_without_repeats(spark, odd_docs, "")
    texts = {r.doc_id: r.text for r in got.collect()}
    assert got.columns == odd_docs.columns and got.count() == len(odd_rows)
    assert all(texts[i] == t for i, t, *_ in odd_rows if i in (1, 2, 3, 4, 6, 8))


def test_small_sources_come_near_their_targets(spark, scratch):
    sizes = {"a": [700, 20, 30, 3300], "b": [5000, 4000], "c": [1] * 50, None: [900, 900]}
    rows = [(i, source, "w " * n) for i, (source, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    got = mixed_documents(spark, scratch).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(t) // 2 for i, _, t in rows} and len(got) == len(rows)
    for source, ns in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sum(ns)}
        assert all(r.taken % r["size"] == 0 and r.taken <= 3 * r["size"] for r in own)
        taken, target = sum(r.taken for r in own), own[0].target
        least = [int(target // sum(ns)) * sum(ns) + k * n for k in (0, 1) for n in ns]  # one document more, or none
        assert abs(taken - target) <= min(abs(x - target) for x in least) + 1e-6


def test_mix_meets_capped_targets(odd_docs, odd_rows, words):
    rows = mix_sources(odd_docs.select("doc_id", "source", "text"), cycling_weights(odd_docs), word_count(F.col("text"))).collect()
    assert len(rows) == len(odd_rows)
    total = sum(len(words(t)) for _, t, *_ in odd_rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert abs(sum(t for t, _ in targets.values()) - total) < 1e-6 * total
    assert all(t <= 3 * s + 1e-6 for t, s in targets.values()) and all(0 <= r.copies <= 3 for r in rows)
    again = mix_sources(odd_docs.repartition(5).select("doc_id", "source", "text"), cycling_weights(odd_docs), word_count(F.col("text")))
    assert Counter((r.doc_id, r.copies) for r in rows) == Counter((r.doc_id, r.copies) for r in again.collect())


def test_mixed_corpus_repeats_rows(spark, odd_docs):
    mixed = mixed_corpus(spark, odd_docs, "")
    assert mixed.columns == odd_docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in odd_docs.collect()}


def test_statistics_count_whole_texts(odd_docs, odd_rows, words):
    got = Counter(map(tuple, text_statistics(odd_docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()))
    want = Counter()
    for i, text, *_ in odd_rows:
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        five = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        twice = {k + j for k in range(len(w) - 4) if five[tuple(w[k:k + 5])] > 1 for j in range(5)}
        want[i, len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice)] += 1
    assert got == want


def test_rules_become_one_expression(spark):
    import numpy as np
    from calyx.llm.quality import COUNTS
    rng = np.random.default_rng(1)
    counts = {c: rng.integers(20, 100, 600) for c in COUNTS}
    bad = counts["n_symbols"] / counts["n_words"] > 1.5
    rows = spark.createDataFrame([tuple(int(counts[c][i]) for c in COUNTS) + (bool(bad[i]),) for i in range(600)], [*COUNTS, "bad"])
    agree = rows.where(rules_verdict(learn_rules(counts, bad)) != F.col("bad")).count()
    assert agree > 570
    assert rows.where(rules_verdict([])).count() == 600


def test_no_documents_no_results(spark, no_docs):
    for found in (similar_documents(no_docs), remove_repeated_passages(no_docs), text_statistics(no_docs), mixed_corpus(spark, no_docs, "")):
        assert found.count() == 0


def test_digest_of_kept_words(odd_docs):
    row = remove_repeated_passages(odd_docs).where("doc_id = 6").select(F.sha2("kept", 256)).first()
    assert row[0] == hashlib.sha256(b"a b c d e").hexdigest()
