"""Families of templated texts: alike, but not alike enough to link."""

import random

import numpy as np
import pyarrow as pa
from calyx.llm import similar


def sketched(sets):
    keys = [np.sort(np.array(s, np.uint64)) for s in sets]
    rows = len(sets)
    return pa.table({"block": np.zeros(rows, np.int64), "key": np.zeros(rows, np.int64), "node": np.arange(rows), "root": np.arange(rows), "size": np.fromiter(map(len, keys), np.int64, rows),
                     "part": np.zeros(rows, np.int64), "bits": pa.array([similar._bits(k) for k in keys], pa.binary())})


def test_near_misses_give_few_candidates():
    rng = np.random.default_rng(6)
    shared = rng.integers(0, 2**63, 348)
    family = [np.append(shared, rng.integers(0, 2**63, 52)) for _ in range(2000)]  # similarity 348 / 452 = 0.77
    copy = np.append(family[5][:-10], rng.integers(0, 2**63, 10))
    pairs = similar._near_pairs(sketched([*family, copy]), nearest=False).to_pydict()
    assert (5, 2000) in zip(pairs["a"], pairs["b"])
    assert len(pairs["a"]) < 10_000  # of 2 million pairs


def test_near_misses_are_not_linked(spark):
    rng = random.Random(4)
    template = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = []
    for i in range(300):
        words = list(template)
        for at in (20, 60, 100, 140):  # each change breaks five shingles: similarity about 0.76
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words)))
    rows.append((1000, rows[7][1] + " end"))
    got = {r.doc_id: r.component_id for r in similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 7 if i == 1000 else i for i, _ in rows}


def test_blocks_only_get_full_sketches_of_nodes_with_a_possible_partner():
    rng = np.random.default_rng(8)
    shared = rng.integers(0, 2**63, 100)
    strangers = [np.append(shared, rng.integers(0, 2**63, 500)) for _ in range(300)]  # a common passage, but similarity 0.09
    copy = np.append(strangers[5][:-10], rng.integers(0, 2**63, 10))
    table = sketched([*strangers, copy])
    rows = table.num_rows
    folded = pa.array([similar._folded(np.frombuffer(b, np.uint64), similar.COARSE).tobytes() for b in table["bits"].to_pylist()], pa.binary())
    table = table.set_column(table.column_names.index("bits"), "bits", folded)
    table = table.append_column("other", pa.array(np.zeros(rows, np.int64)))
    assert similar._with_partners(table)["node"].to_pylist() == [5, 300]


def test_later_passes_only_get_nodes_with_a_possible_partner(spark, monkeypatch):
    seen, pairs_between = [], similar._pairs_between

    def counted(groups, *rest):
        seen.append(groups.count())
        return pairs_between(groups, *rest)

    monkeypatch.setattr(similar, "_pairs_between", counted)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(3)]
    rows += [(3, rows[0][1]), (None, rows[0][1]), (4, None), (5, "")]  # a copy, a row without an id, and no words
    got = [(r.doc_id, r.component_id) for r in similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(0, 0), (1, 0), (2, 0), (3, 0), (None, 0), (4, 4), (5, 5)], key=str)
    assert seen[0] > 0 and seen[-1] == 0  # all are in one component after the first comparison
