"""Alignment of two tokenizers against a plain merge of byte ranges."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from calyx.llm.alignment import aligned_documents, byte_characters, common_ends, link_counts, with_link_scores
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

TEXTS = [None, "", " ", "a", "hello  world\n\n x", "a▁b", "<|endoftext|> <s> <0x0A>", "日本語　テスト é ́", "q\u0085 y  z", "x\x00;\r y", "word " * 900, "z" * 3000]


def test_pointers_meet_where_both_end():
    rng = np.random.default_rng(1)
    sizes = [0, 1, 5, 4000, 0, 700]  # bytes of each document
    last = np.cumsum(sizes)
    ends = [np.union1d(rng.choice(last[-1], 2500, replace=False) + 1, last[last > 0]) for _ in range(2)]
    first = np.append(0, np.searchsorted(ends[0], last, "right"))
    a, b = common_ends(*ends, first)
    assert (ends[0][a] == ends[1][b]).all() and ends[0][a].tolist() == np.intersect1d(*ends).tolist()


def test_links_are_scored_one_by_one_and_not_in_batches_of_documents(spark):
    rows = [(0, 7, [(1, 1), (1, 1), (2, 1)]), (1, 7, []), (2, None, [(5, 1), (3, 4)])]
    aligned = spark.createDataFrame(rows, "row long, doc_id long, links array<struct<a: int, b: int>>")
    scored = with_link_scores(aligned, link_counts(aligned)).select("row", "doc_id", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, scored.collect())) == [(0, 7, 3, 2, 5), (1, 7, 0, 0, 0), (2, None, 2, 1, 2)]
    assert "InArrow" not in scored._jdf.queryExecution().toString()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_documents_match_a_plain_merge(spark, odd_rows, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    codes = byte_characters()
    rows = list(enumerate(TEXTS + [t for _, t, *_ in odd_rows])) + [(3, "a")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")

    def groups(text):
        whole = f" {text}".encode()
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a = [(i, bytes(codes[c] for c in library.id_to_token(i))) for i in a]
        b = [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            return []
        a_ends, b_ends = (np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b))
        cuts = sorted({*a_ends} & {*b_ends})
        found = [([], []) for _ in cuts]
        for side, ends in enumerate((a_ends, b_ends)):
            for (i, _), e in zip((a, b)[side], ends):
                found[bisect_left(cuts, e)][side].append(i)
        return found

    found = [(i, groups(t)) for i, t in rows]
    counts = Counter((a[-1], b[-1]) for _, g in found for a, b in g)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = []
    for i, g in found:
        links = [(a[-1], b[-1]) for a, b in g]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(counts[x] == best[x[1]] for x in links),
                     sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if g else ""))
    got = Counter(tuple(r) for r in aligned_documents(spark, scratch).collect())
    assert (got - Counter(want), Counter(want) - got) == (Counter(), Counter())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_no_documents_give_no_rows(spark, no_docs, scratch):
    no_docs.write.parquet(f"{scratch}/documents.parquet")
    assert aligned_documents(spark, scratch).count() == 0
