"""Jobs over whole tables, column by column, and the corpus pipeline from end to end."""

import hashlib
import os
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from calyx.llm import bpe, passages, quality, similar, token_files
from tokenizers import Tokenizer

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")


@pytest.fixture(scope="module")
def tables(spark, odd_docs, odd_rows, tmp_path_factory):
    """The odd rows as a table of documents, some of them labelled."""
    folder = str(tmp_path_factory.mktemp("tables"))
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i % 10 == 7)) for i, *_ in odd_rows if i is not None and i % 3 == 0] + [(None, 1, 0), (6, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_near_duplicates_lists_every_document(spark, tables, odd_docs):
    got = Counter(tuple(r) for r in similar.near_duplicates(spark, tables).select("doc_id", "n_shingles", "component_id").collect())
    assert got == Counter(tuple(r) for r in similar.similar_documents(odd_docs).collect()) and got[1, 0, 1] == 1


def test_checksums_of_what_repeats_leave(spark, tables, odd_rows, words):
    texts = [words(t) for _, t, *_ in odd_rows]
    seen = Counter(tuple(w[k:k + 35]) for w in texts for k in range(len(w) - 34))
    want = Counter()
    for (i, *_), w in zip(odd_rows, texts):
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:4] for r in passages.documents_without_repeats(spark, tables).collect()) == want


@needs_tokenizers
def test_token_places_and_checksums(spark, tables, odd_rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(((i, t) for i, t, *_ in odd_rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want, start = [], 0
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.tokenised_documents(spark, tables).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


@needs_tokenizers
def test_checksums_of_ids_and_decoded_texts(spark, tables, odd_rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = Counter()
    for i, text, *_ in odd_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(tuple(r) for r in bpe.encoded_documents(spark, tables).collect()) == want


def test_base_filter_rejects_before_the_rules(spark, tables, odd_rows):
    rows = quality.quality_decisions(spark, tables).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


@needs_tokenizers
def test_pipeline_runs_on_odd_rows(spark, tables, odd_rows):
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "tokens"
    got = corpus_pipeline.run(spark, tables)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    ids = Counter(r.doc_id for r in got.collect())
    assert ids and ids.keys() <= {i for i, *_ in odd_rows}
    assert len(ids.keys() & set(range(10, 30))) <= 1  # near copies of each other
