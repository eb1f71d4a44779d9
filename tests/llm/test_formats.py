"""Token files, BPE, web archives and nearest neighbours."""

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from calyx.llm.bpe import encode_texts, read_definition
from calyx.llm.lexicon import Lexicon, joined
from calyx.llm.neighbours import hilbert_keys, nearest_neighbours
from calyx.llm.rans import CHECKPOINT_ROWS, BadBlock, FrequencyTable, decode_block, encode_block
from calyx.llm.token_files import read_token_files, write_token_files
from calyx.llm.warc import BadRecord, read_archives, read_records, record_bytes, write_archives
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

ODD_TEXTS = [None, "", "  ", "don't I'LL ΣΑΣ İ", "<|endoftext|>x <|startoftext|>", "é ́a x\u0085 y  z", "日本語　テスト", "a" * 3000, "\x1c q\r\n\r\n r"]
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")


def test_blocks_decode_whole_and_from_checkpoints():
    ids = np.random.default_rng(2).zipf(1.3, 700_000).clip(0, 50_000).astype(np.int32)
    table = FrequencyTable.from_counts(np.bincount(ids))
    data = encode_block(ids, table)
    assert (decode_block(memoryview(data), table)[0] == ids).all()
    rest, _ = decode_block(memoryview(data), table, checkpoint=1)
    assert (rest == ids[CHECKPOINT_ROWS * 1024:]).all()
    broken = bytearray(data)  # damaged on purpose
    broken[-5] ^= 1
    with pytest.raises(BadBlock):
        decode_block(memoryview(bytes(broken)), table)


def test_pieces_are_encoded_many_at_a_time():
    byte_level = Tokenizer(models.BPE({c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, []))
    byte_level.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    by_word = Tokenizer(models.WordLevel({"?": 0, "one": 1, "é1": 2}, "?"))
    by_word.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = ["one two", " é\u00a0 x \t", "", None, "one"] + [f"one é{i}\n{i}" for i in range(3000)]
    for library, most in ((byte_level, 100), (by_word, 10_000)):
        seen = []

        class Counted:
            get_vocab = library.get_vocab

            def encode_batch_fast(self, parts, add_special_tokens):
                seen.extend(parts)
                return library.encode_batch_fast(parts, add_special_tokens=add_special_tokens)

        ids, offsets = Lexicon(joined(Counted())).token_ids(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode(t or "").ids for t in texts]
        assert len(seen) <= most


@needs_tokenizers
def test_token_files_hold_the_librarys_ids(spark, odd_docs, odd_rows, no_docs):
    definition = read_definition(None, "byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    got = read_token_files(spark, write_token_files(odd_docs, definition)).orderBy("first_doc", "part", "place").collect()
    rows = sorted(((i, t) for i, t, *_ in odd_rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = [(i, library.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert read_token_files(spark, write_token_files(no_docs, definition)).count() == 0


@needs_tokenizers
def test_trie_encodes_as_the_library(spark, odd_rows):
    definition = read_definition(None, "word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    texts = ODD_TEXTS + [t for _, t, *_ in odd_rows]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_texts(docs, definition).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_archives_store_equal_payloads_once(spark):
    pages = [(3, "http://a.example/", b"same"), (1, None, b"same"), (2, "x y\r\nz", None), (4, "", b""), (5, "u", b"\r\n\r\n" * 9), (6, "u", os.urandom(300_000)), (6, "u", b"same")]
    rows = spark.createDataFrame(pages, "record_id long, url string, payload binary")
    got = {(r.record_id, r.payload_digest): r for r in read_archives(spark, write_archives(rows)).collect()}
    assert len(got) == len(pages)
    for i, _, payload in pages:
        payload = payload or b""
        r = got[i, base64.b32encode(hashlib.sha1(payload).digest()).decode()]
        first = min(j for j, _, p in pages if (p or b"") == payload)
        assert r.payload_bytes == len(payload) and r.record_type == ("response" if i == first else "revisit")
        assert r.refers_to == (None if i == first else first) and (r.payload is None if i != first else bytes(r.payload) == payload)
    full = read_archives(spark, write_archives(rows, min_bytes=5))
    assert full.where("record_type = 'revisit'").count() == 0
    assert read_archives(spark, write_archives(rows.limit(0))).count() == 0


def test_damaged_archive_is_refused():
    record = record_bytes(1, "u", b"text", 4, "WRONG", None, False, "2024-01-01T00:00:00Z")  # a false digest, made up for the test
    with pytest.raises(BadRecord):
        list(read_records(record))
    with pytest.raises(BadRecord):
        list(read_records(record[:-20]))


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:130] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (None, [1.0] * 16)]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = nearest_neighbours(docs, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        order = np.lexsort((np.arange(1500), -np.round(unit @ unit[q], 12)))
        hits += len({int(i) for i in order[order != q][:5]} & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 150 and hits >= 0.9 * 150
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 100] == [7, 101, 102, 103, 104]
    assert nearest_neighbours(docs.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(docs.where("vec_id < 3"), F.lit(True)).count() == 6
