"""Documents as token ids in compact binary files, in the order of their ids.

A file holds whole documents: a table of their ids and lengths, one
frequency table, and independent blocks coded by ``rans``. Documents are
range-partitioned by id, so the files in order of their first document are
the whole corpus in order, and each is written by one task from its own rows.

A null or empty text has no ids but the end id. Rows with equal ids follow
each other, ordered by text. Rows without id come first. A document of any
length stays in one file. An empty table gives no file and reads as empty.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from calyx.llm.bpe import read_definition
from calyx.llm.files import read_files, write_files
from calyx.llm.lexicon import Lexicon, joined
from calyx.llm.rans import BLOCK_ROWS, LANES, FrequencyTable, decode_block, encode_block
from calyx.llm.words import slices
from calyx.session import write_table
from calyx.sources.tables import read_table

MAGIC = b"TOKENS01"
END_MARK = b"TOKENEND"
_HEAD = struct.Struct("<8s5Q")
#: Ids after which a file is closed.
FILE_IDS = 8 << 20
NULL_ID = np.iinfo(np.int64).min


def pack_file(part: int, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A file of documents; ``part`` orders files that begin with the same document."""
    counts = np.bincount(ids, minlength=1)
    table = FrequencyTable.from_counts(counts)
    step = LANES * BLOCK_ROWS
    blocks = [encode_block(ids[i:i + step], table) for i in range(0, ids.size, step)]
    documents = zlib.compress(doc_ids.astype("<i8").tobytes() + lengths.astype("<u4").tobytes(), 3)
    shares = zlib.compress(table.share.astype("<u4").tobytes(), 3)
    return b"".join([_HEAD.pack(MAGIC, part, doc_ids.size, len(documents), len(shares), len(blocks)), documents, shares, *blocks])


def unpack_file(data: memoryview) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``part, doc_ids, lengths, ids`` of a file; raises if anything doesn't match its checksum."""
    magic, part, n, documents, shares, blocks = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = _HEAD.size
    listed = zlib.decompress(data[at:at + documents])
    at += documents
    table = FrequencyTable.of(np.frombuffer(zlib.decompress(data[at:at + shares]), "<u4"))
    at += shares
    parts = []
    for _ in range(blocks):
        ids, size = decode_block(data[at:], table)
        parts.append(ids)
        at += size
    return part, np.frombuffer(listed, "<i8", n), np.frombuffer(listed, "<u4", n, 8 * n), np.concatenate(parts)


@cache
def _lexicon(definition: str) -> Lexicon:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    return Lexicon(joined(library))


def write_token_files(docs: DataFrame, definition: str, end_id: int = 0) -> str:
    """Encode ``doc_id, text`` with the tokenizer of ``definition`` and write token files; return their folder."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(shared.value)
        part, held, doc_ids, lengths, ids = 0, 0, [], [], []
        def close() -> pa.RecordBatch:
            content = pack_file(part, np.concatenate(doc_ids), np.concatenate(lengths), np.concatenate(ids))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for piece in slices(batch, "text"):
                found, offsets = lexicon.token_ids(piece.column("text"))
                doc_ids.append(piece.column("doc_id").fill_null(NULL_ID).to_numpy())
                lengths.append(np.diff(offsets) + 1)
                ids.append(np.insert(found, offsets[1:], end_id))
                held += ids[-1].size
                if held >= FILE_IDS:
                    yield close()
                    part, held, doc_ids, lengths, ids = part + 1, 0, [], [], []
        if doc_ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return write_files(ordered.mapInArrow(pack, "content binary"), "tokens", END_MARK)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``first_doc, part, place, doc_id, n_tokens, before, ids`` of each document.

    ``first_doc, part`` order the files and ``place`` the documents within
    one; ``before`` counts the ids ahead of the document in its file. ``ids``
    are little-endian unsigned 32-bit integers.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                part, doc_ids, lengths, ids = unpack_file(memoryview(content.as_buffer()))
                ends = np.cumsum(lengths, dtype=np.int64)
                starts, raw = ends - lengths, ids.astype("<u4", copy=False)
                at = 0
                while at < doc_ids.size:
                    end = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 20), "right")))
                    own = slice(at, end)
                    yield pa.RecordBatch.from_pydict({
                        "first_doc": np.full(end - at, doc_ids[0]), "part": np.full(end - at, part),
                        "place": np.arange(at, end), "doc_id": pa.array(doc_ids[own], mask=doc_ids[own] == NULL_ID),
                        "n_tokens": lengths[own].astype(np.int64), "before": starts[own],
                        "ids": pa.array([raw[a:b].tobytes() for a, b in zip(starts[own], ends[own])], pa.binary())})
                    at = end

    return read_files(spark, path).mapInArrow(
        unpack, "first_doc long, part long, place long, doc_id long, n_tokens long, before long, ids binary")


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back and give each one's place, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = write_token_files(docs, read_definition(tokenizer_dir, "byte_bpe_50k.json"))
    read = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    read = write_table(read, "token-digests")
    # One row per file: its ids before all later files.
    order = Window.orderBy("first_doc", "part")
    files = read.groupBy("first_doc", "part").agg(F.sum("n_tokens").alias("own"))
    files = files.select("first_doc", "part", (F.sum("own").over(order) - F.col("own")).alias("ahead"))
    return read.join(files, ["first_doc", "part"]).select(
        "doc_id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
