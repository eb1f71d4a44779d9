"""Alignment of the tokens that two tokenizers give the same texts.

Both tokenizers encode a space and the text. A pointer into the tokens of the
first (A) and one into those of the second (B) move along each document: the
one whose token ends earlier moves on, and where both tokens end at the same
byte, the document is cut and the two tokens are linked. One NumPy vector
holds the pointers of all documents of a batch, so each step moves them all;
finished ones leave the vector. Long documents get a pair of pointers every
few hundred tokens, from places where both tokenizers end.

Special tokens' strings in a text are plain text. Null and empty texts have
no tokens, and neither have texts that a tokenizer doesn't give back byte for
byte. Texts of any length are aligned whole. Repeated rows are aligned alike,
and each counts. Only id and text are read, so other columns may have any
name. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from calyx.llm.bpe import read_definition
from calyx.llm.lexicon import Lexicon, joined, one_by_one
from calyx.llm.words import map_texts, per_row, text_bytes
from calyx.session import write_table
from calyx.sources.tables import read_table

#: Tokens of A after which a document gets another pair of pointers.
STRIDE = 256
ALIGNED = "doc_id long, n_a long, n_b long, groups string, links array<struct<a: int, b: int>>"


class TokenBytes:
    """The bytes of each token of a vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.begin = np.cumsum(self.length) - self.length

    def joined(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all tokens in a row, and where each ends."""
        length = self.length[ids]
        ends = np.cumsum(length)
        return self.data[np.repeat(self.begin[ids] - ends + length, length) + np.arange(int(length.sum()))], ends


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokenizer(definition: str) -> tuple[Lexicon, TokenBytes]:
    """A byte-level BPE tokenizer from the content of its file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    library.encode_special_tokens = True
    codes = byte_characters()
    tokens = [library.id_to_token(i) or "" for i in range(library.get_vocab_size())]
    return (Lexicon(joined(library)),
            TokenBytes([bytes(codes[c] for c in t) if all(c in codes for c in t) else t.encode() for t in tokens]))


def _space_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Begin of each run of spaces and what follows it, and the end of the last."""
    cut = np.zeros(data.size + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    cut[offsets] = True
    return np.flatnonzero(cut)


def piece_tokenizer(model: bytes) -> tuple[Lexicon, TokenBytes]:
    """A sentencepiece tokenizer from the content of its file; it puts a space before each text by itself."""
    library = SentencePieceProcessor(model_proto=model)
    tokens = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any("▁" in t.lstrip("▁") for t in tokens):
        raise ValueError("a piece holds a space after another character, so texts can't be cut at spaces")
    space = [library.piece_to_id("▁")]  # a last space, which would be an empty text of its own
    return (Lexicon(one_by_one(lambda pieces: [ids or space for ids in library.encode([p[1:] for p in pieces], num_threads=1)]), _space_edges),
            TokenBytes([bytes([int(t[1:-1], 16)]) if library.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(tokens)]))


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of A and of B that end together.

    ``a_ends`` and ``b_ends`` are the byte offsets at which the tokens of all
    documents end, ``first`` the number of A's tokens before each document.
    """
    more = np.arange(STRIDE, a_ends.size, STRIDE)
    starts = np.unique(np.concatenate([first[:-1], more]))
    starts = starts[starts < a_ends.size]
    before = np.append(0, a_ends)[starts]
    b = np.searchsorted(b_ends, before, "right")
    both = np.append(0, b_ends)[b] == before
    a, b = starts[both], b[both]
    stop = np.append(a[1:], a_ends.size)
    cuts: list[tuple[np.ndarray, np.ndarray]] = []
    while a.size:
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        cuts.append((a[cut], b[cut]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.sort(np.concatenate(x)) for x in zip(*cuts)) if cuts else (np.zeros(0, np.int64),) * 2


def _group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray,
                 a_first: np.ndarray, b_first: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` of each document."""
    size = a_ids.size + b_ids.size
    ids, mark = np.empty(size, np.int32), np.zeros(size, np.int64)
    a_group, b_group = (np.searchsorted(cut, np.arange(n)) for cut, n in ((a_cut, a_ids.size), (b_cut, b_ids.size)))
    a_at = np.arange(a_ids.size) + np.append(0, b_cut + 1)[a_group]
    b_at = np.arange(b_ids.size) + (a_cut + 1)[b_group]
    ids[a_at], ids[b_at] = a_ids, b_ids
    mark[a_at[a_cut]], mark[b_at[b_cut]] = 1, 2
    first = a_first + b_first
    last = first[1:][np.diff(first) > 0] - 1
    mark[last] = 3
    parts = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(mark)), "")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), parts), "")


@cache
def _worker_tokenizers(definition: str, model: bytes) -> tuple[tuple[Lexicon, TokenBytes], tuple[Lexicon, TokenBytes]]:
    return byte_level_tokenizer(definition), piece_tokenizer(model)


def aligned_texts(docs: DataFrame, definition: str, model: bytes, checksum: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, groups, links`` of each row of ``doc_id, text``.

    A is the byte-level tokenizer of ``definition``, B the sentencepiece one
    of ``model``. ``groups`` lists the ids between cuts, as in
    ``a1,a2|b1;a3|b2,b3``, or with ``checksum`` the SHA-256 of that text, which
    is much shorter (both are empty without tokens). ``links`` has the ids of
    the two tokens that end at each cut.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        (a_lexicon, a_bytes), (b_lexicon, b_bytes) = _worker_tokenizers(*shared.value)
        text = batch.column("text").fill_null("")
        spaced = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
        data, offsets = text_bytes(spaced)
        sides = []
        same = np.ones(len(text), bool)
        for lexicon, tokens in ((a_lexicon, a_bytes), (b_lexicon, b_bytes)):
            ids, first = lexicon.token_ids(spaced)
            got, ends = tokens.joined(ids)
            got_first = np.append(0, ends)[first]
            length = np.diff(offsets)
            level = np.diff(got_first) == length
            kept = np.repeat(level, length)  # bytes of texts whose length agrees
            wrong = np.zeros(data.size + 1, np.int64)
            wrong[:-1][kept] = data[kept] != got[np.repeat(level, np.diff(got_first))]
            same &= level & (per_row(wrong, offsets) == 0)
            sides.append((ids, first))
        made = []
        for (ids, first), tokens in zip(sides, (a_bytes, b_bytes)):
            count = np.diff(first)
            ids = ids[np.repeat(same, count)]
            made.append((ids, np.append(0, np.cumsum(count * same)), np.cumsum(tokens.length[ids])))
        (a_ids, a_first, a_ends), (b_ids, b_first, b_ends) = made
        a_cut, b_cut = common_ends(a_ends, b_ends, a_first)
        links = pa.StructArray.from_arrays([pa.array(a_ids[a_cut]), pa.array(b_ids[b_cut])], names=["a", "b"])
        groups = _group_texts(a_ids, b_ids, a_cut, b_cut, a_first, b_first)
        if checksum:
            groups = pa.array([sha256(g).hexdigest() if g else "" for g in groups.cast(pa.binary()).to_pylist()], pa.string())
        return {"doc_id": batch.column("doc_id"), "n_a": np.diff(a_first), "n_b": np.diff(b_first), "groups": groups,
                "links": pa.ListArray.from_arrays(pa.array(np.searchsorted(a_cut, a_first).astype(np.int32)), links)}

    return map_texts(docs, run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n``: how many links of the corpus hold each pair of ids.

    Of two tokens that end together one is the end of the other, so there are
    at most as many pairs as the tokens of both vocabularies have bytes.
    """
    return (aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("n")))


def with_link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to ``aligned``.

    ``count_sum`` adds up the counts of a document's links; ``n_best`` is how
    many of them have the highest count of their token of B. The counts are
    as bounded as the vocabularies, so every executor gets them all. The
    column ``row`` of ``aligned`` has to tell its rows apart, also when they
    are read again. Spark joins the links one by one, so the memory of a task
    doesn't depend on how many its documents have.
    """
    ranked = counts.withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy("b"))).cast("long"))
    scores = (aligned.select("row", F.explode("links").alias("link")).select("row", "link.a", "link.b")
              .join(F.broadcast(ranked), ["a", "b"]).groupBy("row")
              .agg(F.count("*").alias("n_links"), F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")))
    return aligned.join(scores, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document under two tokenizers, with a checksum of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents")
    aligned = aligned_texts(docs, read_definition(folder, "byte_bpe_50k.json"), model, checksum=True)
    kept = write_table(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")
    return with_link_scores(kept, link_counts(kept)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
