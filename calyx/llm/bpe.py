"""BPE encoding of distinct words over a trie of their prefixes, and decoding.

The last token of an encoded prefix decides how the encoding goes on: a token
may follow another exactly if both stay as they are when their joined text is
encoded. So words are walked in sorted order, which is depth first through
the trie of their prefixes, and the last token of each prefix is worked out
once for all words that share it. A word's tokens are then read off backwards.

Normalising and splitting follow the tokenizer file by way of its library.
Null and empty texts have no tokens and decode to an empty text. Repeated
rows are encoded alike. Long texts are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from calyx.llm.lexicon import Lexicon, one_by_one
from calyx.llm.words import map_texts
from calyx.sources.tables import read_table

MAX_PAIRS = 250_000
#: Text bytes encoded at once: the more new words meet, the more prefixes they share.
SLICE_BYTES = 1 << 20
PRINTABLE = re.compile(r"[\t-\r -~]*").fullmatch


class TrieEncoder:
    """Encodes words by the merges of a BPE tokenizer file with word ends."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.merges = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): rank for rank, m in enumerate(model["merges"])}
        self.library = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.text = {i: t for t, i in self.vocab.items()}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocab)
        self.joins: dict[tuple[str, str], bool] = {}
        whole = [t for t in self.vocab if self.merge(self.symbols(t)) == [t]]
        self.final = {t.removesuffix(self.end): t for t in whole if t.endswith(self.end) and t != self.end}
        ending = set(self.final.values()) if self.end else ()
        self.inner = {t: t for t in whole if t not in ending}
        split = [p["pattern"]["Regex"] for p in parts["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        lower = any(n["type"] == "Lowercase" for n in parts["normalizer"].get("normalizers", []))
        self.plain = re.compile(split[0].replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9")
                                .replace("[[", "[").replace("]]", "]"), re.ASCII).findall if split and lower else None

    def symbols(self, token: str) -> list[str]:
        """The characters of a token, its end-of-word mark with the last."""
        if self.end and token.endswith(self.end) and token != self.end:
            body = token.removesuffix(self.end)
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge neighbours, the earliest learned merge first."""
        while len(symbols) > 1:
            ranks = [self.merges.get(pair, len(self.merges)) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == len(self.merges):
                break
            at = ranks.index(best)
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def follows(self, left: str, right: str) -> bool:
        """Whether both tokens stay when their joined text is encoded."""
        stays = self.joins.get((left, right))
        if stays is None:
            if len(self.joins) > MAX_PAIRS:
                self.joins.clear()
            stays = self.joins[left, right] = self.merge(self.symbols(left) + self.symbols(right)) == [left, right]
        return stays

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Token ids of each word."""
        found, before = {}, ""
        last = [""]  # the last token of each prefix of the word at hand
        inner, final, joins, longest = self.inner, self.final, self.joins, self.longest
        for word in sorted(words):
            size, shared = len(word), min(len(last), len(word)) - 1
            while shared and not word.startswith(before[:shared]):
                shared -= 1
            del last[shared + 1:]
            for end in range(shared + 1, size + 1):
                tokens = inner if end < size else final
                for begin in range(end - longest if end > longest else 0, end):
                    token = tokens.get(word[begin:end])
                    if token is not None:
                        stays = not begin or joins.get((last[begin], token))
                        if stays or (stays is None and self.follows(last[begin], token)):
                            last.append(token)
                            break
                else:
                    raise ValueError(f"no token for {word[:end]!r}")
            token, at, ids = last.pop(), size + len(self.end), []
            while True:
                ids.append(self.vocab[token])
                at -= len(token)
                if not at:
                    break
                token = last[at]
            ids.reverse()
            found[word], before = ids, word
        return found

    def words(self, part: str) -> list[str]:
        """The words of a text without special tokens; plain ASCII needs no help from the library."""
        if self.plain and PRINTABLE(part):
            return self.plain(part.lower())
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each piece of text."""
        split: list[list[str | int]] = []
        for piece in pieces:
            parts = self.specials.split(piece) if self.specials and "<" in piece else [piece]
            words: list[str | int] = []
            for part in parts:
                if part in self.special:
                    words.append(self.special[part])
                elif part:
                    words += self.words(part)
            split.append(words)
        ids = self.encode_words({w for words in split for w in words if isinstance(w, str)})
        return [[i for w in words for i in ((w,) if isinstance(w, int) else ids[w])] for words in split]


@cache
def _worker_state(definition: str) -> tuple[Lexicon, pa.Array]:
    encoder = TrieEncoder(definition)
    size = encoder.library.get_vocab_size()
    return Lexicon(one_by_one(encoder.encode_pieces)), pa.array([encoder.library.id_to_token(i) or "" for i in range(size)])


def encode_texts(docs: DataFrame, definition: str, decode: bool = True) -> DataFrame:
    """``doc_id``, token ``ids`` and, if asked for, the ``decoded`` text of every whole text.

    ``definition`` is the content of a tokenizer file that has no decoder:
    decoding joins the tokens with spaces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        lexicon, tokens = _worker_state(shared.value)
        ids, offsets = lexicon.token_ids(batch.column("text"))
        offsets = pa.array(offsets.astype(np.int32))
        made = {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids))}
        if decode:
            made["decoded"] = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(pa.array(ids))), " ")
        return made

    return map_texts(docs, run, "doc_id long, ids array<int>" + ", decoded string" * decode, limit=SLICE_BYTES)


def read_definition(folder: str | None, name: str) -> str:
    """Content of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and checksums of every document's token ids and decoded text."""
    return encoded_corpus(spark, read_table(spark, data_dir, "documents"), data_dir, tokenizer_dir)


def encoded_corpus(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """As ``encoded_documents``, for any table of documents."""
    encoded = encode_texts(docs, read_definition(tokenizer_dir, "word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
