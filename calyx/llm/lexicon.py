"""Token ids of whole texts, with every distinct piece of text encoded once per process.

A piece is a run of white space and the characters up to the next run. The
split patterns of the tokenizers used here never join characters across the
start of such a run, so pieces can be encoded on their own. Where white space
beyond ASCII may precede a run, the text is not cut.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from calyx.llm.words import SPACE, span_hashes, text_bytes

#: Pieces kept per process; beyond it the table starts anew. Results don't depend on it.
MAX_PIECES = 500_000
#: Pieces that the library encodes as one text.
JOINED = 256

#: Turns the pieces ``data[begin:end]`` into all their ids in a row and how many each piece has.
Encode = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def piece_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Begin of each piece, and the end of the last."""
    space = SPACE[data]
    cut = np.zeros(data.size + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cut)
    at = at[data[at - 1] >= 0x80]  # after a character beyond ASCII, which may be white space too
    two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    cut[at[((two == 0xC2) & np.isin(data[at - 1], (0x85, 0xA0))) | np.isin(three, (0xE1, 0xE2, 0xE3))]] = False
    cut[offsets] = True
    return np.flatnonzero(cut)


def one_by_one(encode: Callable[[list[str]], list[list[int]]]) -> Encode:
    """For an ``encode`` that turns a list of pieces into lists of ids."""
    def run(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        found = encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(begins.tolist(), ends.tolist())])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths

    return run


def joined(library: Tokenizer) -> Encode:
    """Encode many pieces as one text with the library, in about half the time that it takes for one by one.

    Pieces are joined where :func:`piece_edges` would part them again. Tokens
    of a byte-level tokenizer have a character for each byte, so their lengths
    tell where a piece ends. If they don't, as with other tokenizers, the
    pieces are encoded one by one.
    """
    vocabulary = library.get_vocab()
    sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    encode = lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]

    def run(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        stops = np.cumsum(ends - begins)
        text = data[np.repeat(ends - stops, ends - begins) + np.arange(stops[-1])]
        cut = np.ones(text.size + 1, bool)
        cut[piece_edges(text, np.array([0, text.size]))] = False
        cut[stops[JOINED - 1::JOINED]] = cut[[0, -1]] = True
        bounds = np.concatenate([[0], stops])
        bounds = bounds[cut[bounds]]
        raw = text.tobytes()
        found = encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
        ids = np.concatenate([np.array(i, np.int32) for i in found])
        reached = np.cumsum(sizes[ids])
        last = np.searchsorted(reached, stops)
        if not reached.size or reached[-1] != stops[-1] or (reached[last] != stops).any():
            return one_by_one(encode)(data, begins, ends)
        return ids, np.diff(last, prepend=-1)

    return run


class Lexicon:
    """Maps pieces to token ids; ``encode`` gives those of new pieces.

    ``edges`` gives the begin of each piece, for tokenizers that join characters in other ways.
    """

    def __init__(self, encode: Encode,
                 edges: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_edges) -> None:
        self.encode = encode
        self.edges = edges
        self._clear()

    def _clear(self) -> None:
        self.keys, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        new, lengths = self.encode(data, begins, ends)
        at = np.searchsorted(self.keys, keys)
        self.entry = np.insert(self.entry, at, np.arange(keys.size) + self.begin.size - 1)
        self.keys = np.insert(self.keys, at, keys)
        self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(lengths))
        self.ids = np.append(self.ids, new)

    def token_ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the offset of each text's first; null is empty."""
        data, offsets = text_bytes(column)
        edges = self.edges(data, offsets)
        if edges.size < 2:
            return np.zeros(0, np.int32), np.zeros(offsets.size, np.int64)
        keys, first, piece = np.unique(span_hashes(data, edges[:-1], edges[1:]), return_index=True, return_inverse=True)
        if self.keys.size > MAX_PIECES:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(keys.size, bool)
        new[at < self.keys.size] = self.keys[at[at < self.keys.size]] != keys[at < self.keys.size]
        if new.any():
            self._learn(keys[new], data, edges[first[new]], edges[first[new] + 1])
            at = np.searchsorted(self.keys, keys)
        entry = self.entry[at][piece]
        lengths = self.begin[entry + 1] - self.begin[entry]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.begin[entry] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(edges, offsets)]
