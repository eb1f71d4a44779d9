"""Spelling variants: words of a corpus that differ by one letter, and the form that each most likely stands for.

A word's near words are those with exactly one letter more, less or replaced.
They are found in shards of the vocabulary by a bit-sliced index: for each
position and letter, a row of bits says which words have it there. For every
word, rows of bits are carried along its letters: which words agree so far,
and which agree but for one letter replaced, one more or one less. Words with
one more or less are read one position further on or back. Each step handles
64 words of the index with one machine word, and all words of the shard that
look for others at once.

Two words that are one letter apart share the first half of the shorter one's
length or the rest of it. So words are dealt to shards by these halves, and
halves with very many words are compared in blocks.

A word's form is its most frequent near word, if that is at least ``ratio``
times as frequent. Its root is where following forms ends; as frequencies at
least double on the way, that takes few steps. Null texts have no words.
Repeated rows count as often as they occur. Words of any length are compared
whole. An empty table has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calyx.session import write_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words from which a shard is searched, and that one block of a frequent half holds.
SHARD_WORDS = 4096
#: Letters that the words of a shard may have together, filled up to the longest.
SHARD_LETTERS = 1 << 18


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters in a text, with A to Z in lower case."""
    upper = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(f"({LETTERS})"), F.lit(1))


def one_letter_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i, j`` of all pairs of words that differ by one letter more, less or replaced, both ways round."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(length, kind="stable")
    length = length[order]
    longest = int(length[-1])
    codes = np.zeros((length.size, longest + 2), np.uint32)
    flat = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(length.size), length)
    codes[row, np.arange(flat.size) - np.repeat(np.cumsum(length) - length, length)] = flat
    letters, codes[:] = np.unique(codes, return_inverse=True)[0], np.searchsorted(np.unique(codes), codes)
    pad = -length.size % 64

    def bits(flags: np.ndarray) -> np.ndarray:
        """Flags of all words, 64 to a number."""
        return np.packbits(np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, pad)]), axis=-1, bitorder="little").view(np.uint64)

    every = np.arange(letters.size)[:, None]
    index = {at: bits(codes[:, at] == every) for at in (0, 1)}  # by letter, at each position that is in use
    nothing = np.zeros_like(index[0])
    same = np.repeat(bits(np.ones((1, length.size), bool)), length.size, axis=0)
    replaced, more, less = (np.zeros_like(same) for _ in range(3))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    done = 0
    for at in range(longest):
        here, after, before = index[at], index[at + 1], index.get(at - 1, nothing)
        letter = codes[done:, at]
        fits = here[letter]
        less = (less & before[letter]) | same
        more = (more | same) & after[letter]
        replaced = (replaced & fits) | (same & ~fits)
        same = same & fits
        ended = int(np.searchsorted(length, at + 1, "right")) - done
        if ended:
            by_length = [bits(length[None, :] == at + 1 + change) for change in (-1, 0, 1)]
            near = (less[:ended] & by_length[0]) | (replaced[:ended] & by_length[1]) | ((more[:ended] | same[:ended]) & by_length[2])
            word, block = np.nonzero(near)
            hit, bit = np.nonzero(np.unpackbits(near[word, block][:, None].view(np.uint8), axis=1, bitorder="little"))
            found.append((order[word[hit] + done], order[block[hit] * 64 + bit]))
            done += ended
            same, replaced, more, less = (x[ended:] for x in (same, replaced, more, less))
        index.pop(at - 1, None)
        index[at + 2] = bits(codes[:, at + 2] == every) if at + 2 < codes.shape[1] else nothing
    i, j = (np.concatenate(x) for x in zip(*found))
    return i, j


def _near_in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, near, near_n`` from rows sorted by length and half, in shards of whole halves."""

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        column = table.column("word").combine_chunks()
        _, first = np.unique(column.to_numpy(zero_copy_only=False).astype(object), return_index=True)
        table = table.take(pa.array(first))
        i, j = one_letter_apart(table.column("word").to_pylist())
        word, n = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        for at in range(0, i.size, 1 << 16):
            a, b = (pa.array(x[at:at + (1 << 16)]) for x in (i, j))
            yield pa.RecordBatch.from_arrays([word.take(a), word.take(b), n.take(b)], names=["word", "near", "near_n"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        # The longest word comes last, as rows are sorted by length.
        while rows * max(64, batch.column("length")[-1].as_py()) >= SHARD_LETTERS or rows >= SHARD_WORDS:
            table = pa.Table.from_batches(held)
            half = table.column("half").to_numpy()
            new = np.flatnonzero(np.append(True, half[1:] != half[:-1]))
            longest = np.maximum(64, table.column("length").to_numpy())
            full = (np.arange(1, rows + 1) * longest >= SHARD_LETTERS) | (np.arange(rows) >= SHARD_WORDS - 1)
            ends = new[new > np.argmax(full)]
            if not ends.size:
                break
            yield from search(table.slice(0, int(ends[0])))
            held, rows = table.slice(int(ends[0])).to_batches(), rows - int(ends[0])
            if not rows:
                break
    if rows:
        yield from search(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of the distinct words of ``word, n`` that are one letter apart."""
    size = F.length("word")
    halves = F.explode(F.flatten(F.transform(F.array(size, size - 1), lambda shorter: F.array(
        F.struct(shorter.alias("length"), F.xxhash64(shorter, F.lit("first"), F.substring("word", F.lit(1), F.floor(shorter / 2).cast("int"))).alias("half")),
        F.struct(shorter.alias("length"), F.xxhash64(shorter, F.lit("rest"), F.right(F.col("word"), F.ceil(shorter / 2).cast("int"))).alias("half"))))))
    dealt = words.select("word", "n", halves.alias("at")).select("word", "n", "at.length", "at.half")
    blocks = dealt.groupBy("half").agg(F.count("*").alias("rows")).where("rows > 1").select("half", F.ceil(F.col("rows") / SHARD_WORDS).cast("int").alias("parts"))
    cut = (dealt.join(blocks, "half").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("word", "n", "length", F.xxhash64("half", F.least("part", "other"), F.greatest("part", "other")).alias("half")))
    return (cut.repartition("half").sortWithinPartitions("length", "half")
            .mapInArrow(_near_in_shards, "word string, near string, near_n long").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where following forms ends. Each pass doubles the steps taken."""
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        now = write_table(now, "roots")
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        now = now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the distinct words in ``word``, one row an occurrence.

    Words shorter or rarer than asked for are left out. Equally frequent near words are ordered by code points.
    """
    counted = write_table(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                          .where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    chosen = form_n >= F.col("n") * F.lit(ratio)
    found = write_table(counted.join(near, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, form_n).alias("form_n")), "near-words")
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
