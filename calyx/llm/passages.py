"""Removal of passages that occur elsewhere in the corpus, found with FM-indexes.

A window of 35 words is five groups of seven words. Each window is anchored
at the group of seven with the smallest hash among those it holds, so equal
windows have equal anchors and meet in the same shard; all windows of a
document that share an anchor travel together, as one segment. A shard's
index holds the groups of its segments as symbols, and a backward search of
five symbols counts how often a window occurs.

Segments whose anchor occurs once are never looked at again. Equal segments
are indexed once, and a search counts each hit as often as its segment occurs.
Anchors with very many occurrences are split by the hash of the whole window,
so no shard outgrows a task.

Windows are judged on the input, not on what is left. Null texts and texts
without words have no words. Texts shorter than a window are kept whole.
Repeated rows are copies of each other, so all their windows go. Texts of any length are handled
whole. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.llm.fm_index import FmIndex
from calyx.llm.words import Words, map_texts, mix, per_row, window_hashes
from calyx.session import write_table
from calyx.sources.tables import read_table

GROUP = 7
GROUPS = 5
WIDTH = GROUP * GROUPS
SPAN = WIDTH - GROUP
#: Occurrences of an anchor above which its windows are dealt out one by one.
HOT = 20_000
SHARD_SYMBOLS = 1 << 20
ROW = "xxhash64(doc_id, text)"


def _segments(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the group at each word, then anchor, first window and number of windows of each segment."""
    groups = window_hashes(words.hashes(), GROUP)
    count = np.maximum(words.counts - WIDTH + 1, 0)
    begin = np.repeat(words.first[:-1] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
    if not begin.size:
        none = np.zeros(0, np.int64)
        return groups, none, none, none
    least = (groups & np.uint64(0xFFFFFFFFF0000000)) | np.arange(groups.size, dtype=np.uint64)
    step = 1
    while 2 * step <= SPAN + 1:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (np.minimum(least[begin], least[begin + SPAN + 1 - step]) & np.uint64(0xFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (begin[1:] != begin[:-1] + 1)))
    return groups, anchor[new], begin[new], np.diff(np.append(new, begin.size))


def _anchors(batch: pa.RecordBatch) -> dict[str, object]:
    words = Words(batch.column("text"))
    groups, anchor, begin, _ = _segments(words)
    row = np.searchsorted(words.first, begin, "right") - 1
    return {"row": batch.column("row").take(pa.array(row)), "anchor": groups[anchor].astype(np.int64)}


def _repeated_segments(batch: pa.RecordBatch) -> dict[str, object]:
    """Segments whose anchors are listed in ``anchors`` (or, dealt out by window, in ``hot``)."""
    words = Words(batch.column("text"))
    groups, anchor, begin, count = _segments(words)
    row = np.searchsorted(words.first, begin, "right") - 1
    key = groups[anchor]

    def listed(name: str) -> np.ndarray:
        lists = batch.column(name)
        keys = lists.flatten().to_numpy().astype(np.uint64)
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
        return np.isin(mix(key) + row.astype(np.uint64), mix(keys) + owner.astype(np.uint64))

    hot, use = listed("hot"), listed("anchors")
    size = np.where(hot, count, 1)[use | hot]
    pick = np.repeat(np.flatnonzero(use | hot), size)
    begin = begin[pick] + np.where(hot[pick], np.arange(pick.size) - np.repeat(np.cumsum(size) - size, size), 0)
    count = np.where(hot[pick], 1, count[pick])
    row, key = row[pick], key[pick]
    small = groups.astype(np.uint32)
    symbols = [small[a:a + n + SPAN].tobytes() for a, n in zip(begin, count)]
    windows = window_hashes(words.hashes(), WIDTH)
    key = np.where(hot[pick], windows[begin] if begin.size else key, key)
    return {"row": batch.column("row").take(pa.array(row)), "place": begin - words.first[row], "key": key.astype(np.int64),
            "symbols": pa.array(symbols, pa.binary())}


def _search(segments: pa.Table) -> pa.Table:
    """For each distinct segment of a shard, a bit for each window that occurs more than once."""
    symbols = [np.frombuffer(s.as_buffer(), np.uint32) for s in segments.column("symbols").combine_chunks()]
    length = np.fromiter(map(len, symbols), np.int64, len(symbols))
    dense = np.unique(np.concatenate(symbols), return_inverse=True)[1] + 1
    # Every seventh group follows the other, so that a window is five symbols in a row; 0 parts the sequences.
    start = np.cumsum(length) - length
    owner = np.repeat(np.arange(length.size), length)
    inside = np.arange(dense.size) - start[owner]
    order = np.lexsort((inside, inside % GROUP, owner))
    lane = owner[order] * GROUP + inside[order] % GROUP
    shift = np.cumsum(np.append(0, lane[1:] != lane[:-1]))
    text = np.zeros(dense.size + int(shift[-1]) + 1, np.int64)
    text[np.arange(dense.size) + shift] = dense[order]
    window = np.flatnonzero(inside < length[owner] - SPAN)
    index = FmIndex(text)
    low, high = index.find(dense[window[:, None] + GROUP * np.arange(GROUPS)])
    # A suffix counts as often as its segment occurs in the corpus.
    copies = np.zeros(text.size, np.int64)
    copies[np.arange(dense.size) + shift] = segments.column("copies").to_numpy()[owner[order]]
    before = np.append(0, np.cumsum(copies[index.order]))
    found = before[high] - before[low] > 1
    bits = np.bincount(owner[window], np.where(found, 2.0 ** inside[window], 0), length.size).astype(np.int64)
    return pa.table({"key": segments.column("key"), "content": segments.column("content"), "repeated": bits}).filter(pa.array(bits > 0))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search the rows, which come sorted by key, in shards of whole keys."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("symbols").nbytes // 4
        if size >= SHARD_SYMBOLS:
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield from _search(table.slice(0, whole)).to_batches()
                held = table.slice(whole).to_batches()
                size = sum(b.num_rows for b in held) * 45
    if held and sum(b.num_rows for b in held):
        yield from _search(pa.Table.from_batches(held)).to_batches()


def _without_repeats(batch: pa.RecordBatch) -> dict[str, object]:
    """Remove the words that repeated windows cover."""
    words = Words(batch.column("text"))
    marks, lists = np.zeros(words.starts.size + 1, np.int64), batch.column("found")
    flat, owner = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    if len(flat):
        place, bits = (flat.field(k).to_numpy() for k in (0, 1))
        at, shift = np.nonzero((bits[:, None] >> np.arange(SPAN + 1)) & 1)
        begin = words.first[owner[at]] + place[at] + shift
        np.add.at(marks, begin, 1)
        np.add.at(marks, begin + WIDTH, -1)
    gone = np.cumsum(marks)[:-1] > 0
    # The kept words' bytes, each followed by a space but for the last of a row.
    kept = np.flatnonzero(~gone)
    length = words.ends[kept] - words.starts[kept] + 1
    out = np.cumsum(length)
    place = np.arange(int(length.sum())) + np.repeat(words.starts[kept] - out + length, length)
    data = np.append(words.data, np.uint8(32))[place]
    data[out - 1] = 32
    ends = np.append(0, out)[np.searchsorted(kept, words.first)]
    raw = data.tobytes()
    texts = [raw[a:max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]
    return {"row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_words": words.counts.astype(np.int64),
            "n_removed": per_row(gone, words.first), "kept": pa.array(texts, pa.binary()).cast(pa.string())}


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_words, n_removed, kept`` of each row of ``doc_id, text``.

    ``kept`` is the words outside repeated windows, joined by spaces; ``row`` is the hash of id and text.
    """
    docs = docs.select("doc_id", "text", F.expr(ROW).alias("row"))
    every = map_texts(docs, _anchors, "row long, anchor long", keep=("row",))
    # Joined rather than counted in a window, so that the rows of a frequent anchor need not meet in one task.
    common = write_table(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "common-anchors")
    anchors = (every.join(common, "anchor").groupBy("row").agg(F.collect_set(F.when(F.col("n") <= HOT, F.col("anchor"))).alias("anchors"),
                                   F.collect_set(F.when(F.col("n") > HOT, F.col("anchor"))).alias("hot")))
    segments = write_table(
        map_texts(docs.join(anchors, "row"), _repeated_segments, "row long, place long, key long, symbols binary",
                  keep=("row", "anchors", "hot")).withColumn("content", F.xxhash64("symbols")), "segments")
    distinct = segments.groupBy("key", "content").agg(F.count("*").alias("copies"), F.first("symbols").alias("symbols"))
    repeated = (distinct.repartition("key").sortWithinPartitions("key").select("key", "content", "copies", "symbols")
                .mapInArrow(_shards, "key long, content long, repeated long"))
    found = (segments.select("row", "place", "key", "content").join(repeated, ["key", "content"])
             .groupBy("row").agg(F.collect_set(F.struct("place", "repeated")).alias("found")))
    return map_texts(docs.join(found, "row", "left"), _without_repeats,
                     "row long, doc_id long, n_words long, n_removed long, kept string", keep=("row", "doc_id", "found"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a checksum of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def corpus_without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with repeated passages cut out; those without any keep their text as it is."""
    cut = remove_repeated_passages(docs).where("n_removed > 0").select(F.col("row").alias("cut_row"), F.col("kept").alias("cut_text")).distinct()
    rest = docs.select(F.struct("*").alias("doc"), F.expr(ROW).alias("row")).join(cut, F.col("row") == F.col("cut_row"), "left")
    text = F.coalesce("cut_text", F.col("doc.text"))
    return rest.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
