"""Documents with nearly the same word n-grams, joined by way of parity sketches.

The set of a document's n-grams (shingles) is dealt by hash into as many
pieces as two linked sets can differ in shingles, and one more. So at least
one piece is the same in both, and its parity (the XOR of the shingle hashes)
is a key to join on. Pieces depend on the size band of the smaller document.
Sets below ``SMALL`` use their smallest shingle hashes as keys instead.

Candidates pass a second parity sketch, in which each shingle flips one bit:
the number of unequal bits is never above the number of shingles that only
one set has. What passes is verified on the sets themselves.

Equal sets are one node from the start. In each group of nodes with a common
key, every node is first compared with the smallest; what this links counts
as one component. Nodes of different components are then compared in blocks,
first each with its likeliest partner, and last with all that the bound lets
through. So a large group of near copies never becomes a table of all its
pairs, and yet no link between components is missed. A node is in the groups
of many keys, so these get a folded sketch of it first, and the full one only
where that leaves a possible partner.

Texts with fewer words than the width have one shingle, the whole sequence.
Null texts and texts without words have none and are linked with nothing.
Rows that repeat a document are linked like copies, and so are rows without
an id. Only ASCII letters are lower-cased. Texts of any length are compared
whole. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.llm.graph import components, merged_components
from calyx.llm.passages import ROW
from calyx.llm.words import Words, map_texts, mix, whole_windows, window_hashes
from calyx.session import scratch_tables, write_table
from calyx.sources.tables import read_table

WIDTH = 5
SMALL = 64
#: Pieces that are keys at least, as equal pieces may hold no shingle.
LEAST_KEYS = 48
BLOCK = 2048
#: Nodes of a group that shares its block with others.
FEW = 64
#: Numbers of 64 bits in the sketch that sorts out most pairs before the full one is read.
COARSE = 16
#: Pairs looked at, or numbers of sketches compared, in one step.
AT_ONCE = 1 << 19


def _sets(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, and each row's offset."""
    words = Words(column, lower=True)
    hashes = words.hashes()
    at = whole_windows(words.first, width)
    keys, rows = window_hashes(hashes, width)[at], words.rows()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    whole = [mix(window_hashes(hashes[words.first[i]:words.first[i + 1]], int(words.counts[i]))) for i in short]
    keys, rows = np.concatenate([keys, *whole]), np.concatenate([rows, short])
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(keys.size, bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def _node(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for each set, equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).astype(np.int64)


def _bits(keys: np.ndarray) -> bytes:
    """Parity of the shingles in each of at least eight times as many bits as there are shingles."""
    size = 1 << max(6, int(8 * keys.size - 1).bit_length())
    odd = np.bincount((keys & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """The sketch in ``width`` numbers: the parity of the shingles in fewer bits."""
    return np.bitwise_xor.reduce(bits.reshape(-1, width), axis=0)


def _band(size: np.ndarray) -> np.ndarray:
    """Band ``b`` holds the sizes from ``SMALL << b`` to twice that."""
    return np.floor(np.log2(np.maximum(size, SMALL) / SMALL)).astype(np.int64)


def _join_keys(keys: np.ndarray, offsets: np.ndarray, pick: np.ndarray) -> pa.Array:
    """For each set a list of keys, of which linked sets share at least one; empty but for those in ``pick``."""
    rows, size = offsets.size - 1, np.diff(offsets)[pick]
    pick, size = pick[size > 3], size[size > 3]  # smaller ones only link with equal sets
    found, owner = [], []
    for lower in (0, 1):  # meet larger documents in the own band, smaller ones maybe in the one below
        band = _band(size) - lower
        reach = np.where(lower, np.ceil(size / 1.25) < (SMALL << np.maximum(band + 1, 0)), True) & (size >= SMALL) & (band >= 0)
        who = np.flatnonzero(reach)
        if who.size:
            pieces = (SMALL << band[who]) // 2
            most = np.minimum(size[who], (SMALL << (band[who] + 1)) - 1) // 4 + 1
            most = np.minimum(pieces, np.maximum(most, LEAST_KEYS))
            count = size[who]
            place = np.arange(int(count.sum())) + np.repeat(offsets[pick[who]] - np.cumsum(count) + count, count)
            row = np.repeat(np.arange(who.size), count)
            piece = (keys[place] >> np.uint64(32)).astype(np.int64) % pieces[row]
            use = piece < most[row]
            row, piece, value = row[use], piece[use], keys[place[use]]
            order = np.argsort(row << 32 | piece)
            row, piece, value = row[order], piece[order], mix(value[order])
            start = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (piece[1:] != piece[:-1])))
            parity = np.bitwise_xor.reduceat(value, start)
            found.append(mix(parity + (piece[start] * 64 + band[who][row[start]]).astype(np.uint64)))
            owner.append(pick[who[row[start]]])
    # Up to a quarter above SMALL a set may have a small partner.
    few = np.flatnonzero(size < SMALL * 1.25)
    first = size[few] - np.ceil(0.8 * size[few] - 1e-9).astype(np.int64) + 1
    place = np.arange(int(first.sum())) + np.repeat(offsets[pick[few]] - np.cumsum(first) + first, first)
    found.append(mix(keys[place] + np.uint64(1)))
    owner.append(np.repeat(pick[few], first))
    found, owner = np.concatenate(found).astype(np.int64), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(found[order]))


def _summaries(batch: pa.RecordBatch) -> dict[str, object]:
    """Size, node and join keys of each row's set; of equal sets in a batch only the first gets keys."""
    keys, offsets = _sets(batch.column("text"))
    node = _node(keys, offsets)
    return {"row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_shingles": np.diff(offsets), "node": node,
            "keys": _join_keys(keys, offsets, np.unique(node, return_index=True)[1])}


def _linked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, two = batch.column("set_a"), batch.column("set_b")
        keep = []
        for x, y in zip(one, two):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = int((y[np.minimum(np.searchsorted(y, x), y.size - 1)] == x).sum())
            keep.append(100 * common >= 80 * (x.size + y.size - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compared(pairs: DataFrame) -> DataFrame:
    """The pairs of ``a, b, set_a, set_b`` whose sets are similar enough."""
    return write_table(pairs.select("a", "b", "set_a", "set_b").mapInArrow(_linked_pairs, "a long, b long"), "links")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough.

    The pairs are written first, so that Spark knows when they are few and leaves the sets where they are.
    The sets that they name are written too, as both joins would otherwise move all sets.
    """
    pairs = write_table(pairs, "pairs")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    named = write_table(sets.select("node", "shingles").join(ends, "node", "left_semi"), "named-sets")
    a, b = (named.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    return _compared(pairs.join(a, "a").join(b, "b"))


def _apart(sketch: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many bits differ in each pair of rows."""
    step = max(1, AT_ONCE // sketch.shape[1])
    return np.concatenate([np.zeros(0, np.int64), *(np.bitwise_count(sketch[i[k:k + step]] ^ sketch[j[k:k + step]]).sum(axis=1, dtype=np.int64)
                                                    for k in range(0, i.size, step))])


def _partners(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers of pairs with the same key but different components that may be linked, and how many bits differ.

    A pair comes once, and all pairs with the same first row come together.
    """
    keys, roots, sizes, parts = (table.column(c).to_numpy() for c in ("key", "root", "size", "part"))
    sketches = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("bits").combine_chunks()]
    crossing = parts.min() != parts.max()
    _, group = np.unique(keys, return_inverse=True)
    widths = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(widths, group, np.fromiter(map(len, sketches), np.int64, len(sketches)))
    for width in np.unique(widths):
        rows = np.flatnonzero(widths[group] == width)
        key, root, size, part = group[rows], roots[rows], sizes[rows], parts[rows]
        bits = np.stack([_folded(sketches[k], width) for k in rows])
        levels = [bits] if width <= COARSE else [np.bitwise_xor.reduce(bits.reshape(rows.size, -1, COARSE), axis=1), bits]
        _, kind, count = np.unique(root, return_inverse=True, return_counts=True)
        main = kind == np.argmax(count)
        rest = np.flatnonzero(~main)
        step = max(1, AT_ONCE // rows.size)
        for at in range(0, rest.size, step):
            i = rest[at:at + step, None]
            near = (key == key[i]) & (kind != kind[i]) & (main | (np.arange(rows.size) > i))
            first, j = np.nonzero(near & (part != part[i]) if crossing else near)
            i = i[first, 0]
            near = 5 * np.minimum(size[j], size[i]) >= 4 * np.maximum(size[j], size[i])
            i, j = i[near], j[near]
            for sketch in levels:
                apart = _apart(sketch, i, j)
                near = 9 * apart <= size[j] + size[i]
                i, j, apart = i[near], j[near], apart[near]
            yield rows[i], rows[j], apart


def _with_partners(table: pa.Table) -> pa.Table:
    """The rows of a block that may be linked with another component."""
    keep = np.zeros(table.num_rows, bool)
    for i, j, _ in _partners(table):
        keep[i] = keep[j] = True
    return table.select(["block", "key", "node", "root", "size", "part", "other"]).filter(pa.array(keep))


def _near_pairs(table: pa.Table, nearest: bool) -> pa.Table:
    """Pairs of different components that may be linked, from one block of nodes with their keys.

    With ``nearest`` only the likeliest partner of each node outside the largest component.
    """
    node = table.column("node").to_numpy()
    found = [np.zeros((2, 0), np.int64)]
    for i, j, apart in _partners(table):
        if nearest:
            order = np.lexsort((apart, i))
            order = order[np.unique(i[order], return_index=True)[1]]
            i, j = i[order], j[order]
        found.append(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def _pairs_between(groups: DataFrame, roots: DataFrame, sets: DataFrame, nearest: bool) -> tuple[DataFrame, DataFrame]:
    """Likely links between components, from groups of nodes that come from several, and what is left of the groups.

    Left are the nodes that may be linked with another component. As components only ever merge, no other
    node can have a partner in a later pass.

    The same group under many keys counts once. Groups beyond ``BLOCK`` nodes are compared part by part,
    and small ones share blocks, as each block costs a call.
    """
    rooted = groups.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    mixed = (rooted.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
                                       F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same"))
             .where("low <> high").groupBy("n", "same").agg(F.min("key").alias("key")))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    shared = F.pmod("key", F.lit(groups.count() // BLOCK + 1))
    mixed = mixed.select("key", parts.alias("parts"), F.when(F.col("n") <= FEW, shared).otherwise(F.col("key")).alias("block"))
    nodes = (rooted.join(mixed, "key").join(sets.select("node", "size", F.col("coarse").alias("bits")), "node")
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    block = ("block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    near = write_table(nodes.groupBy(*block).applyInArrow(_with_partners, "block long, key long, node long, root long, size long, part int, other int"), "near")
    pairs = (near.join(sets.select("node", "bits"), "node").groupBy(*block)
             .applyInArrow(lambda table: _near_pairs(table, nearest), "a long, b long").distinct())
    return pairs, near.select("key", "node").distinct()


def _full_sets(batch: pa.RecordBatch) -> dict[str, object]:
    found, offsets = _sets(batch.column("text"))
    own = [found[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    bits = [np.frombuffer(_bits(s), np.uint64) for s in own]
    coarse = [_folded(b, min(b.size, max(COARSE, b.size // 8))) for b in bits]
    return {c: batch.column(c) for c in ("node", "hub", "leads")} | {"size": np.diff(offsets)} | {
        name: pa.array([x.tobytes() for x in made], pa.binary()) for name, made in (("shingles", own), ("bits", bits), ("coarse", coarse))}


def _common_keys(docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``row, doc_id, n_shingles, node`` of all rows, and ``key, hub, node`` where nodes share a key; the hub is the smallest."""
    found = write_table(map_texts(docs, _summaries, "row long, doc_id long, n_shingles long, node long, keys array<long>",
                                  keep=("row", "doc_id")), "join-keys")
    summary = write_table(found.drop("keys"), "shingle-sets", folder=folder)
    keys = found.select(F.explode("keys").alias("key"), "node")
    # Joined rather than ranked in a window, so that the nodes of a frequent key need not meet in one task.
    common = write_table(keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last").drop("last"), "hubs")
    return summary, write_table(keys.join(common, "key").select("key", "hub", "node").distinct(), "common-keys", folder=folder)


def _rooted(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_shingles, root`` of each row of ``doc_id, text``, as a written table.

    ``row`` is the hash of id and text; linked rows have the same ``root``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.expr(ROW).alias("row"))
    with scratch_tables(spark, "tables", "similar-documents") as results:
        with scratch_tables(spark, "tables", "common-keys") as folder:  # the keys take much room, so they go first
            summary, groups = _common_keys(docs, folder)

        # The sets of nodes that share a key with others, from one document each, with the smallest hub of each node.
        nodes = groups.groupBy("node").agg(F.min("hub").alias("hub"), F.max(F.expr("node = hub")).alias("leads"))
        chosen = summary.join(nodes, "node").groupBy("node", "hub", "leads").agg(F.min("row").alias("row"))
        texts = docs.select("row", "text").join(chosen, "row")
        sets = write_table(map_texts(texts, _full_sets, "node long, hub long, leads boolean, size long, shingles binary, bits binary, coarse binary",
                                     keep=("node", "hub", "leads")), "sets")

        members = sets.where("hub < node").select(F.col("hub").alias("a"), F.col("node").alias("b"), F.col("shingles").alias("set_b"))
        roots = components(_compared(members.join(sets.where("leads").select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")))
        moved = True
        for nearest in (True, True, False):
            if moved or not nearest:  # else the likeliest partners are those of the pass before
                pairs, groups = _pairs_between(groups, roots, sets, nearest)
                links = _verified(pairs, sets)
                moved = not links.isEmpty()
                roots = merged_components(roots, links) if moved else roots

        return write_table(summary.join(roots, "node", "left").select("row", "doc_id", "n_shingles", F.coalesce("root", "node").alias("root")),
                           "roots", folder=results)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``doc_id, text``.

    Documents link when their shingle sets have a Jaccard similarity of 0.8
    or more; ``component_id`` is the smallest id that links lead to, or null
    if no linked row has an id.
    """
    rooted = _rooted(docs)
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and component of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each component, with all columns: the one with the smallest id.

    Rows without an id only stand for a component in which no row has one.
    Of rows with the same id and text any one stays. Null texts and texts
    without words are copies of nothing, so all of them stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row")
    kept = _rooted(docs).where("n_shingles > 0").groupBy("root").agg(first.alias("row")).select("row")
    rows = docs.select(F.struct("*").alias("doc"), F.expr(ROW).alias("row"))
    has_words = F.coalesce(F.col("doc.text").rlike(r"[^ \t-\r]"), F.lit(False))
    one = rows.where(has_words).join(kept, "row", "left_semi").groupBy("row").agg(F.first("doc").alias("doc")).select("doc")
    return one.union(rows.where(~has_words).select("doc")).select("doc.*")
