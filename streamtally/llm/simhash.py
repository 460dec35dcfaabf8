"""Finds groups of near-identical documents by SimHash fingerprints and anchor points.

A fingerprint has a bit set where over half of the text's shingle hashes have it. Two
fingerprints link if at most three of their 64 bits differ; a group is all documents
that links connect.

Links are found without comparing everything with everything. Of two linked
fingerprints, one 32-bit half differs in at most one bit. The [31, 26] Hamming code
covers 31 bits of a half with radius 1, so its codewords serve as anchors: each
fingerprint is at home at the anchor next to it and is copied to every anchor within
the covering radius plus that one bit. Two linked fingerprints thus meet at the home
of either, where all 64 bits are compared. Equal fingerprints are one row throughout,
and an anchor that very many call home is divided by the four bytes of the other half,
at least one of which linked fingerprints share, so no group of near copies has to fit
one task. A task passes on a spanning tree of the links it finds, not each pair.

Nulls, empty texts and texts without words have the fingerprint zero, which links like
any other. A null id takes part in links but is never the name of a group. Repeated rows
stay, each with its group. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from streamtally.llm.storage import small_side, written
from streamtally.operators.graph import components

SHINGLE = 3
MOST_BITS = 3
SEED = 42
#: Fingerprints at home at an anchor from which on the anchor is divided.
CROWDED = 20_000

_ONE = np.uint64(1)


def _fingerprint(text: bytes | None) -> int:
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < SHINGLE:
        words, ends = [b" ".join(words)], None
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.fromiter(map(len, words), np.int64, len(words)) - 1
    last = max(1, len(words) - SHINGLE + 1)
    stops = ends[min(SHINGLE, len(words)) - 1 :] - 1
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), stops.tolist())), np.uint64, last)
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column) -> Column:
    """The SimHash of each whole text as a signed 64-bit number.

    A-Z are lower-cased; words are runs without ASCII white space; a text of fewer than
    SHINGLE words is one shingle. Shingles are hashed by XXH64, repeats included.
    """

    def hash_texts(column: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(x.as_py()) for x in column.cast(pa.large_binary())], pa.int64())

    return F.arrow_udf(hash_texts, "long").asNondeterministic()(text)


def _syndrome() -> np.ndarray:
    """For 16 bits, the exclusive or of the places (1 to 16) of those set."""
    out = np.zeros(1 << 16, np.uint8)
    for place in range(16):
        out[1 << place : 2 << place] = out[: 1 << place] ^ (place + 1)
    return out


_LOW = _syndrome()
_PARITY = np.bitwise_count(np.arange(1 << 16, dtype=np.uint32)) & 1
#: For each syndrome s, the pairs of places whose numbers differ by s: flipping both leads to an anchor two bits away.
_PAIRS = {s: [(i, i ^ s) for i in range(1, 32) if i < i ^ s] for s in range(1, 32)}


def _homes(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codeword next to the low 31 bits of each half, and the syndrome (0 for a codeword)."""
    half = half & np.uint64(0x7FFFFFFF)
    high = half >> np.uint64(16)
    s = _LOW[half & np.uint64(0xFFFF)] ^ _LOW[high] ^ (_PARITY[high] * 16).astype(np.uint8)
    flip = np.where(s > 0, _ONE << (np.maximum(s, 1) - 1).astype(np.uint64), np.uint64(0))
    return half ^ flip, s


def _keys(anchor: np.ndarray, side: int, other: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the keys they go to: the anchor, or four parts of a crowded one, by the bytes of the other half."""
    key = (anchor << _ONE | np.uint64(side)) << np.uint64(11)
    if not len(crowded):
        return np.arange(len(key)), key
    full = np.isin(key, crowded)
    rows, keys = [np.flatnonzero(~full)], [key[~full]]
    for k in range(4):
        byte = other[full] >> np.uint64(8 * k) & np.uint64(255)
        rows.append(np.flatnonzero(full))
        keys.append(key[full] | np.uint64((k + 1) << 8) | byte)
    return np.concatenate(rows), np.concatenate(keys)


def _halves(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    low, high = prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32)
    yield 0, low, high
    yield 1, high, low


def _placed(prints: np.ndarray, crowded: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``anchor key, fingerprint, at home`` of every copy."""
    for side, half, other in _halves(prints):
        home, s = _homes(half)
        rows, keys = _keys(home, side, other, crowded)
        yield keys, prints[rows], np.ones(len(rows), bool)
        for syndrome, pairs in _PAIRS.items():
            own = np.flatnonzero(s == syndrome)
            flips = np.array([1 << (i - 1) | 1 << (j - 1) for i, j in pairs], np.uint64)
            anchors = ((half[own] & np.uint64(0x7FFFFFFF))[:, None] ^ flips).ravel()
            copies = np.repeat(own, len(flips))
            rows, keys = _keys(anchors, side, other[copies], crowded)
            yield keys, prints[copies[rows]], np.zeros(len(rows), bool)


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (for each item the least of its group) after the groups of a[i] and b[i] are made one."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]


def _linked(keys: np.ndarray, prints: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints at each anchor (rows sorted by key), as a tree from each group's least."""
    names, at = np.unique(prints, return_inverse=True)
    root = np.arange(len(names))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(first, len(keys)))
    near = np.repeat(sizes <= 64, sizes)
    for gap in range(1, min(64, int(sizes[sizes <= 64].max(initial=1)))):
        i = np.flatnonzero((keys[gap:] == keys[:-gap]) & near[gap:] & (home[gap:] | home[:-gap]))
        if not len(i):
            break
        i = i[np.bitwise_count(prints[i] ^ prints[i + gap]) <= MOST_BITS]
        root = joined(root, at[i], at[i + gap])
    for start, size in zip(first[sizes > 64], sizes[sizes > 64]):
        here, own = prints[start : start + size], np.flatnonzero(home[start : start + size]) + start
        for k in range(0, len(own), max(1, (1 << 20) // size)):
            part = own[k : k + max(1, (1 << 20) // size)]
            i, j = np.nonzero(np.bitwise_count(prints[part][:, None] ^ here) <= MOST_BITS)
            root = joined(root, at[part[i]], at[start + j])
    some = np.flatnonzero(root != np.arange(len(root)))
    return names[some], names[root[some]]


def links(prints: DataFrame, crowded_from: int = CROWDED) -> DataFrame:
    """``a, b``: pairs of the distinct fingerprints in ``prints`` (one column) whose links connect them."""

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).to_numpy().view(np.uint64)
            for side, half, other in _halves(x):
                yield pa.RecordBatch.from_arrays([pa.array(_keys(_homes(half)[0], side, other, x[:0])[1].view(np.int64))], ["key"])

    full = prints.mapInArrow(at_home, "key long").groupBy("key").count().where(F.col("count") >= crowded_from)
    crowded = np.array([r["key"] for r in full.select("key").collect()], np.int64).view(np.uint64)  # at most one for each crowded_from rows

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, own, home in _placed(batch.column(0).to_numpy().view(np.uint64), crowded):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own.view(np.int64)), pa.array(home)], ["key", "print", "home"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = [np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)]
        held: list[list[np.ndarray]] = []

        def found(parts: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _linked(*parts)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            now = [batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy(zero_copy_only=False)]
            held.append(now)
            if sum(len(x[0]) for x in held) < 200_000 or now[0][0] == now[0][-1] == held[0][0][0]:
                continue
            whole = [np.concatenate([x[k] for x in [rest, *held]]) for k in range(3)]
            cut = int(np.searchsorted(whole[0].view(np.int64), whole[0].view(np.int64)[-1]))  # the last anchor may go on
            rest, held = [x[cut:] for x in whole], []
            if cut:
                yield found([x[:cut] for x in whole])
        whole = [np.concatenate([x[k] for x in [rest, *held]]) for k in range(3)]
        if len(whole[0]):
            yield found(whole)

    placed = prints.mapInArrow(place, "key long, print long, home boolean")
    return placed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def grouped(prints: DataFrame, crowded_from: int = CROWDED) -> DataFrame:
    """``id, print, group``: adds to ``id, print`` the least id that links lead to."""
    least = written(prints.groupBy("print").agg(F.min("id").alias("least")), "fingerprints")
    found = written(links(least.select("print"), crowded_from), "fingerprint-links")
    members = found.select(F.col("a").alias("node"), F.col("b").alias("group")).union(found.select("b", "b"))
    labels = components(members)
    named = least.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn("label", F.coalesce("label", "print"))
    groups = named.groupBy("label").agg(F.min("least").alias("group"))
    by_print = named.join(groups, "label").select("print", "group")
    return prints.join(by_print, "print").select("id", "print", "group")


def _fingerprints(docs: DataFrame) -> DataFrame:
    return written(docs.select(F.col("doc_id").alias("id"), fingerprint(docs["text"]).alias("print")), "document-fingerprints")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document, the group named by its smallest document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return grouped(_fingerprints(docs)).select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("group").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with the smallest document of each group only, once; rows without an id all stay."""
    groups = written(grouped(_fingerprints(docs)), "document-groups")
    copies = small_side(groups.where("id != group").select("id").distinct())
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("id"))
    kept = rows.join(copies, "id", "left_anti")
    repeated = groups.where("id is not null").groupBy("id").count().where("count > 1").select("id")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "id", "left_anti").unionAll(kept.join(repeated, "id", "left_semi").dropDuplicates(["id"]))
    return kept.select("row.*")
