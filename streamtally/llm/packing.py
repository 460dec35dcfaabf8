"""Packs documents into training sequences of a fixed number of tokens with little padding.

A document is cut into full windows and a rest. Rests are counted by length, in steps of
STEP tokens. Combinations of up to PARTS lengths that fill a window are listed, and
non-negative least squares finds how often to repeat each so that together they use up
the counts. The repeats are rounded down; what they leave is packed greedily, longest
first. All this works on at most WINDOW / STEP counts, however many documents there
are. Each piece then finds its sequence from its number among the pieces of its length.

Nulls and empty texts are a document of the end token alone. Repeated rows are packed
each for itself. Other columns are never read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.storage import written
from streamtally.llm.tokens import token_ids

WINDOW = 1024
STEP = 8
PARTS = 3
END = 0
TOKENIZER = "byte_bpe_50k.tiktoken"

Pattern = tuple[tuple[int, ...], int]


def pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's pieces with the checksum of their ids; ``part, size, number`` tell apart those of a size."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_ids(tokenizer), TaskContext.get().partitionId()
        numbers = np.zeros(WINDOW // STEP + 1, np.int64)
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "number"]
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows: list[tuple] = []
                texts = [x or "" for x in batch.column(1)[at : at + 500].to_pylist()]
                for doc_id, ids in zip(batch.column(0)[at : at + 500].to_pylist(), encoder.encode(texts)):
                    ids += END.to_bytes(4, "little")
                    view, total = memoryview(ids), len(ids) // 4
                    for start in range(0, total, WINDOW):
                        length = min(WINDOW, total - start)
                        size = -(-length // STEP)
                        rows.append((doc_id, start, length, zlib.crc32(view[4 * start : 4 * (start + length)]), total, size, int(numbers[size])))
                        numbers[size] += 1
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(rows), part))], [*names, "part"])

    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size long, number long, part long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, kinds)


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, with few entries above zero (active sets)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, b.max()):
            break
        used[best] = True
        while True:
            own = np.flatnonzero(used)
            aim = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            if (aim > 0).all():
                break
            down = aim <= 0
            share = (x[own] / np.maximum(x[own] - aim, 1e-300))[down].min()
            x[own] += share * (aim - x[own])
            gone = own[(x[own] <= 1e-9 * max(1.0, x.max())) & down]
            x[gone], used[gone] = 0, False
            if not used.any():
                return x
        x[:] = 0
        x[own] = aim
    return x


def _combinations(full: int) -> list[tuple[int, ...]]:
    """All sorted sizes, two to PARTS of them, that add up to ``full``."""
    out = []
    for n in range(2, PARTS + 1):
        for head in combinations_with_replacement(range(1, full), n - 1):
            last = full - sum(head)
            if last >= head[-1]:
                out.append((*head, last))
    return out


def planned(counts: np.ndarray) -> list[Pattern]:
    """Sizes that share a sequence, and how many such sequences; ``counts[s]`` pieces of size s are all used."""
    full, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan: list[Pattern] = [((full,), int(left[full]))] if left[full] else []
    left[full] = 0
    ways = [c for c in _combinations(full) if all(left[s] for s in c)]
    if ways:
        uses = np.zeros((full, len(ways)))
        for k, way in enumerate(ways):
            for s in way:
                uses[s, k] += 1
        repeats = np.floor(least_squares(uses, left[:full].astype(float)) + 1e-6).astype(np.int64)
        for k in np.flatnonzero(repeats):
            times = min(int(repeats[k]), *(int(left[s]) // ways[k].count(s) for s in ways[k]))
            if times:
                plan.append((ways[k], times))
                for s in ways[k]:
                    left[s] -= times
    while left.any():
        room, way = full, []
        for s in range(full, 0, -1):
            fit = min(room // s, int(left[s]))
            way += [s] * fit
            room -= s * fit
        times = min(int(left[s]) // way.count(s) for s in set(way))
        plan.append((tuple(way), times))
        for s in way:
            left[s] -= times
    return plan


def _places(plan: list[Pattern]) -> dict[int, np.ndarray]:
    """For each size, rows of: first number, first sequence, pieces of the size in a sequence."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    filled: dict[int, int] = {}
    sequence = 0
    for way, times in plan:
        for s in sorted(set(way)):
            places.setdefault(s, []).append((filled.get(s, 0), sequence, way.count(s)))
            filled[s] = filled.get(s, 0) + times * way.count(s)
        sequence += times
    return {s: np.array(rows) for s, rows in places.items()}


def _sequence(size: Column, number: Column, plan: list[Pattern]) -> Column:
    places = _places(plan)

    def find(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        sizes, numbers = sizes.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        out = np.zeros(len(sizes), np.int64)
        for s in np.unique(sizes):
            own = sizes == s
            rows = places[int(s)]
            row = rows[np.searchsorted(rows[:, 0], numbers[own], "right") - 1]
            out[own] = row[:, 1] + (numbers[own] - row[:, 0]) // row[:, 2]
        return pa.array(out)

    return F.arrow_udf(find, "long").asNondeterministic()(size, number)


def packed(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every document (``doc_id, text``) with its sequence and its place in it."""
    cut = written(pieces(docs, tokenizer), "document-pieces")
    by_part = cut.groupBy("size", "part").count()
    before = F.sum("count").over(Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = by_part.select("size", "part", F.coalesce(before, F.lit(0)).alias("first"))
    counts = np.zeros(WINDOW // STEP + 1, np.int64)
    for size, count in by_part.groupBy("size").agg(F.sum("count")).collect():
        counts[size] = count
    numbered = cut.join(first, ["size", "part"]).withColumn("number", F.col("first") + F.col("number"))
    placed = numbered.withColumn("sequence_id", _sequence(F.col("size"), F.col("number"), planned(counts)))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "number").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed, by the rank file in the folder TOKENIZER_DIR names."""
    return pack(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``packed`` for the documents that the earlier steps of a pipeline kept."""
    return packed(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
