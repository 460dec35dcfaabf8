"""Counts the tokens of each document in flat token files that have no index.

Such a file is token ids of a fixed width, one document after the other, each ended by one
separator id. The files are cut into blocks of equal size. Every block is searched for separators
as one array, on its own. A document that began in an earlier block is completed by a prefix
scan over the blocks of its file: the last separator before a block tells where the block's first
document starts. The scan sees one row for each block, not the tokens.

Two separators in a row hold an empty document of 0 tokens; tokens after the last separator
are a document with ``ended`` false. Empty files hold nothing, a null path is left out, and a path given
twice is counted once. A size that the width does not divide is an error. Other columns
are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.files import opened
from streamtally.llm.storage import written

#: Tokens of a block.
BLOCK = 4 << 20


def token_counts(files: DataFrame, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """``path, start, n_tokens, ended`` of each document in ``files`` (``path, bytes``).

    ``start`` is the number of tokens before the document, and ``n_tokens`` leaves out its
    separator. ``width`` is the bytes of an id, stored little-endian and unsigned.
    """
    whole = F.when(F.col("bytes") % width == 0, F.col("bytes") / width).otherwise(F.raise_error(F.concat(F.col("path"), F.lit(" holds part of a token"))))
    sizes = files.where("path is not null and bytes > 0").groupBy("path").agg(F.max("bytes").alias("bytes")).select("path", whole.cast("long").alias("tokens"))
    blocks = sizes.select("path", "tokens", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block))).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, number in zip(*(batch.column(k).to_pylist() for k in ("path", "tokens", "block"))):
                first = number * block
                size = min(block, tokens - first)
                with opened(path) as source:
                    source.seek(first * width)
                    ids = np.frombuffer(source.read(size * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + first
                starts = np.append(-1, ends[:-1] + 1)[: len(ends)]  # -1: begun before this block, or at its start
                if first + size == tokens and not (len(ends) and ends[-1] == tokens - 1):
                    starts, ends = np.append(starts, ends[-1] + 1 if len(ends) else -1), np.append(ends, tokens)
                n = len(ends)
                yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), pa.array([number] * n, pa.int64()), pa.array(starts), pa.array(ends), pa.array(ends < tokens)], ["path", "block", "start", "end", "ended"])

    spread = blocks.repartitionByRange(max(1, blocks.count()), "path", "block")
    found = written(spread.mapInArrow(search, "path string, block long, start long, end long, ended boolean"), "separators")
    last = found.groupBy("path", "block").agg(F.max("end").alias("last"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("path", "block", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("carried"))
    start = F.when(F.col("start") < 0, F.col("carried")).otherwise(F.col("start"))
    placed = found.join(carried, ["path", "block"]).withColumn("start", start)
    return placed.select("path", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended")
