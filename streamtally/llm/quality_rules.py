"""Keeps documents whose text looks like trusted text rather than like the raw corpus.

The byte n-grams of every document are hashed into buckets. Two multinomials over
the buckets, one of the trusted documents and one of the whole corpus, give each
n-gram a log-likelihood ratio; a document's score is the mean ratio of its n-grams, so
long and short documents compare. Ratios are whole numbers (``SCALE`` to one), which
makes a score, and the verdict, independent of how the rows are spread.

Base rules on words and repetition come first: a document that fails them is out.

Nulls and empty texts: no words, which fails the base rules; their score is 0. Repeated
rows are judged alike, each with its own row. Without trusted documents every ratio
is 0 and only the base rules decide. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import texts

GRAM = 4
BUCKETS = 1 << 16
SCALE = 1 << 16
#: Least mean log-likelihood ratio of a document that is kept.
LEAST_RATIO = -0.25
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_FOLLOWS = (np.arange(256) & 0xC0) == 0x80


def measure(data: np.ndarray, bounds: np.ndarray, window: int = 5) -> dict[str, np.ndarray]:
    """Counts for each text of a block: words, their characters, symbols, repeated lines and words.

    A repeated line has a word and equals an earlier line; a repeated word lies in a run of
    ``window`` words that the text holds at least twice.
    """
    n = len(bounds) - 1
    starts, ends, of = texts.words(data, bounds)
    spans = texts.Spans(data)
    out = {
        "n_words": np.bincount(of, minlength=n),
        "word_chars": texts.per_text(~texts.WHITE[data] & ~_FOLLOWS[data], bounds),
        "n_symbols": texts.per_text(_SYMBOL[data], bounds),
    }
    line_ends = np.flatnonzero(data == 10)
    cuts = np.unique(np.concatenate([line_ends + 1, bounds[:-1]]))
    cuts = cuts[cuts < len(data)]
    stops = np.minimum(np.append(cuts[1:], len(data)), len(data))
    stops = stops - (data[stops - 1] == 10) if len(cuts) else stops
    has_word = np.searchsorted(starts, stops) > np.searchsorted(starts, cuts)
    cuts, stops = cuts[has_word], stops[has_word]
    line_of = np.searchsorted(bounds, cuts, "right") - 1
    _, later = texts.repeated(texts.mixed(spans.hashes(cuts, stops) + line_of.astype(np.uint64)))
    out["n_dup_lines"] = np.bincount(line_of[later], minlength=n)

    covered = np.zeros(len(starts), bool)
    if len(starts) >= window:
        hashes, last = spans.hashes(starts, ends), len(starts) - window + 1
        run = of[:last].astype(np.uint64)
        for k in range(window):
            run = texts.mixed(run + hashes[k : last + k])
        inside = np.flatnonzero(of[:last] == of[window - 1 :])
        often, _ = texts.repeated(run[inside])
        for k in range(window):
            covered[inside[often] + k] = True
    out["n_repeat_words"] = np.bincount(of[covered], minlength=n)
    return out


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that begins at each byte but the last GRAM - 1."""
    if len(data) < GRAM:
        return np.zeros(0, np.int64)
    last = len(data) - GRAM + 1
    gram = np.zeros(last, np.uint32)
    for k in range(GRAM):
        gram |= data[k : last + k].astype(np.uint32) << np.uint32(8 * k)
    return ((gram * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _whole(size: int, bounds: np.ndarray) -> np.ndarray:
    """Whether the n-gram that begins at each byte ends in the same text."""
    inside = np.ones(max(0, size - GRAM + 1), bool)
    for k in range(1, GRAM):
        at = bounds[1:] - k
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


#: Trusted ids that are sent to all tasks at once, about; more are taken in several passes.
MOST_TRUSTED = 400_000


def gram_counts(docs: DataFrame, text: str, trusted: str) -> DataFrame:
    """``bucket, corpus, trusted``: n-grams of all documents and of the trusted ones, summed in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            good, first = batch.column(1).to_numpy(zero_copy_only=False).astype(bool), 0
            for data, bounds in texts.blocks(batch.column(0)):
                bucket, inside = _buckets(data), _whole(len(data), bounds)
                corpus += np.bincount(bucket[inside], minlength=BUCKETS)
                marks = np.repeat(good[first : first + len(bounds) - 1], np.diff(bounds))[: len(bucket)]
                target += np.bincount(bucket[inside & marks], minlength=BUCKETS)
                first += len(bounds) - 1
        some = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(corpus[some]), pa.array(target[some])], ["bucket", "corpus", "trusted"])

    counts = docs.select(F.col(text), F.col(trusted)).mapInArrow(count, "bucket long, corpus long, trusted long")
    return counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))


def ratios(counts: DataFrame) -> np.ndarray:
    """Scaled log-likelihood ratio of each bucket, trusted text against the corpus.

    At most BUCKETS rows reach the driver. The trusted shares are smoothed towards the
    corpus's, so an n-gram that trusted text had no room to show counts little.
    """
    table = np.zeros((2, BUCKETS))
    for bucket, corpus, trusted in counts.toPandas().itertuples(index=False):
        table[:, bucket] = corpus, trusted
    corpus, trusted = table
    if not trusted.sum():
        return np.zeros(BUCKETS, np.int64)
    share = (corpus + 1) / (corpus + 1).sum()
    target = (trusted + BUCKETS * share) / (trusted.sum() + BUCKETS)
    return np.rint(np.log(target / share) * SCALE).astype(np.int64)


def judged(text: Column, weights: np.ndarray, least_ratio: float = LEAST_RATIO) -> Column:
    """A struct for each text: the base measures, ``base_failed``, ``ratio`` (the score) and ``kept``."""
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(column: pa.Array) -> pa.Array:
        parts = []
        for data, bounds in texts.blocks(column):
            found = measure(data, bounds)
            at = np.zeros(len(data), np.int64)
            bucket, inside = _buckets(data), _whole(len(data), bounds)
            at[: len(bucket)] = np.where(inside, weights[bucket], 0)
            grams = np.maximum(np.diff(bounds) - GRAM + 1, 0)
            found["ratio"] = texts.per_text(at, bounds) / np.maximum(grams, 1) / SCALE
            parts.append(found)
        out = {k: np.concatenate([np.zeros(0, np.int64)] + [p[k] for p in parts]) for k in fields}
        ratio = np.concatenate([np.zeros(0)] + [p["ratio"] for p in parts])
        failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        arrays = [pa.array(out[k].astype(np.int64)) for k in fields] + [pa.array(failed), pa.array(ratio), pa.array(~failed & (ratio >= least_ratio))]
        return pa.StructArray.from_arrays(arrays, [*fields, "base_failed", "ratio", "kept"])

    kind = f"struct<{MEASURES.replace(' long', ':bigint')},base_failed:boolean,ratio:double,kept:boolean>"
    return F.arrow_udf(judge, kind).asNondeterministic()(text)  # evaluated once, whatever filters on it


def fitted(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """``ratios`` over all of ``docs``, those in ``trusted_ids`` (one column) being trusted.

    Every trusted text counts. No text is ever shuffled: the ids go to the texts, in slices where they are many,
    and each slice after the first reads its own trusted texts alone.
    """
    ids = trusted_ids.toDF("trusted_id").where("trusted_id is not null").distinct()
    slices = max(1, -(-ids.count() // MOST_TRUSTED))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    counts = None
    for k in range(slices):
        some = F.broadcast(ids.where(F.pmod(F.xxhash64("trusted_id"), F.lit(slices)) == k))
        marked = rows.join(some, rows["id"] == some["trusted_id"], "inner" if k else "left").select("text", F.col("trusted_id").isNotNull().alias("trusted"))
        found = gram_counts(marked, "text", "trusted")
        counts = counts.unionAll(found.withColumn("corpus", F.lit(0).cast("long"))) if k else found
    return ratios(counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")) if slices > 1 else counts)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people rated as good."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    weights = fitted(docs, trusted_documents(spark, data_dir))
    return docs.select("doc_id", judged(F.col("text"), weights).alias("found")).select("doc_id", "found.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the rejected documents, all columns as they were."""
    weights = fitted(docs, trusted_documents(spark, data_dir))
    rows = docs.select(F.struct("*").alias("row"), judged(docs["text"], weights).alias("found"))
    return rows.where("found.kept").select("row.*")
