"""Scores texts for toxicity, learning from confirmed toxic texts and unlabelled ones.

That a text is not labelled toxic says nothing, so the classifier is fitted by
non-negative positive-unlabelled learning: the risk on clean text is the risk on
unlabelled text less the share that its toxic part adds (the class prior times the risk on
the confirmed examples), and is never let fall below zero. The features are the words, and
beginnings of words, that the confirmed examples hold significantly more often than
unlabelled text does; beginnings stand for the forms a language gives one stem.

Words are runs of letters and digits, A-Z lower-cased; only whether one occurs counts.
Nulls and empty texts have no words and get the score of such a text. Equal texts count
once in the fit and score alike. Without confirmed examples every score is the prior.
Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm import texts
from streamtally.llm.models import logit, sigmoid
from streamtally.llm.storage import small_side

#: Texts that the fit reads, at most, and bytes of each of the two kinds; all documents are scored. More unlabelled
#: texts tell more exactly how common a word is, and so keep common words of rarer languages out of the features.
MOST_TOXIC = 2000
MOST_UNLABELLED = 10_000
MOST_BYTES = 100_000_000
#: Confirmed texts that must hold a word; how many times the share of clean texts their share must be, and how far
#: it must stand out, in standard errors. No share of all confirmed texts is asked for: few are in a rarer language.
LEAST_TEXTS = 3
LEAST_LIFT = 20.0
LEAST_ERRORS = 4.0
THRESHOLD = 0.7
#: Bytes of a word's beginnings.
STEMS = (4, 5, 6, 7)

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_GAPS = ~(((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words and then of their beginnings by length, with the text each is from."""
    data = _LOWER[data]
    starts, ends, of = texts.words(data, bounds, _GAPS)
    spans = texts.Spans(data)
    yield spans.hashes(starts, ends), of
    for size in STEMS:
        longer = ends - starts > size
        starts, ends, of = starts[longer], ends[longer], of[longer]
        yield spans.hashes(starts, starts + size), of


def word_sets(text: Column) -> Column:
    """The hashes of the different words of each text."""

    def collect(column: pa.Array) -> pa.Array:
        out = []
        for data, bounds in texts.blocks(column):
            kinds = [np.split(hashes, np.searchsorted(of, np.arange(1, len(bounds) - 1))) for hashes, of in _word_hashes(data, bounds)]
            out += [np.unique(np.concatenate(found)).view(np.int64) for found in zip(*kinds)]
        return pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(collect, "array<long>").asNondeterministic()(text)


@dataclass
class Model:
    """Hashes of the words that count, in order, the weight of each, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        def judge(column: pa.Array) -> pa.Array:
            out = [np.zeros(0)]
            for data, bounds in texts.blocks(column):
                sums = np.full(len(bounds) - 1, self.intercept)
                if len(self.words):
                    hits = []
                    for hashes, of in _word_hashes(data, bounds):
                        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
                        hit = self.words[at] == hashes
                        hits.append(of[hit] * len(self.words) + at[hit])
                    once = np.unique(np.concatenate(hits))
                    sums += np.bincount(once // len(self.words), self.weights[once % len(self.words)], len(sums))
                out.append(sigmoid(sums))
            return pa.array(np.concatenate(out))

        return F.arrow_udf(judge, "double").asNondeterministic()(text)


def non_negative_pu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1000, rate: float = 0.05, ridge: float = 3e-3) -> np.ndarray:
    """Weights (the intercept last) of a linear classifier with the logistic loss, by Adam on all rows at once.

    The fewer toxic rows there are, the more ``ridge`` holds the weights back.
    """
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (toxic.astype(np.float64), unlabelled.astype(np.float64)))
    w = np.zeros(p.shape[1])
    w[-1] = logit(prior)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        as_toxic, in_all = sigmoid(p @ w), sigmoid(u @ w)
        clean_risk = -np.log1p(-in_all * (1 - 1e-12)).mean() + prior * np.log1p(-as_toxic * (1 - 1e-12)).mean()
        clean_slope = u.T @ in_all / len(u) - prior * (p.T @ as_toxic) / len(p)
        toxic_slope = -prior * (p.T @ (1 - as_toxic)) / len(p)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        slope = slope + ridge / len(p) * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def _sampled(rows: DataFrame, most: int) -> DataFrame:
    """``id`` of at most ``most`` of ``rows`` (``id, size``) with MOST_BYTES together, in the order of a hash; one row at least."""
    order = F.xxhash64("id")
    some = rows.select("id", "size", order.alias("order")).orderBy("order", "id").limit(most)
    before = F.sum("size").over(Window.orderBy("order", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return some.select("id", (before + F.when(before > 0, F.col("size")).otherwise(0)).alias("bytes")).where(F.col("bytes") <= MOST_BYTES).select("id")


def fitted(docs: DataFrame, labels: DataFrame) -> Model:
    """A ``Model`` from ``docs`` (``id, text``) and ``labels`` (``id, toxic`` with 0 or 1).

    The labels give the confirmed examples and the class prior. The driver holds the word sets
    of MOST_TOXIC + MOST_UNLABELLED texts at most, and not of more than MOST_BYTES each.
    """
    rated, found = labels.agg(F.count("toxic"), F.sum("toxic")).first()
    prior = ((found or 0) + 1) / (rated + 2)
    sizes = docs.where("id is not null").select("id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    confirmed = _sampled(sizes.join(small_side(labels.where("toxic = 1").select("id").distinct()), "id"), MOST_TOXIC)
    chosen = confirmed.select("id", F.lit(True).alias("confirmed")).unionAll(_sampled(sizes, MOST_UNLABELLED).select("id", F.lit(False)))
    rows = docs.join(F.broadcast(chosen), "id").select("confirmed", word_sets(F.col("text")).alias("words")).toArrow()
    held, toxic_row = rows["words"].combine_chunks(), rows["confirmed"].to_pylist()
    sets = np.split(held.flatten().to_numpy().view(np.uint64), np.cumsum(held.value_lengths().to_numpy())[:-1]) if len(held) else []
    different = [{x.tobytes(): x for x, confirmed in zip(sets, toxic_row) if confirmed == kind} for kind in (True, False)]
    toxic, unlabelled = ([part[key] for key in sorted(part)] for part in different)
    if not toxic or not unlabelled:
        return Model(np.zeros(0, np.uint64), np.zeros(0), logit(prior))
    words, counts = np.unique(np.concatenate(toxic), return_counts=True)
    everywhere, often = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.minimum(np.searchsorted(everywhere, words), max(len(everywhere) - 1, 0))
    other = np.where(everywhere[at] == words, often[at], 0) if len(everywhere) else np.zeros(len(words))
    share, base = counts / len(toxic), (other + 1) / (len(unlabelled) + 1)
    errors = (share - base) / np.sqrt(base * (1 - np.minimum(base, 0.999)) / len(toxic))
    clean = np.maximum((base - prior * share) / (1 - prior), 1 / (len(unlabelled) + 1))  # without the toxic ones among the unlabelled
    good = np.flatnonzero((counts >= LEAST_TEXTS) & (share >= LEAST_LIFT * clean) & (errors >= LEAST_ERRORS))
    words = words[good]
    w = non_negative_pu(*(np.stack([np.isin(words, x) for x in part]) for part in (toxic, unlabelled)), prior)
    return Model(words, w[:-1], float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart to measure the classifier; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents takes no part in the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    model = fitted(docs.where(~held_out(F.col("id"))), labels.where(~held_out(F.col("id"))))
    scored = docs.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
