"""Learns which documents are good from two views that teach each other (co-training).

One logistic regression reads the content of a text (shape, repetition, hashed byte
pairs), another the metadata columns. Both start from a bounded sample of rated
documents. In each round either view labels the documents of the whole corpus it is
surest of, and the other view learns from them. At the end each view's output is
calibrated on rated documents that neither has seen, and the log-odds are added.
A view that knows nothing is never sure, so it teaches nothing and shifts no score.

Nulls and empty texts count as a text without words; a null in a metadata column is a
value of its own. Repeated rows get the same score, each in its own row; ties between
equally sure documents go to the lower id. Fewer than two kinds of ratings give every
document the smoothed share of good ratings. Columns that are not named are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import texts
from streamtally.llm.models import calibration, logistic, logit, sigmoid
from streamtally.llm.quality_rules import measure
from streamtally.llm.storage import written

PAIRS = 64
SLOTS = 64
METADATA = ("source", "lang", "n_chars")
#: Rated documents that are learned from, at most; all documents are scored.
MOST_RATED = 5000
ROUNDS = 2
#: Documents that a view passes on in a round, of each class, and how sure it must be.
PASSED_ON = 200
SURE = 0.97
LEAST_SCORE = 0.5

_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)


def _described_texts(column: pa.Array) -> np.ndarray:
    """The content view: a row of numbers for each text."""
    rows = [np.zeros((0, 11 + PAIRS), np.float32)]
    for data, bounds in texts.blocks(column):
        n, size = len(bounds) - 1, np.maximum(np.diff(bounds), 1)
        found = measure(data, bounds)
        words = np.maximum(found["n_words"], 1)
        starts, ends, of = texts.words(data, bounds)
        hashes = texts.Spans(data).hashes(starts, ends)
        _, later = texts.repeated(texts.mixed(hashes + of.astype(np.uint64)))
        again = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
        white, letter, digit, upper = (texts.per_text(kind[data], bounds) for kind in (texts.WHITE, _LETTER, _DIGIT, _UPPER))
        shape = [
            np.log1p(found["n_words"]), np.minimum(found["word_chars"] / words, 40), found["n_symbols"] / size,
            found["n_dup_lines"] / words, found["n_repeat_words"] / words, np.bincount(of[later], minlength=n) / words,
            np.bincount(of[1:][again], minlength=n) / words, letter / size, digit / size, upper / size, (size - white - letter - digit) / size,
        ]
        pair = ((data[:-1].astype(np.uint32) << np.uint32(8) | data[1:]) * np.uint32(2654435761)) >> np.uint32(26)
        text_of = np.repeat(np.arange(n), np.diff(bounds))
        inside = text_of[1:] == text_of[:-1]
        pairs = np.bincount(text_of[1:][inside] * PAIRS + pair[inside], minlength=n * PAIRS).reshape(n, PAIRS)
        rows.append(np.hstack([np.stack(shape, 1), pairs / size[:, None]]).astype(np.float32))
    return np.concatenate(rows)


def content(text: Column) -> Column:
    """The content view of each text as an array of numbers."""

    def describe(column: pa.Array) -> pa.Array:
        table = _described_texts(column)
        return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.ravel())

    return F.arrow_udf(describe, "array<float>").asNondeterministic()(text)


def metadata(docs: DataFrame, columns: tuple[str, ...]) -> Column:
    """The metadata view: for each column the number of a slot, by size for numbers and by hash for the rest."""
    kinds = dict(docs.dtypes)

    def slot(name: str) -> Column:
        value = docs[name]
        if kinds[name] in ("int", "bigint", "smallint", "tinyint", "float", "double"):
            number = F.floor(F.log2(F.abs(value.cast("double")) + 1)).cast("int")
            return F.coalesce(F.least(number + 1, F.lit(SLOTS - 1)), F.lit(0))
        return F.coalesce(F.pmod(F.xxhash64(value), F.lit(SLOTS - 1)).cast("int") + 1, F.lit(0)) if kinds[name] == "string" else F.lit(0)

    return F.array(*[slot(name) for name in columns])


@dataclass
class View:
    """A logistic regression on standardised columns and what turns its output into log-odds."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    odds: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.middle) / self.spread) @ self.weights[:-1] + self.weights[-1]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.raw(x) * self.odds[0] + self.odds[1]


def _view(x: np.ndarray, y: np.ndarray, held: np.ndarray, held_y: np.ndarray) -> View:
    middle, spread = x.mean(0), x.std(0) + 1e-3
    view = View(middle, spread, logistic((x - middle) / spread, y, ridge=3.0), np.array([1.0, 0.0]))
    view.odds = calibration(view.raw(held), held_y)
    return view


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _one_hot(slots: np.ndarray, columns: int) -> np.ndarray:
    out = np.zeros((len(slots), columns * SLOTS))
    for k in range(columns if len(slots) else 0):
        out[np.arange(len(slots)), k * SLOTS + slots[:, k]] = 1
    return out


@dataclass
class Model:
    """Both views, the share of good documents as log-odds, and the number of metadata columns."""

    text: View | None
    meta: View | None
    prior: float
    columns: int

    def scores(self, content: Column, meta: Column, whole: bool = False) -> Column:
        """``text``, ``meta`` and combined ``score`` of each document, as probabilities; ``whole``: ``content`` is the text itself."""

        def score(x: pa.Array, m: pa.Array) -> pa.Array:
            if self.text is None or not len(x):
                parts = [np.full(len(x), sigmoid(np.float64(self.prior)))] * 3
            else:
                a, b = self.text.log_odds(_described_texts(x) if whole else _matrix(x)), self.meta.log_odds(_one_hot(_matrix(m), self.columns))
                parts = [sigmoid(a), sigmoid(b), sigmoid(a + b - self.prior)]
            return pa.StructArray.from_arrays([pa.array(p, pa.float64()) for p in parts], ["text", "meta", "score"])

        return F.arrow_udf(score, "struct<text:double,meta:double,score:double>").asNondeterministic()(content, meta)


def co_trained(described: DataFrame, ratings: DataFrame, columns: int, rounds: int = ROUNDS) -> Model:
    """Fits a ``Model`` on ``described`` (``id, content, meta``) and ``ratings`` (``id, good`` with 0 or 1).

    The driver holds at most MOST_RATED rated and 4 * PASSED_ON * rounds other documents.
    """
    rated = ratings.where("id is not null and good is not null").groupBy("id").agg(F.max("good").alias("good"))
    sample = F.broadcast(rated.orderBy(F.xxhash64("id"), "id").limit(MOST_RATED))
    known = described.join(sample, "id").dropDuplicates(["id"]).orderBy("id").toPandas()
    y = known["good"].to_numpy(np.float64)
    if len(np.unique(y)) < 2:
        return Model(None, None, logit((y.sum() + 1) / (len(y) + 2)), columns)
    x = np.stack(known["content"]).astype(np.float64)
    m = _one_hot(np.stack(known["meta"]), columns)
    held = np.arange(len(y)) % 4 == 3 if min(y.sum(), len(y) - y.sum()) >= 8 else np.ones(len(y), bool)
    seen = ~held if not held.all() else held
    more_x, more_m = (x[:0], y[:0]), (m[:0], y[:0])
    pool = described.join(sample.select("id"), "id", "left_anti")
    for left in range(rounds, -1, -1):
        model = Model(
            _view(np.vstack([x[seen], more_x[0]]), np.append(y[seen], more_x[1]), x[held], y[held]),
            _view(np.vstack([m[seen], more_m[0]]), np.append(y[seen], more_m[1]), m[held], y[held]),
            logit((y.sum() + 1) / (len(y) + 2)), columns,
        )
        if left:
            scored = pool.withColumn("p", model.scores(F.col("content"), F.col("meta")))
            surest = [
                scored.where(sure).orderBy(order, "id").limit(PASSED_ON).select(F.lit(view).alias("view"), F.lit(good).alias("good"), "content", "meta")
                for view in ("text", "meta")
                for good, sure, order in ((1.0, F.col(f"p.{view}") >= SURE, F.desc(f"p.{view}")), (0.0, F.col(f"p.{view}") <= 1 - SURE, F.asc(f"p.{view}")))
            ]
            new = surest[0].unionAll(surest[1]).unionAll(surest[2]).unionAll(surest[3]).toPandas()
            by_text, by_meta = new[new["view"] == "text"], new[new["view"] == "meta"]
            if len(by_text):
                more_m = np.vstack([more_m[0], _one_hot(np.stack(by_text["meta"]), columns)]), np.append(more_m[1], by_text["good"])
            if len(by_meta):
                more_x = np.vstack([more_x[0], np.stack(by_meta["content"])]), np.append(more_x[1], by_meta["good"])
    return model


def _described(docs: DataFrame) -> DataFrame:
    present = tuple(c for c in METADATA if c in docs.columns)
    return docs.select(F.col("doc_id").alias("id"), content(docs["text"]).alias("content"), metadata(docs, present).alias("meta"))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the probability that it is good by either view and by both, and whether it is kept."""
    described = written(_described(spark.read.parquet(f"{data_dir}/documents.parquet")), "quality-views")
    model = co_trained(described, _ratings(spark, data_dir), len(METADATA))
    scored = described.select(F.col("id").alias("doc_id"), model.scores(F.col("content"), F.col("meta")).alias("p"))
    return scored.select("doc_id", F.col("p.text").alias("text_score"), F.col("p.meta").alias("metadata_score"), "p.score", (F.col("p.score") >= LEAST_SCORE).alias("kept"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents that the classifier rejects, all columns as they were."""
    present = tuple(c for c in METADATA if c in docs.columns)
    model = co_trained(written(_described(docs), "quality-views"), _ratings(spark, data_dir), len(present))
    rows = docs.select(F.struct("*").alias("row"), model.scores(docs["text"], metadata(docs, present), whole=True).alias("p"))
    return rows.where(F.col("p.score") >= LEAST_SCORE).select("row.*")
