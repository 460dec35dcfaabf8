"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

The vocabulary is searched for each of its own words by a search scheme of two searches.
An error leaves one half of a word whole, so one search matches the left half exactly and
goes on to the right with at most one error, and the other does the same from the right end
to the left. Each runs on an FM-index over the delimited vocabulary, one for each direction:
the words that begin (or end) with what has been read are one interval of suffix ranks, and
a further character narrows it by two rank lookups. Where an error may be placed in several
ways (a doubled letter), only one of them is followed, so each near word is found once.

Words whose search can meet share their first (or last) three characters. These choose the
part of the vocabulary that a task indexes; where very many words share them, the part is
divided and each of its indexes is asked for all of them.

Words are runs of the letters A to Z and U+00C0 to U+00FF, with A to Z lower-cased. Null and
empty texts have none; repeated rows count again. Ties between forms go to the smaller word
in code-point order. Other columns are never read. An empty table gives no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import written

LEAST_LENGTH, LEAST_COUNT = 7, 2
#: How many times as frequent a word's form has to be.
LIFT = 10
#: Characters that choose the part of the vocabulary; no more than half of the shortest word.
SHARED = 3
#: Words for one index, distinct words that a task counts at a time, and words searched for at a time.
PART, HELD, ASKED = 50_000, 400_000, 10_000

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: A run of letters in lower-cased UTF-8.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def vocabulary(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words in the ``text`` of ``docs`` that are long and frequent enough."""

    def batch(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for texts in batches:
            for text in texts.column(0).cast(pa.large_binary()):
                counts.update(RUN.findall((text.as_py() or b"").translate(LOWER)))
                if len(counts) > HELD:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    words = docs.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, and where each begins (and the last ends)."""
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64), bounds


class Index:
    """An FM-index that reads delimited words from their first character on.

    A row stands for one word read up to some place; rows are ranked by what was read,
    last character first. ``next`` holds the character that follows (0 at the word's end).
    """

    def __init__(self, words: list[str]):
        letters, bounds = _characters(words)
        self.alphabet = np.unique(letters)
        sizes = np.diff(bounds) + 1
        self.size = rows = int(sizes.sum())
        word = np.repeat(np.arange(len(words)), sizes)
        read = np.arange(rows) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        following, rank = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
        following[read < (sizes - 1)[word]] = rank[read > 0] = np.searchsorted(self.alphabet, letters) + 1
        known = 1
        while known < sizes.max(initial=0):  # ranks by the last characters read, twice as many each time
            before = np.where(read >= known, rank[np.maximum(np.arange(rows) - known, 0)], 0)
            rank = np.unique(rank * (rows + 1) + before, return_inverse=True)[1]
            known *= 2
        order = np.argsort(rank, kind="stable")
        self.next, self.word = following[order], word[order]
        places = np.argsort(self.next, kind="stable")
        self.places = self.next[places] * rows + places
        self.step = np.empty(rows, np.int64)
        self.step[places] = np.arange(rows)
        self.words = len(words)

    def narrowed(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of ``[low, high)`` after they have read one more ``letter``."""
        new_low, new_high = np.zeros_like(low), np.zeros_like(high)
        one = np.flatnonzero((high - low == 1) & (self.next[np.minimum(low, self.size - 1)] == letter))
        new_low[one] = self.step[low[one]]
        new_high[one] = new_low[one] + 1
        more = np.flatnonzero(high - low > 1)
        new_low[more] = np.searchsorted(self.places, letter[more] * self.size + low[more])
        new_high[more] = np.searchsorted(self.places, letter[more] * self.size + high[more])
        return new_low, new_high

    def ahead(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters may follow: numbers of intervals and letters, each pair once."""
        letters = len(self.alphabet)
        few = np.flatnonzero(high - low <= 2 * letters)
        sizes = (high - low)[few]
        rows = np.repeat(low[few] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs = np.unique(np.repeat(few, sizes) * (letters + 1) + self.next[rows])
        many = np.flatnonzero(high - low > 2 * letters)
        at = np.concatenate([pairs // (letters + 1), np.repeat(many, letters)])
        letter = np.concatenate([pairs % (letters + 1), np.tile(np.arange(1, letters + 1), len(many))])
        return at[letter > 0], letter[letter > 0]


def one_error(index: Index, words: list[str], exact: np.ndarray, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """``asked, found``: the indexed words that differ by one error after the first ``exact`` characters.

    ``backwards`` says that all words are read from their end, and leaves out what the forward search finds.
    """
    letters, bounds = _characters(words)
    place = np.searchsorted(index.alphabet, letters)
    known = index.alphabet[np.minimum(place, len(index.alphabet) - 1)] == letters
    x = np.append(np.where(known, place + 1, len(index.alphabet) + 1), 0)
    fresh = np.append(True, letters[1:] != letters[:-1]) if len(letters) else np.zeros(0, bool)
    fresh[bounds[:-1]] = True
    run = np.maximum.accumulate(np.where(fresh, np.arange(len(letters)), 0))  # where the run of equal letters begins
    asked, at, end = np.arange(len(words)), bounds[:-1].copy(), bounds[1:]
    middle = at + exact
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.words)
    out = []

    def finish(asked: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        while len(asked):
            done = at == end[asked]
            first, last = (np.searchsorted(index.places, side[done]) for side in (low, high))
            full = last > first
            out.append((asked[done][full], index.word[index.places[first[full]]]))
            asked, at, low, high = (v[~done] for v in (asked, at, low, high))
            low, high = index.narrowed(low, high, x[at])
            alive = high > low
            asked, at, low, high = asked[alive], at[alive] + 1, low[alive], high[alive]

    for _ in range(int(exact.max(initial=0))):
        go = at < middle[asked]
        low[go], high[go] = index.narrowed(low[go], high[go], x[at[go]])
        at[go] += 1
        alive = high > low
        asked, at, low, high = asked[alive], at[alive], low[alive], high[alive]
    while len(asked):
        inside = at < end[asked]
        # a letter left out: the last of a run of equal ones stands for all of them
        last = inside & ((at + 1 == end[asked]) | (x[at] != x[np.minimum(at + 1, len(x) - 1)]))
        if backwards:
            last &= run[np.minimum(at, len(run) - 1)] >= middle[asked]
        finish(asked[last], at[last] + 1, low[last], high[last])
        pair, letter = index.ahead(low, high)
        new_low, new_high = index.narrowed(low[pair], high[pair], letter)
        other = (letter != x[at[pair]]) | ~inside[pair]
        swapped = other & inside[pair]
        finish(asked[pair[swapped]], at[pair[swapped]] + 1, new_low[swapped], new_high[swapped])
        if backwards:
            same = letter == x[at[pair] - 1]
            other &= np.where(same, run[at[pair] - 1], at[pair]) > middle[asked[pair]]
        finish(asked[pair[other]], at[pair[other]], new_low[other], new_high[other])
        go = np.flatnonzero(inside)
        low, high = index.narrowed(low[go], high[go], x[at[go]])
        alive = high > low
        asked, at, low, high = asked[go][alive], at[go][alive] + 1, low[alive], high[alive]
    return tuple(np.concatenate(v) if v else np.zeros(0, np.int64) for v in ([a for a, _ in out], [b for _, b in out]))


def _searched(key: tuple, table: pa.Table) -> pa.Table:
    """Near words in one part of the vocabulary: how many each asked word has, and the most frequent."""
    backwards = key[0].as_py() == 1
    table = table.sort_by("word")
    indexed = table.filter(table["indexed"])
    words, counts = indexed["word"].to_pylist(), indexed["n"].to_numpy()
    questions = table.filter(table["asked"])["word"].to_pylist()
    index = Index([w[::-1] for w in words] if backwards else words)
    parts = []
    for k in range(0, len(questions) if words else 0, ASKED):
        some = [w[::-1] for w in questions[k : k + ASKED]] if backwards else questions[k : k + ASKED]
        sizes = np.fromiter(map(len, some), np.int64, len(some))
        asked, found = one_error(index, some, sizes - sizes // 2 if backwards else sizes // 2, backwards)
        order = np.lexsort([found, -counts[found], asked])
        asked, first, n = np.unique(asked[order], return_index=True, return_counts=True)
        best = found[order][first]
        parts.append(pa.table({"word": pa.array([questions[k + a] for a in asked], pa.string()), "n_near": n, "form": pa.array([words[b] for b in best], pa.string()), "form_n": counts[best]}))
    return pa.concat_tables(parts) if parts else pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "form": pa.array([], pa.string()), "form_n": pa.array([], pa.int64())})


def near_words(words: DataFrame, part: int = PART) -> DataFrame:
    """``word, n_near, form, form_n``: for each of ``words`` (``word, n``) with near words their number and the most frequent."""
    ends = F.array(*(F.struct(F.lit(k).alias("side"), F.expr(f"{side}(word, {SHARED})").alias("shared")) for k, side in enumerate(("left", "right"))))
    sides = words.select("word", "n", F.inline(ends))
    sizes = sides.groupBy("side", "shared").agg(F.ceil(F.count("*") / part).alias("parts"))
    groups = words.count() // part + 1
    placed = sides.join(sizes, ["side", "shared"]).withColumn("own", F.expr("pmod(xxhash64(word), parts)"))
    alone = placed.where("parts = 1").select("side", F.expr(f"cast(pmod(xxhash64(shared), {groups}) as string)").alias("place"), F.lit(0).alias("index"), F.lit(0).alias("question"), "word", "n", F.lit(True).alias("indexed"), F.lit(True).alias("asked"))
    other = placed.where("parts > 1").select("*", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    shared = F.concat(F.lit("="), "shared").alias("place")
    own, others = F.col("own").cast("int"), F.col("other").cast("int")
    divided = [other.select("side", shared, own.alias("index"), others.alias("question"), "word", "n", F.lit(True).alias("indexed"), F.lit(False).alias("asked")),
               other.select("side", shared, others.alias("index"), own.alias("question"), "word", "n", F.lit(False).alias("indexed"), F.lit(True).alias("asked"))]
    rows = alone.unionAll(divided[0]).unionAll(divided[1])
    found = rows.groupBy("side", "place", "index", "question").applyInArrow(_searched, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def variants(words: DataFrame, lift: int = LIFT, part: int = PART) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: each of ``words`` (``word, n``; each once, of six characters or more) with the word it is a variant of.

    The form is the most frequent near word if it is ``lift`` times as frequent; the root is where forms lead to.
    """
    words = written(words.select("word", "n"), "vocabulary")
    own = words.join(near_words(words, part), "word", "left").withColumn("variant", F.expr(f"form_n >= {lift} * n"))
    own = written(own.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(variant, form, null)").alias("form"), F.expr("if(variant, form_n, null)").alias("form_n")), "near-words")
    roots = own.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a root is followed; forms grow more frequent, so chains are short and end
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return own.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
