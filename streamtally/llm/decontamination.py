"""Finds benchmark passages in training documents, also where single words were replaced.

Seeds are spaced: a mask names the words of a window that count and skips the others,
so a replaced word at a skipped place leaves the hash as it was. The hashes of all
windows of the benchmark are joined with those of all windows of all documents. Each hit
fixes how the item lies on the document; the overlap is then checked word by word. It
counts if some stretch of STRETCH words (or the whole of a shorter item) has at least
LEAST_EQUAL of its words equal.

Short items have masks of their own; those of four words or fewer are looked up as a whole.
A document's words are found once, and each hit is checked against the few words around it,
so an item that a document repeats costs no more than other text of that length.

Only built-in expressions run here. Words are runs of letters and digits, lower-cased; in scripts
written without spaces each character is a word.
The benchmark's seeds are sent to all executors if they are few, else both sides are
shuffled; only hashes and places take part in that join, and the texts with hits are
read again for the check. Nulls and texts without words hold no passage and are in none.
Repeated items and rows give one result for each pair of ids (nulls being one id). Other
columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.storage import BROADCAST_ROWS, small_side, written

#: Places of a window that count. However the words that may differ lie in a stretch, one of these masks misses them all.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 2, 3, 5, 6, 7), (0, 1, 2, 5, 8, 9), (0, 1, 2, 4, 8, 9))
STRETCH = 15
LEAST_EQUAL = 0.8
#: The same for shorter items of these sizes, for which the masks above are too long or not enough.
SHORT_MASKS = {range(10, 12): ((0, 3, 4, 5, 6), (0, 1, 2, 4, 5)), range(5, 10): ((0, 1, 2, 3), (0, 1, 3, 4), (0, 1, 2, 4), (0, 2, 3, 4))}
#: Words from which on an item removes the documents that hold it; shorter ones, such as "yes", are everyday text.
REMOVES_FROM = 8

_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[{_UNSPACED}]\p{{M}}*|[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]+"

Mask = tuple[int, ...]


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def masks_for(size: int) -> tuple[Mask, ...]:
    """The masks that are laid on an item of ``size`` words, wherever they fit."""
    own = next((masks for sizes, masks in SHORT_MASKS.items() if size in sizes), ())
    return (MASKS if size >= 10 else ()) + own or (tuple(range(size)),)


def _windows(words: Column) -> Column:
    """Where windows begin."""
    return F.explode(F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)))


def _seed(words: Column, at: Column, mask: Mask, number: int) -> Column:
    """The hash of the words at a mask's places, null if one is beyond the text; the mask's number keeps them apart."""
    seed = F.xxhash64(F.lit(number), *[F.get(words, at + place) for place in mask])
    return F.when(at + mask[-1] < F.size(words), seed)


def _once(value: Column) -> Column:
    """``value`` computed once a row: the optimizer copies a plain column into lambdas, but not a generated one."""
    return F.explode(F.array(value))


def _equal(found: Column, item: Column, shift: Column) -> Column:
    """For each word of the item 1 if the document has it at the same place of the overlap, else 0."""
    return F.transform(item, lambda word, k: F.when((k >= shift) & (F.get(found, k - shift) == word), 1).otherwise(0))


def _best_stretch(equal: Column) -> Column:
    width = F.least(F.size(equal), F.lit(STRETCH))
    sums = F.transform(
        F.sequence(F.lit(1), F.size(equal) - width + 1),
        lambda start: F.aggregate(F.slice(equal, start, width), F.lit(0), lambda a, b: a + b),
    )
    return F.array_max(sums) / width


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, size, shift``: where some seed of an item of ``size`` words and of a document agree."""
    lengths = [size for size, in items.select(F.least(F.size("item"), F.lit(STRETCH))).distinct().collect()]
    masks = sorted({mask for size in lengths for mask in masks_for(size)})
    length = F.least(F.size("item"), F.lit(STRETCH))
    places = items.select("item_id", "item", _windows(F.col("item")).alias("item_at"))
    own = [F.when(length.isin([size for size in lengths if mask in masks_for(size)]), _seed(F.col("item"), F.col("item_at"), mask, k)) for k, mask in enumerate(masks)]
    seeds = places.select("item_id", F.size("item").alias("size"), "item_at", F.explode(F.array(F.lit(None).cast("long"), *own)).alias("seed")).where("seed is not null").distinct()
    windows = docs.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", "words", _windows(F.col("words")).alias("at"))
    seeded = windows.select("doc_id", "at", F.explode(F.array(F.lit(None).cast("long"), *[_seed(F.col("words"), F.col("at"), mask, k) for k, mask in enumerate(masks)])).alias("seed"))
    return seeded.join(small_side(seeds), "seed").select("doc_id", "item_id", "size", (F.col("at") - F.col("item_at")).alias("shift")).distinct()


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, equal_words, share``: items found in documents, with the best overlap's figures.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. ``equal_words`` counts over
    the whole item, ``share`` over its best stretch.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0)
    hits = written(_hits(docs, items), "benchmark-hits")
    of_doc = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_list(F.struct("item_id", "size", "shift")).alias("hits"))
    few = hits.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    found = docs.join(F.broadcast(of_doc) if few else of_doc, docs["doc_id"].eqNullSafe(F.col("hit_id")))
    found = found.select("doc_id", "hits", _once(words(F.col("text"))).alias("found"))

    def around(hit: Column) -> Column:
        """The document's words beside the item, and how many of the item's words come before the text."""
        begin = F.greatest(hit["shift"], F.lit(0))
        beside = F.slice("found", begin + 1, F.greatest(hit["size"] + hit["shift"] - begin, F.lit(0)))
        return F.struct(hit["item_id"].alias("hit_item"), beside.alias("beside"), (begin - hit["shift"]).alias("before"))

    local = found.select("doc_id", F.inline(F.transform("hits", around)))
    overlap = local.join(small_side(items), F.col("hit_item").eqNullSafe(F.col("item_id")))
    overlap = overlap.select("doc_id", "item_id", _once(_equal(F.col("beside"), F.col("item"), F.col("before"))).alias("equal"))
    checked = overlap.select("doc_id", "item_id", F.aggregate("equal", F.lit(0), lambda a, b: a + b).alias("equal_words"), _best_stretch(F.col("equal")).alias("share"))
    return checked.where(F.col("share") >= LEAST_EQUAL).groupBy("doc_id", "item_id").agg(F.max("equal_words").alias("equal_words"), F.max("share").alias("share"))


def _benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaks(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), _benchmark(spark, data_dir))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of REMOVES_FROM words or more, all columns as they were."""
    items = _benchmark(spark, data_dir).where(F.size(words(F.col("text"))) >= REMOVES_FROM)
    leaking = written(leaks(docs.select("doc_id", "text"), items).select("doc_id").distinct(), "leaking-documents")
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("id"))
    leaking = small_side(leaking)
    return rows.join(leaking, rows["id"].eqNullSafe(leaking["doc_id"]), "left_anti").select("row.*")
