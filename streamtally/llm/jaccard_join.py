"""Joins documents whose sets of word shingles have a Jaccard similarity of 0.9 or more.

One minus that similarity is a metric, so the join works by distances to pivots. A region is
joined at once while it is small. A larger one gets pivots from among its documents: each
document is at home with its nearest pivot, and also visits every pivot that is further away
by no more than the joining distance. By the triangle inequality two linked documents then
meet in the home of the one that is nearer to its pivot. Documents far from all pivots form a
region of their own. The new regions are joined in the same way.

Most documents share nothing, and a pivot says nothing about two texts that are both at
distance one from it. So regions start from, and after each division are cut down to, groups
that could hold links at all: if a set is divided by hashes into more parts than two linked
sets can differ in, they have an equal part. Which hashes divide the sets changes each time.

A region that pivots cannot divide, because its documents surround one of them, is joined in
blocks, by rings as wide as the joining distance: a link never skips a ring, and the documents
of the innermost are one group already, being linked with the pivot. No links are lost on the way, and no pairs of documents ever leave a task: it
passes on a spanning tree of the links that it finds. Equal sets are one node throughout.

A text has a shingle for each three words in a row, or one for all if it has fewer words. Null
texts and texts without words have no set and no links. Repeated rows stay, each with its
group. A document without an id only belongs to the group of documents with an equal set and
connects no others. Other columns are never read. Shingles and sets are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.simhash import joined
from streamtally.llm.storage import small_side, written
from streamtally.llm.texts import Spans, blocks, mixed, words
from streamtally.operators.graph import components

SHINGLE = 3
#: Linked sets have at least this many hundredths of their union in common.
SHARE = 90
#: Documents that are joined at once (a long one counts once more for each LONG shingles), and pivots of a larger region.
REGION, LONG, PIVOTS = 1000, 4000, 8
#: A region that keeps more than this share of the one it comes from is joined in blocks.
STUCK = 0.7

#: The least set size that allows a link between different sets, and the sizes from which on more parts are needed.
_FIRST = -(-SHARE // (100 - SHARE))
_STEPS = [_FIRST]
while _STEPS[-1] < 1 << 40:
    _STEPS.append(-(-_STEPS[-1] * 13 // 10))
_STEPS = np.array(_STEPS)


def _sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block, sorted, and their number."""
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    starts, ends, text = words(data, bounds)
    hashes = mixed(Spans(data).hashes(starts, ends))
    n = np.bincount(text, minlength=len(bounds) - 1)
    first = np.concatenate([[0], np.cumsum(n)])[:-1]
    whole = n[text] >= SHINGLE
    shingle, valid = hashes.copy(), np.ones(len(hashes), bool)
    for k in range(1, SHINGLE):
        more = np.zeros(len(text), bool)  # a k-th word follows in the text
        more[:-k] = text[k:] == text[:-k]
        on = np.flatnonzero(more)
        shingle[on] = mixed(shingle[on] * np.uint64(3) + hashes[on + k])
        valid &= more | ~whole
    valid &= whole | (np.arange(len(text)) == first[text])
    shingle, text = shingle[valid], text[valid]
    order = np.lexsort([shingle, text])
    shingle, text = shingle[order], text[order]
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])) if len(text) else valid[:0]
    return shingle[new], np.bincount(text[new], minlength=len(bounds) - 1)


def _keys(shingles: np.ndarray, sizes: np.ndarray, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``row, key``: linked sets with the same ``salt`` have a key in common."""
    step = np.searchsorted(_STEPS, sizes, "right") - 1
    rows, keys = [], []
    for lower in (0, 1):
        # a set also takes the parts of the next lower step if that holds sets that it may link with
        use = (step >= lower) & (sizes > 0) if not lower else (step >= 1) & (SHARE * sizes <= 100 * (_STEPS[step] - 1))
        own = np.flatnonzero(use)
        level = step[own] - lower
        differ = (_STEPS[level + 1] - 1) * (100 - SHARE) // SHARE
        spare = 1 + differ // 100
        parts = differ + 1 + spare
        begin = np.cumsum(parts) - parts
        values = mixed(shingles[np.repeat(use, sizes)] + np.repeat(salt[own], sizes[own]))
        place = np.repeat(begin, sizes[own]) + (values % np.repeat(parts, sizes[own]).astype(np.uint64)).astype(np.int64)
        sums, full = np.zeros(int(parts.sum()), np.uint64), np.zeros(int(parts.sum()), bool)
        np.add.at(sums, place, mixed(values))
        full[place] = True
        row = np.repeat(np.arange(len(own)), parts)
        part = (np.arange(len(row)) - begin[row]).astype(np.uint64)
        empty = parts - np.bincount(row[full], minlength=len(own))
        keep = full | (empty > spare)[row]  # linked sets agree in more than ``spare`` parts, so in a full one unless more are empty
        name = mixed(part * np.uint64(64) + level[row].astype(np.uint64)) + salt[own][row]
        rows.append(own[row[keep]])
        keys.append(mixed(sums[keep] + mixed(name[keep])))
    return np.concatenate(rows), np.concatenate(keys)


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))])
    return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(values[order].view(np.int64))).cast(pa.list_(pa.int64()))


def _names(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each set."""
    sums, ends = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)))]), np.cumsum(sizes)
    return mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _measured(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, node, keys``: the size of each set, its name and what it may share with others."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, bounds in blocks(batch.column(1), 1 << 20):
                shingles, sizes = _sets(data, bounds)
                rows, keys = _keys(shingles, sizes, np.zeros(len(sizes), np.uint64))
                ids = batch.column(0)[at : at + len(sizes)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(_names(shingles, sizes)), _lists(rows, keys, len(sizes))], ["id", "n_shingles", "node", "keys"])
                at += len(sizes)

    return docs.mapInArrow(measure, "id long, n_shingles long, node long, keys array<long>")


def _edges(keyed: DataFrame) -> DataFrame:
    """``node, hub``: rows that connect the nodes of ``keyed`` (``node, keys``) that share keys.

    The least node with a key is its hub. Similar nodes share many keys with many hubs, so a node is
    only tied to its least hub, and so are its other hubs: nodes with the same hubs need them once.
    """
    single = keyed.select("node", F.explode("keys").alias("key"))
    hubs = single.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub != other")
    found = single.join(hubs.select("key", "hub"), "key").groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    tied = F.explode(F.array_union("hubs", F.array("node"))).alias("node")
    return found.select(tied, F.array_min("hubs").alias("hub")).distinct()


def _groups(keyed: DataFrame) -> DataFrame:
    """``node, label``: the nodes of ``keyed`` (``node, keys``) that keys connect with others."""
    return components(written(_edges(keyed), "may-link"), "node", "hub")


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    return table.column("node").to_numpy(), np.concatenate([np.zeros(0, np.uint64), *sets]), np.fromiter(map(len, sets), np.int64, len(sets))


def _compared(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set of a region the first that links lead to."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sizes), len(sizes)))
    columns = int(column.max(initial=-1)) + 1
    for start in range(0, columns, 4096):
        some = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((len(sizes), min(4096, columns - start)), np.float32)
        holds[row[some], column[some] - start] = 1
        both += holds @ holds.T
    a, b = np.nonzero(100 * both >= SHARE * (sizes[:, None] + sizes - both))
    return joined(np.arange(len(sizes)), a, b)


def _links(table: pa.Table) -> pa.Table:
    """``a, b``: a spanning tree of the links in each region of a group of regions."""
    table = table.sort_by("region")
    region = table.column("region").to_numpy()
    cuts = np.flatnonzero(np.append(True, region[1:] != region[:-1])).tolist() + [len(region)]
    a, b = [], []
    for first, last in zip(cuts, cuts[1:]):
        node, shingles, sizes = _unpacked(table.slice(first, last - first))
        root = _compared(shingles, sizes)
        some = np.flatnonzero(root != np.arange(len(root)))
        a.append(node[some])
        b.append(node[root[some]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _distances(shingles: np.ndarray, sizes: np.ndarray, pivots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distance of each set from each pivot, and whether they link."""
    ends, far, links = np.cumsum(sizes), np.ones((len(sizes), len(pivots))), np.zeros((len(sizes), len(pivots)), bool)
    for k, pivot in enumerate(pivots):
        held = np.concatenate([[0], np.cumsum(np.isin(shingles, pivot))])
        both = held[ends] - held[ends - sizes]
        union = sizes + len(pivot) - both
        far[:, k], links[:, k] = 1 - both / union, 100 * both >= SHARE * union
    return far, links


def _homes(table: pa.Table) -> pa.Table:
    """The new regions of the documents in one part of a region: ``region, node, shingles, pivot, ring, parent``."""
    is_pivot = table.column("is_pivot")
    nodes, shingles, sizes = _unpacked(table.filter(is_pivot).sort_by("node"))
    pivots = np.split(shingles, np.cumsum(sizes)[:-1])
    reach = 1 - SHARE / 100 + 1e-9
    between, _ = _distances(shingles, sizes, pivots)
    chosen: list[int] = []  # the most central pivot first, and no other near a chosen one
    for k in np.argsort(between.sum(1), kind="stable"):
        if not chosen or between[k, chosen].min() > 3 * reach:
            chosen.append(int(k))
    table = table.filter(pc.invert(is_pivot))
    node, shingles, sizes = _unpacked(table)
    far, links = _distances(shingles, sizes, [pivots[k] for k in chosen])
    nearest, edge = far.min(1), 1 - 2 * reach
    visits = far <= np.minimum(nearest, edge)[:, None] + reach
    row, at = np.nonzero(np.column_stack([visits, nearest > edge]))
    ring = np.column_stack([np.where(links, 0, np.maximum(far // reach, 1)), np.ones(len(node))])[row, at]
    name = np.append(nodes[chosen], 0)[at]
    region = mixed(table.column("region").to_numpy()[row].view(np.uint64) * np.uint64(3) + name.view(np.uint64))
    whole = table.take(pa.array(row))
    columns = {"region": region.view(np.int64), "node": whole["node"], "shingles": whole["shingles"], "pivot": name, "ring": ring.astype(np.int64), "parent": whole["size"]}
    return pa.table(columns)


def _divided(regions: DataFrame, most: int, seed: int) -> DataFrame:
    """``region, node, shingles, pivot, ring, parent`` of the regions around the pivots of ``regions``, ``parent`` being the old size."""
    spread = [F.min(F.struct(F.xxhash64("node", F.lit(seed * PIVOTS + k)).alias("h"), "node"))["node"] for k in range(PIVOTS)]
    pivots = regions.groupBy("region").agg(F.array_distinct(F.array(*spread)).alias("nodes")).select("region", F.explode("nodes").alias("node"))
    columns, parts = ["region", "node", "shingles", "size"], F.ceil(F.col("size") / most)
    rows = regions.select(*columns, F.pmod(F.xxhash64("node"), parts).alias("part"), F.lit(False).alias("is_pivot"))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
    centres = regions.join(pivots, ["region", "node"]).dropDuplicates(["region", "node"]).select(*columns, copies, F.lit(True).alias("is_pivot"))
    return rows.unionAll(centres).groupBy("region", "part").applyInArrow(_homes, "region long, node long, shingles binary, pivot long, ring long, parent long")


def _blocks(regions: DataFrame, most: int) -> DataFrame:
    """``region, node, shingles``: blocks of ``regions`` in which all meet that are in the same ring or in neighbouring ones."""
    count = F.ceil(2 * F.col("size") / most)
    rows = regions.select("region", "node", "shingles", "ring", F.pmod(F.xxhash64("node"), count).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("other"))
    same = "if(ring = 0, null, struct(ring as inner, ring as outer, least(block, other) as a, greatest(block, other) as b))"
    outwards, inwards = "struct(ring as inner, ring + 1 as outer, block as a, other as b)", "if(ring = 0, null, struct(ring - 1 as inner, ring as outer, other as a, block as b))"
    met = rows.select("region", "node", "shingles", F.explode(F.expr(f"array_compact(array({same}, {outwards}, {inwards}))")).alias("pair"))
    return met.select(F.xxhash64("region", "pair").alias("region"), "node", "shingles")


def _rekeyed(regions: DataFrame, seed: int) -> DataFrame:
    """``regions`` cut down to groups that could hold links, found by other hashes than before."""

    def rekey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = pa.Table.from_batches([batch.slice(k, 500)])
                node, shingles, sizes = _unpacked(part)
                region = part.column("region").to_numpy().view(np.uint64)
                rows, keys = _keys(shingles, sizes, mixed(region + np.uint64(seed)))
                own = mixed(region * np.uint64(5) + node.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), part.column("region").combine_chunks(), part.column("node").combine_chunks(), _lists(rows, keys, len(part))], ["own", "region", "node", "keys"])

    keyed = written(regions.select("region", "node", "shingles").mapInArrow(rekey, "own long, region long, node long, keys array<long>"), "region-keys")
    labels = _groups(keyed.select(F.col("own").alias("node"), "keys")).withColumnRenamed("node", "own")
    named = keyed.select("own", "region", "node").join(labels, "own").select("region", "node", "label")
    return regions.join(named, ["region", "node"]).select(F.col("label").alias("region"), "node", "shingles", "ring", "parent")


def _joined_regions(regions: DataFrame, most: int) -> DataFrame:
    """``a, b``: links that connect all linked sets of ``regions`` (``region, node, shingles``)."""
    found, seed = [], 0
    regions = regions.select("*", F.lit(1).cast("long").alias("ring"), F.lit(None).cast("long").alias("parent"))
    while True:
        sizes = written(regions.groupBy("region").agg(F.sum(1 + F.floor(F.length("shingles") / (8 * LONG))).alias("size")), "region-sizes")
        sized = regions.join(sizes, "region")
        stuck = f"size > {most} and size > {STUCK} * parent"
        small = sized.where(f"size <= {most}").select("region", "node", "shingles")
        if seed:
            small = small.unionAll(_blocks(sized.where(stuck), most))
        groups = (sizes.agg(F.sum("size")).first()[0] or 0) // most + 1 if not seed else 1 << 40  # small regions share a group at first
        found.append(written(small.groupBy(F.pmod(F.xxhash64("region"), F.lit(groups)).alias("group")).applyInArrow(_links, "a long, b long"), "links"))
        seed += 1
        large = sized.where(f"size > {most} and not ({stuck} and parent is not null)")
        if large.isEmpty():
            return reduce(DataFrame.unionAll, found)
        divided = written(_divided(large, most, seed), "regions")
        found.append(divided.where("ring = 0 and pivot != node").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
        regions = written(_rekeyed(divided, seed), "smaller-regions")


def linked_groups(docs: DataFrame, most: int = REGION) -> DataFrame:
    """``id, n_shingles, group``: for each of ``docs`` (``id, text``) its number of shingles and the least id that links lead to."""
    measured = written(_measured(docs.select(F.col("id").cast("long"), "text")), "shingle-sets")
    labels = written(_groups(measured.select("node", "keys")), "may-link-groups")
    # one document for each set that may have links; only their texts are read again
    chosen = measured.where("id is not null").join(labels, "node").groupBy("node", "label").agg(F.min("id").alias("id"))
    texts = docs.select(F.col("id").cast("long"), "text").join(small_side(written(chosen, "chosen-documents")), "id")

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, bounds in blocks(batch.column(2), 1 << 20):
                shingles, sizes = _sets(data, bounds)
                parts = pa.array([x.tobytes() for x in np.split(shingles, np.cumsum(sizes)[:-1])], pa.binary())
                found = pa.RecordBatch.from_arrays([*(batch.column(k)[at : at + len(sizes)] for k in (0, 1)), parts], ["region", "node", "shingles"])
                yield found.filter(pa.array(found.column(1).to_numpy() == _names(shingles, sizes)))  # another text may have the same id
                at += len(sizes)

    regions = written(texts.select("label", "node", "text").mapInArrow(unfold, "region long, node long, shingles binary"), "first-regions")
    links = written(_joined_regions(regions, most), "all-links")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("hub")).unionAll(links.select("b", "b"))
    named = measured.select("id", "n_shingles", "node").join(components(members, "node", "hub"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = named.groupBy("label").agg(F.min("id").alias("least"))
    return named.join(least, "label").select("id", "n_shingles", F.expr("if(n_shingles = 0, id, least)").alias("group"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of shingles and the group of every document, the group named by its smallest document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return linked_groups(docs.select(F.col("doc_id").alias("id"), "text")).select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"))
