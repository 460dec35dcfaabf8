"""The training text operators on small made-up rows, against brute force, round trips and held-out rows."""

import os
import random
import re
import time
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import decontamination, html_text, packing, quality_classifier, quality_rules, simhash, token_counts, tokens, toxicity, url_filter, warc

ODD = [None, "", " \t\n", "a", "a b", "b a\n" * 30, "The cat sat. " * 3, "é ü\x0bß\x1cx", "w" * 50_000, "one two three four five six seven eight nine ten eleven"]


def _docs(spark, texts):
    """Documents with a null id, a repeated row, and columns named like those the operators make."""
    rows = [(k, text, "x", k) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None)] if rows else [], "doc_id long, text string, row string, id long")


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found, covered = defaultdict(list), set()
    for k in range(len(words) - 4):
        found[tuple(words[k : k + 5])].append(k)
    for places in found.values():
        if len(places) > 1:
            covered.update(k + j for k in places for j in range(5))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices(["a", "b", " ", "\n", "#", "é"], k=rng.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = docs.select("id", quality_rules.judged(F.col("text"), np.zeros(quality_rules.BUCKETS, np.int64)).alias("f")).select("id", "f.*").collect()
    for row in rows:
        assert tuple(row)[1:6] == _measures(texts[row.id])
        assert row.kept == (not row.base_failed) == (row.n_words >= 10 and 5 * row.n_repeat_words <= row.n_words)


def test_quality_rules_and_classifier_on_unseen_documents(spark, small_dir, mid_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    weights = quality_rules.fitted(docs, spark.createDataFrame([(k,) for k, q in labels.items() if q and k % 2], "id long"))
    judged = docs.select("doc_id", quality_rules.judged(docs["text"], weights).alias("f")).select("doc_id", "f.*").collect()
    clean = [r.kept for r in judged if labels.get(r.doc_id) == 1 and r.doc_id % 2 == 0 and not r.base_failed]
    junk = [r.kept for r in judged if labels.get(r.doc_id) == 0 and r.doc_id % 2 == 0]
    assert np.mean(clean) > 0.97 and np.mean(junk) < 0.1
    views = docs.select(F.col("doc_id").alias("id"), quality_classifier.content(docs["text"]).alias("content"), quality_classifier.metadata(docs, ("source",)).alias("meta"))
    seen = spark.createDataFrame([(k, q) for k, q in labels.items() if k % 2], "id long, good int")
    model = quality_classifier.co_trained(views.cache(), seen, 1)
    scores = {r.id: r.p.score for r in views.select("id", model.scores(F.col("content"), F.col("meta")).alias("p")).collect()}
    right = [(scores[k] >= 0.5) == (q == 1) for k, q in labels.items() if k % 2 == 0]
    assert np.mean(right) > 0.95


@pytest.mark.parametrize("crowded", [20_000, 4])
def test_near_duplicate_groups_equal_brute_force(spark, crowded):
    rng = np.random.default_rng(2)
    prints = np.repeat(rng.integers(0, 2**64, 60, dtype=np.uint64), 8)
    for _ in range(3):
        prints = prints ^ np.where(rng.random(len(prints)) < 0.7, np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64), np.uint64(0))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    want = np.arange(len(prints))
    while (want != (new := np.where(near, want, len(want)).min(1))).any():
        want = new
    rows = spark.createDataFrame([(k, int(x)) for k, x in enumerate(prints.view(np.int64))], "id long, print long")
    got = {r.id: r.group for r in simhash.grouped(rows, crowded).collect()}
    assert got == dict(enumerate(want.tolist()))


def test_one_of_each_group_stays(spark):
    docs = _docs(spark, ["a b c d", "A b  c D", None, "", "other words here now"])
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 2, 4]


def test_passages_are_found_with_replaced_words(spark):
    item = " ".join(f"w{k}" for k in range(20))
    changed = item.replace("w7 ", "other ").replace("w15", "more")
    short = " ".join(f"v{k}" for k in range(15))
    docs = _docs(spark, [f"x y {item}. End", f"Start {changed}", item[:30], "clean text " * 20, None, item.upper(), re.sub(r"v(3|7|11)\b", "other", short)])
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (4, short)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.equal_words for r in decontamination.leaks(docs, items).collect()}
    assert found == {(0, 1): 20, (1, 1): 18, (5, 1): 20, (6, 4): 12}


def test_some_mask_avoids_any_three_replaced_words_of_fifteen():
    for replaced in combinations(range(decontamination.STRETCH), 3):
        assert any(not {at + place for place in mask} & set(replaced) for mask in decontamination.MASKS for at in range(decontamination.STRETCH - mask[-1]))


def test_short_items_and_items_without_spaces_are_found(spark):
    texts = {"one": "a Yes, b", "three": "see red green blue here", "six": "q1 q2 other q4 q5 q6", "ten": "t2 x t4 t5 t6 t7 t8 t9 t10 more", "chinese": "他说今天天气很好我们一起去公园散步吧。", "thai": "วันนี้อากาศดี", "none": "red green, q1 q2 q3, 今天"}
    items = {"one": "yes", "three": "Red green blue", "six": "q1 q2 q3 q4 q5 q6", "ten": " ".join(f"t{k}" for k in range(1, 11)), "chinese": "今天天气很好我们一起去公园玩耍", "thai": "อากาศดี"}
    docs, benchmark = (spark.createDataFrame(list(x.items()), f"{name} string, text string") for x, name in ((texts, "doc_id"), (items, "item_id")))
    assert sorted((r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()) == sorted((k, k) for k in items)


def _may_differ(size):
    return max(n for n in range(size) if (size - n) / size >= decontamination.LEAST_EQUAL)


def test_short_masks_avoid_all_words_that_may_differ():
    for size in range(1, decontamination.STRETCH):
        placed = [{at + place for place in mask} for mask in decontamination.masks_for(size) for at in range(size - mask[-1])]
        for replaced in combinations(range(size), _may_differ(size)):
            assert any(not mask & set(replaced) for mask in placed)


def _overlap(text, item):
    """The greatest number of equal words, and share of a stretch, over all ways to lay the item on the text."""
    best, width = (0, 0), min(len(item), decontamination.STRETCH)
    found = []
    for shift in range(-len(item), len(text)):
        equal = [0 <= k + shift < len(text) and text[k + shift] == word for k, word in enumerate(item)]
        share = max(sum(equal[k : k + width]) for k in range(len(item) - width + 1)) / width
        if share >= decontamination.LEAST_EQUAL:
            found.append((sum(equal), share))
    return (max(a for a, _ in found), max(b for _, b in found)) if found else best


def test_leaks_equal_brute_force(spark):
    rng = random.Random(8)
    items = [[f"w{rng.randrange(40)}" for _ in range(size)] for size in [*range(1, 17), 25, 40]]
    texts = []
    for _ in range(60):
        text = [f"w{rng.randrange(40)}" for _ in range(rng.randrange(30))]
        for item in rng.sample(items, 2):
            text += [w if rng.random() < 0.85 else "x" for w in item][rng.randrange(2) :]
        texts.append(text)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in decontamination.leaks(docs, benchmark).collect()}
    want = {(d, i): _overlap(t, item)[1] for d, t in enumerate(texts) for i, item in enumerate(items)}
    assert got == {k: v for k, v in want.items() if v}


def test_repeated_items_cost_little_and_everyday_words_remove_nothing(spark, tmp_path):
    item = " ".join(f"w{k}" for k in range(20))
    docs = _docs(spark, [f"{item} " * 2000, "yes, they did", None])
    spark.createDataFrame([(1, item), (2, "Yes")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    start = time.monotonic()
    kept = decontamination.drop_leaking_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == ["", "", "no id", "yes, they did"]
    assert time.monotonic() - start < 20


def test_packing_places_each_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["the", "Ärger", "12", "it's"], k=rng.randrange(3000))) for _ in range(60)]
    rows = packing.packed(_docs(spark, texts), path).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append((r.start, r.length, r.doc_tokens))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 1024
    for k in range(len(texts) - 1):
        assert sum(n for _, n, _ in docs[k]) == docs[k][0][2]


def test_token_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(3)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    texts = ["".join(rng.choices(list(" \n\t\x1c\x85\xa0 ab1.'sé<|"), k=rng.randrange(15))) for _ in range(3000)] + ["<|endoftext|> x"]
    ours = tokens.TokenIds(f"{folder}/{packing.TOKENIZER}").encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ours] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    ids = {"a": [5, 6, 9, 9, 7, 7, 7, 7, 7, 9, 1], "b": [9], "c": []}
    for name, values in ids.items():
        (tmp_path / name).write_bytes(np.array(values, "<u2").tobytes())
    files = spark.createDataFrame([(str(tmp_path / k), 2 * len(v)) for k, v in ids.items()] + [(None, 4)], "path string, bytes long")
    got = sorted((r.path[-1], r.start, r.n_tokens, r.ended) for r in token_counts.token_counts(files, 9, block=block).collect())
    assert got == [("a", 0, 2, True), ("a", 3, 0, True), ("a", 4, 5, True), ("a", 10, 1, False), ("b", 0, 0, True)]


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/é x", "same"), (1, None, "same"), (2, "http://b", None), (4, "http://c", "é" * 300_000), (None, "http://d", "same"), (5, "http://e", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    seekable = warc.normalised(warc.streamed(df, f"{tmp_path}/one"), f"{tmp_path}/many")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_records(warc.read_index(seekable)).collect()}
    assert got == {3: (4, "revisit", 1), 1: (4, "response", None), 2: (0, "response", None), 4: (600_000, "response", None), None: (4, "response", None), 5: (0, "revisit", 2)}


def test_pages_of_a_host_agree_on_the_path(spark):
    page = "<body><nav>menu</nav><div class='box'>{}</div><article class='post-7'><h1>A &amp; b</h1><p>{}<br>x</article><footer>f</footer>"
    rows = [(k, "http://h/", page.format("buy", "long text " * 20)) for k in range(3)] + [(3, "http://h/", page.format("a box with far more text", "Ti.")), (4, None, None)]
    got = {r.page_id: r.text for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "A & b\nTi. x" and got[4] == "" and got[0].startswith("A & b\nlong text long")


@pytest.mark.parametrize("html, text", [
    ("<div class='page with-sidebar'><header class='top'>Site</header><article><header class='entry-header'><h1>Head</h1></header><p>Body", "Head\nBody"),
    ("<main><p title=it's data-id='comments'>Kept &lt;b&gt;</p><ol class=commentlist><li>Reader</ol><form>Mail</form></main><div id='cookie-notice'>We use", "Kept <b>"),
    ("<article><h1>Headline</h1><div class='entry-content'><p>A long text under it.</div></article>", "Headline\nA long text under it."),
    ("<article><section>" + "Three quarters. " * 3 + "</section><section>The last quarter</section></article>", "Three quarters. Three quarters. Three quarters.\nThe last quarter"),
    ("<div><article class='post first'>" + "One. " * 9 + "</article><article class=post>Two</article></div>", " ".join(["One."] * 9) + "\nTwo"),
    ("<h1>Head</h1><div class=text>No article around this longer text</div>", "Head\nNo article around this longer text"),
    ("<article><p>Text<h2 id='related-work'>Related work</h2><section id='social-history'>Of towns</section></article>", "Text\nRelated work\nOf towns"),
    ("<main><section id='social-history'>Of towns</section></main><form>Mail</form>", "Of towns"),
    ("<main><article>Text</article><section id='comments'>Reader</section></main>", "Text"),
    ("<div class='site right-sidebar'><nav>Menu</nav><article>Text</article><ol class=comments><li><article>Reader</article></ol></div>", "Text"),
    ("<form id=all><div class='right-sidebar'><p>No article here</p><div class='share'>Send</div></div></form>", "No article here"),
    ("<div>Text of the page</div><div class='related'><article>More</article></div>", "Text of the page"),
    ("<p>a < b and c > d<p class=\"x>y\">next<!-- <p>gone --> one<script>if (a<b) '</p>'</script>", "a < b and c > d\nnext one"),
])
def test_text_of_a_page(html, text):
    assert html_text.read_page(html).text(None) == text


@pytest.mark.parametrize("html, text", [
    ("<div class=top><a>Home</a> <a>Sports</a> | <a>World</a></div><div class=text><h1>Head</h1>Prose with <a>a link</a> in it.</div>", "Head\nProse with a link in it."),
    ("<ul><li><a>Home</a><li><a>Sports</a><li><a>World</a></ul><h1>Head</h1><div class=text>Prose.</div><p><a>One link</a>", "Head\nProse.\nOne link"),
    ("<article><table class='share-price'><tr><td>12.5</table><p class='notice-period'>Three months<div class='share-buttons'>Post</div><p class='social comment-list'>Hi", "12.5\nThree months"),
    ("<article><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul></article>", "One\nTwo\nThree"),
    ("<p>1 < 2 <b>yes</b><a href='x", "1 < 2 yes"),
    ("<p title='open>Text</p><p>more</p>", "Text\nmore"),
])
def test_menus_go_and_names_count_as_a_whole(html, text):
    assert html_text.read_page(html).text(None) == text


@pytest.mark.parametrize("html", [
    "<b " * 350_000, "<script " * 130_000, "<div>" * 100_000 + "x", "<div><i>x" + "</b>" * 100_000, "<b><div>" + "<i>" * 100_000 + "</b>" * 100_000, "<a b='" * 150_000 + ">", "<div class='ad'>" * 60_000 + "x",
    "<a x=\"'>" * 100_000, "<!-- " * 200_000, "<p>" * 300_000, "<section><article>x" * 30_000,
    "<div>" * 40_000 + "<article>x</article><div><article>y</article></div>" * 20_000,
])
def test_broken_pages_take_little_time(html):
    start = time.process_time()
    page = html_text.read_page(html)
    page.text(page.path(page.own_choice()))
    assert time.process_time() - start < 4


def test_url_rules_and_terms(spark):
    urls = {
        "http://WWW.Example.com/en/1?x": ("allow", "www.example.com/en/"), "https://m.example.com/en/": ("block", "example.com/en/"), "http://a.com": ("allow", None),
        "http://x.net/fr/casino": ("block", "net/fr/"), "http://casino-win.org/": ("block", None), "http://casinoo.org/free": ("allow", None),
        "http://a.org/free/bets": ("block", None), "http://a.org/free/free": ("allow", None), None: ("allow", None), "nothing": ("allow", None),
    }
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {list(urls)[r.page_id]: (r.verdict, r.rule) for r in url_filter.judged(df).collect()} == urls


def test_url_rules_and_terms_of_ones_own(spark):
    df = spark.createDataFrame([(1, "http://a.org/eels"), (2, "http://a.org/casino"), (3, "http://b.org/x/eels"), (4, "http://c.org/eel-pie/crab"), (5, "http://adult-education.org/")], "page_id long, url string")
    got = url_filter.judged(df, (("allow", "b.org", "/x"),), strict=("eels",), soft=("eel", "crab"))
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow"}
    assert {r.page_id: r.verdict for r in url_filter.judged(df, ()).collect()} == {1: "allow", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_quality_rules_shuffle_no_text(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "MOST_TRUSTED", 3)
    docs, seen, counts = _docs(spark, ODD), [], quality_rules.gram_counts
    monkeypatch.setattr(quality_rules, "gram_counts", lambda rows, *names: seen.append(rows) or counts(rows, *names))
    assert quality_rules.fitted(docs, docs.select("doc_id")).any()
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quality_rules_learn_from_every_trusted_text(spark, monkeypatch):
    docs = _docs(spark, [f"{word} and the rest" for word in ("eel", "crab", "squid", "whale", "shrimp", "prawn", "other", "more")])
    trusted = docs.where("id < 6").select("id")
    at_once = quality_rules.fitted(docs, trusted, "id")
    monkeypatch.setattr(quality_rules, "MOST_TRUSTED", 2)
    assert at_once.any() and (quality_rules.fitted(docs, trusted, "id") == at_once).all()


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(4)
    plain = [f"word{k}" for k in range(300)]
    rows = []
    for k in range(1200):
        toxic = k % 8 == 0
        rows.append((k, " ".join(rng.choices(plain, k=40) + (["vileone", "viletwo"] if toxic else [])), int(toxic)))  # made-up insults
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fitted(df.where("id < 800").select("id", "text"), df.where("id < 800").select("id", "toxic"))
    scored = df.where("id >= 800").select("toxic", model.score(F.col("text")).alias("s")).collect()
    assert all((r.s >= toxicity.THRESHOLD) == (r.toxic == 1) for r in scored)


def test_toxicity_in_a_rare_language(spark):
    rng = random.Random(6)
    rows = []
    for k in range(2400):
        toxic, rare = k % 6 == 0, k % 60 in (0, 1)
        words = rng.choices([f"{'palabra' if rare else 'word'}{j}" for j in range(200)], k=30)
        insults = [rng.choice(["rarovil", "malvado", "torpeza", "necedad"]) if rare else "vileone"] if toxic else []  # made-up insults
        rows.append((k, " ".join(words + insults), int(toxic), rare))
    df = spark.createDataFrame(rows, "id long, text string, toxic int, rare boolean")
    model = toxicity.fitted(df.where("id < 1800").select("id", "text"), df.where("id < 1800").select("id", "toxic"))
    scored = df.where("id >= 1800 and rare").select("toxic", model.score(F.col("text")).alias("s")).collect()
    assert all((r.s >= toxicity.THRESHOLD) == (r.toxic == 1) for r in scored)


def test_empty_tables(spark):
    docs, pages = _docs(spark, []), spark.createDataFrame([], "page_id long, url string, html string")
    assert simhash.keep_one_of_each(spark, docs, "").count() == 0
    assert packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)).count() == 0
    assert decontamination.leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert not quality_rules.fitted(docs, docs.select("doc_id")).any()
    assert html_text.extracted(pages).count() == url_filter.judged(pages).count() == 0
    assert toxicity.fitted(docs.select("id", "text"), spark.createDataFrame([], "id long, toxic int")).words.size == 0
