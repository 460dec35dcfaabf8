"""Spelling variants against brute force; the words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from streamtally.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _brute(counts):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if _near(word, w))
        form = near[0] if near and -near[0][0] >= 10 * n else None
        out[word] = [form and form[1], word, n, len(near), form and -form[0]]
    for word, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {(w, *row) for w, row in out.items()}


@pytest.mark.parametrize("part", [50_000, 15])
def test_variants_equal_brute_force(spark, part):
    rng = random.Random(part)
    words = {"".join(rng.choices("abé", k=rng.randrange(7, 10))) for _ in range(250)} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "zzzzzzz"}
    words |= {"information", "informations", "informaton", "infformation", "nformation", "x" * 3000, "x" * 3001}
    counts = {w: rng.choice([2, 3, 40, 500, 500, 9000]) for w in sorted(words)}
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert {tuple(r) for r in spelling.variants(rows, part=part).collect()} == _brute(counts)


def test_vocabulary_counts_whole_texts(spark):
    texts = [None, "", "Über-Größe Größere größere", "ABCDEFG abcdefg×÷ a1b", "Ünlike ünlikely Ünlikely ÜNLIKELY", "longword " * 3000, "Ωmegaword omegaword_omegaword"]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, texts[2]]], "text string, word string")
    want = Counter()
    for text in [*texts, texts[2]]:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert {r.word: r.n for r in spelling.vocabulary(docs).collect()} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


def test_no_words(spark):
    assert spelling.variants(spelling.vocabulary(spark.createDataFrame([], "text string"))).collect() == []
