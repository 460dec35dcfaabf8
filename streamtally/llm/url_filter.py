"""Judges URLs by host rules and, where no rule fits, by the words in them.

A rule is a host and the beginning of a path. It fits that host and its subdomains, and
the longest rule that fits decides. Other URLs are searched for a vocabulary by an
Aho-Corasick automaton. A term counts only as a whole word, between characters that are no
letters or digits. One strict term is enough to block; soft terms, harmless alone,
block if several different ones occur.

A null URL, or one without ``://``, has an empty host and path, fits no rule and is searched
as it is (null: allowed). Repeated rows get equal verdicts. Other columns are never read.
"""

from __future__ import annotations

from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and beginning of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Words that mark adult, gambling and junk sites on their own, in English, German, French and Spanish.
STRICT = ("casino", "casinos", "escort", "escorts", "hentai", "porn", "porno", "pornos", "sexcam", "sexcams", "viagra", "warez", "xxx")
#: Words that do so only in company, as serious sites write of the same topics.
SOFT = (
    "ads", "adult", "apuestas", "bet", "bets", "betting", "bonus", "cam", "cheap", "cialis", "citas", "click", "crack", "dating", "deal", "download", "erotica",
    "erotik", "erotique", "farm", "free", "gewinnspiel", "girls", "gratis", "gratuit", "hot", "jackpot", "keygen", "kostenlos", "loan", "loans", "lottery", "malware",
    "nude", "pharmacy", "phishing", "pill", "pills", "poker", "rencontres", "sex", "sexe", "sexo", "slots", "spam", "torrent", "track", "tracker", "wetten", "win", "winner",
)
SEVERAL = 2


def host(url: Column) -> Column:
    found = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits, null if none does."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    none = F.lit(None).cast("struct<verdict:string,rule:string>")
    return F.coalesce(none, *[
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start), F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule")))
        for verdict, name, start in longest_first
    ])


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, weight in ((soft, 1), (strict, SEVERAL)):
        for term in terms:
            found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def terms(url: Column, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> Column:
    """How many different strict and soft terms each URL holds as whole words."""

    def count(column: pa.Array) -> pa.Array:
        automaton, strict_counts, soft_counts = _automaton(strict, soft), [], []
        for url in column.to_pylist():
            text, hits = (url or "").lower(), set()
            for last, (term, weight) in automaton.iter(text):
                before, after = text[last - len(term) : last - len(term) + 1] if last >= len(term) else "", text[last + 1 : last + 2]
                if not before.isalnum() and not after.isalnum():
                    hits.add((term, weight))
            strict_counts.append(sum(weight == SEVERAL for _, weight in hits))
            soft_counts.append(sum(weight == 1 for _, weight in hits))
        return pa.StructArray.from_arrays([pa.array(strict_counts, pa.int32()), pa.array(soft_counts, pa.int32())], ["strict", "soft"])

    return F.arrow_udf(count, "struct<strict:int,soft:int>").asNondeterministic()(url)


def judged(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> DataFrame:
    """``page_id, host, path, rule, verdict, strict_terms, soft_terms`` for ``page_id, url``, by the given rules and lower-case terms."""
    found = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), terms(F.col("url"), strict, soft).alias("terms"))
    ruled = found.withColumn("by_rule", rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when((F.col("terms.strict") > 0) | (F.col("terms.soft") >= SEVERAL), "block").otherwise("allow")
    return ruled.select(
        "page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", by_terms).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
