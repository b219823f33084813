"""Allow or block URLs by rules, and by the words in their hosts and paths where no rule fits.

Hosts often run words together.  Unigram Viterbi splits each part of a host into
the likeliest words, with word counts from the text of all pages.  Multinomial
naive Bayes then scores host words and path words.  It learns from the URLs that
the rules decide, so a blocked site's other addresses are recognised by the words
they share.  The part of a URL that made its rule fit teaches nothing: a blocked
section of one site says nothing about that section's name elsewhere.  Both
verdicts count as equally likely beforehand, since rules do not tell how common
unwanted URLs are among the others.

A null URL, or one without ``://``, has an empty host and path, fits no rule and
is allowed.  So is a URL without any word that the decided ones hold.  Repeated
rows get equal results.  Columns named ``host``, ``path``, ``rule`` or ``verdict``
are replaced.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.session import stage


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
CERTAINTY = 0.9  # how sure naive Bayes must be before it blocks
LONGEST_WORD = 63  # the most letters that a part of a host name may have
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def best_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text, verdict, host and path; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string,host:string,path:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fields = {"rule": rule.host + rule.path, **rule._asdict()}
        found = F.when(fits, F.struct(*[F.lit(fields[c]).alias(c) for c in ("rule", "verdict", "host", "path")])).otherwise(found)
    return found


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name``; unknown words cost more with every letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[start][0] + (math.log(counts[word] / total) if word in counts else math.log(1 / total) - 2.3 * len(word)), start)
            for start in range(max(0, end - LONGEST_WORD), end) for word in (name[start:end],)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def words_of(text: Column) -> Column:
    """All runs of letters, repeated ones included."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), F.lit(0))


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each lower-case word that fits into a host name stands in the text of the pages."""
    text = F.regexp_replace("html", "<[^>]*>", " ")
    words = pages.select(F.explode(words_of(text)).alias("word")).where(F.length("word") <= LONGEST_WORD)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``names`` (``name``, distinct) with ``words``; each name meets only the counts of words inside it."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    size = F.length("name")
    pieces = names.select("name", F.explode(F.sequence(F.lit(1), size)).alias("start")).select(
        "name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), size - F.col("start") + 1))).alias("length"))
    inside = pieces.select("name", F.expr("substring(name, start, length)").alias("word")).distinct().join(counts, "word")
    known = inside.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([segment(n, dict(k or {}), total) for n, k in zip(name, known)])

    return names.join(known, "name", "left").select("name", split("name", "known").alias("words"))


def word_weights(urls: DataFrame) -> DataFrame:
    """Naive Bayes log odds per word for blocking.

    ``urls`` has ``words``, their ``verdict`` and how many URLs share both, ``n``.
    Every word counts as seen once more than it was under either verdict, at the
    rate of all words, so a word of allowed URLs alone never speaks for blocking.
    """
    counted = stage(urls.select("n", "verdict", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("block", "allow")]))
    block, allow = (n or 0 for n in counted.agg(F.sum("block"), F.sum("allow")).first())
    rate = lambda verdict, n: F.log(F.col(verdict) * ((block + allow) / max(n, 1)) + 1)
    return counted.select("word", (rate("block", block) - rate("allow", allow)).alias("odds"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, certainty: float = CERTAINTY) -> DataFrame:
    """``pages`` (``url``, ``html``) with ``host``, ``path``, ``rule`` and ``verdict``; ``html`` is not returned."""
    host, path = split_url(F.col("url"))
    parsed = pages.drop("html", "host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    kept = parsed.columns
    past = lambda whole, fixed: F.length(whole) - F.coalesce(F.length(fixed), F.lit(0))
    parsed = parsed.withColumn("_rule", best_rule(F.col("host"), F.col("path"), rules))
    parsed = stage(parsed.withColumns({
        "_site": F.left("host", past("host", "_rule.host")),
        "_tail": F.array_sort(words_of(F.right("path", past("path", "_rule.path"))))}))

    kinds = parsed.groupBy("_site", "_tail", F.col("_rule.verdict").alias("verdict")).agg(F.count(F.lit(1)).alias("n"))
    named = kinds.select("_site").distinct().select("_site", F.explode(words_of(F.col("_site"))).alias("name"))
    split = stage(segment_names(named.select("name").distinct(), stage(word_counts(pages))))
    site_words = named.join(split, "name").groupBy("_site").agg(F.flatten(F.collect_list("words")).alias("_words"))
    words = F.concat(F.coalesce("_words", F.array().cast("array<string>")), "_tail")
    kinds = stage(kinds.join(site_words, "_site", "left").select("_site", "_tail", "verdict", "n", words.alias("words")))

    odds = word_weights(kinds.where("verdict IS NOT NULL"))
    open_words = kinds.where("verdict IS NULL").select("_site", "_tail", F.explode("words").alias("word"))
    scores = open_words.join(odds, "word").groupBy("_site", "_tail").agg(F.sum("odds").alias("_score"))
    judged = F.when(F.col("_score") > math.log(certainty / (1 - certainty)), "block").otherwise("allow")
    decided = parsed.where("_rule IS NOT NULL").select(*kept, "_rule.rule", "_rule.verdict")
    others = parsed.where("_rule IS NULL").join(scores, ["_site", "_tail"], "left")
    return decided.unionByName(others.select(*kept, F.lit(None).cast("string").alias("rule"), judged.alias("verdict")))


def page_verdicts(spark, folder: str) -> DataFrame:
    """Every page with its host, path, the rule that decided, and the verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
