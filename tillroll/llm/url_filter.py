"""Filtering of pages by their urls: stated rules first, then a learnt score.

Host names join words without spaces.  A unigram model splits them by Viterbi's
algorithm, and multinomial naive Bayes scores the words of host and path.  Word
frequencies come from the text of all pages.  The classes start from pages whose
host or text holds words of a short list of unwanted topics; the score extends
them to urls whose words keep the same company, listed or not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.runtime import materialize

#: Words that mark a page as unwanted for training: one in its host, or a share of its text.
UNWANTED = ("ads", "adult", "bets", "betting", "casino", "escort", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")
USUAL = ("www", "com", "org", "net")
NUMBER = "<number>"
#: A label of a host name has at most 63 letters; longer runs of letters are cut there.
LETTERS = "[a-z]{1,63}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`; null if none does."""
    found = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def lower_runs(text: Column, pattern: str) -> Column:
    """All matches of `pattern` in a text with A-Z lower-cased, in order."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(pattern), F.lit(0))


def word_counts(words: DataFrame) -> tuple[DataFrame, int]:
    """How often each `word` occurs, and the sum.

    Words of the stated lists count as fairly frequent even where no text holds them.
    """
    stated = words.sparkSession.createDataFrame([(word,) for word in (*UNWANTED, *USUAL)], "word string")
    counts = materialize(words.withColumn("n", F.lit(1)).union(stated.withColumn("n", F.lit(0))).groupBy("word").agg(F.sum("n").alias("n")))
    most, total = counts.agg(F.max("n"), F.sum("n")).first()
    usual = most // 100 + 1
    raised = F.when(F.col("word").isin(*UNWANTED, *USUAL), F.greatest("n", F.lit(usual))).otherwise(F.col("n"))
    return counts.withColumn("n", raised), total + usual * len(UNWANTED + USUAL)


def split_run(run: str, counts: dict[str, int], total: int) -> list[str]:
    """Split joined words so that the product of their frequencies is largest.

    Neighbouring letters outside any known word make up a word of their own.
    """
    # such a letter costs more than the rarest word does
    unknown = math.log(total) + 3
    best = [(0.0, 0, False)]
    for end in range(1, len(run) + 1):
        choices = [(best[end - 1][0] + unknown, end - 1, False)]
        for start in range(end):
            if n := counts.get(run[start:end]):
                choices.append((best[start][0] + math.log(total / n), start, True))
        best.append(min(choices))
    words, end, joins = [], len(run), False
    while end:
        _, start, known = best[end]
        if joins and not known:
            words[-1] = run[start:end] + words[-1]
        else:
            words.append(run[start:end])
        end, joins = start, not known
    return words[::-1]


def split_runs(runs: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Columns `run` and `words` for distinct runs of letters or digits.

    Only the known words inside a run travel to it, so no task holds the word table.
    """
    start, size = F.explode(F.sequence(F.lit(1), F.length("run"))), F.explode(F.expr("sequence(1, length(run) - start + 1)"))
    inside = runs.where(F.col("run").rlike("^[a-z]")).select("run", start.alias("start")).select("run", "start", size.alias("size"))
    known = inside.select("run", F.expr("substring(run, start, size)").alias("word")).distinct().join(counts, "word")
    found = known.groupBy("run").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("n"))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split(run: pd.Series, known: pd.Series, n: pd.Series) -> pd.Series:
        table = lambda words, counts: {} if words is None else dict(zip(words, counts))
        return pd.Series([[NUMBER] if r[0].isdigit() else split_run(r, table(w, c), total) for r, w, c in zip(run, known, n)], dtype=object)

    return runs.join(found, "run", "left").select("run", split("run", "known", "n").alias("words"))


def url_odds(urls: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Log odds of being unwanted for each `url_id`, by naive Bayes over the words of its url.

    `urls` has `url_id`, `host`, `path` and `named`, whether its text holds listed words.
    Urls without letters and digits are left out.  A run that host or path repeats
    counts once, and so does a word within a run, or one long url could outweigh all others.
    """
    side = lambda name: F.transform(lower_runs(F.col(name), LETTERS + "|[0-9]+"), lambda run: F.struct(run.alias("run"), F.lit(name == "host").alias("in_host")))
    runs = urls.select("url_id", "named", F.inline(F.array_distinct(F.concat(side("host"), side("path")))))
    words = materialize(split_runs(runs.select("run").distinct(), counts, total))

    listed = words.select("run", F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED))).alias("listed"))
    marked = runs.join(listed, "run").groupBy("url_id").agg(F.bool_or(F.col("named") | (F.col("in_host") & F.col("listed"))).alias("unwanted"))
    marked = materialize(marked)
    bad_urls, good_urls = marked.agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted"))).first()

    per_run = runs.join(marked, "url_id").groupBy("run").agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good"))
    each = words.select("run", F.explode(F.array_distinct("words")).alias("word"))
    seen = materialize(each.join(per_run, "run").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    bad, good, size = seen.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    weight = F.log((F.col("bad") + 1) / (bad + size)) - F.log((F.col("good") + 1) / (good + size))
    run_odds = each.join(seen.select("word", weight.alias("odds")), "word").groupBy("run").agg(F.sum("odds").alias("odds"))
    prior = math.log((bad_urls + 1) / (good_urls + 1))
    # rounded, so that the order of summing decides no verdict
    return runs.join(run_odds, "run").groupBy("url_id").agg(F.round(F.sum("odds") + prior, 9).alias("odds"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], mentions: float = 0.01) -> DataFrame:
    """Columns `page_id`, `host`, `path`, `rule`, `verdict` and `odds` for every page.

    `pages` has columns `page_id`, `url` and `html`.  The verdict is the longest
    fitting rule's, else `block` where the log odds of being unwanted are above
    zero, else `allow`.  A page's text marks it as unwanted for training if at
    least the share `mentions` of its words is listed.  A url without letters and
    digits, or none, has odds of zero and is allowed.  Urls that share host and path
    count once in training and are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    text = lower_runs(F.regexp_replace("html", r"(?s)<(script|style).*?</\1>|<[^>]*>", " "), LETTERS)
    counts, total = word_counts(pages.select(F.explode(text).alias("word")))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), text.alias("text"))
    named = F.size(F.filter("text", lambda word: word.isin(*UNWANTED))) >= F.greatest(F.lit(1), mentions * F.size("text"))
    urls = parts.groupBy("host", "path").agg(F.coalesce(F.bool_or(named), F.lit(False)).alias("named"))
    urls = materialize(urls.withColumn("url_id", F.monotonically_increasing_id()))
    odds = urls.join(url_odds(urls, counts, total), "url_id", "left").select("host", "path", F.coalesce("odds", F.lit(0.0)).alias("odds"))
    fit = matching_rule(rules, F.col("host"), F.col("path"))
    judged = parts.drop("text").join(odds, ["host", "path"]).withColumn("fit", fit)
    verdict = F.coalesce("fit.verdict", F.when(F.col("odds") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "odds")
