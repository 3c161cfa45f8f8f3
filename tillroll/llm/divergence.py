"""How far the word use of each source departs from its language and from other sources.

A term is a run of letters or non-ASCII signs, with A-Z lower-cased.  A language
keeps the terms that occur in at least ``MIN_DOCUMENTS`` of its documents.  A
group (language and source) and each language give every kept term a share of
10^9, smoothed by one added occurrence, and a difference of shares p and q counts
(p - q)^2 / q, rounded down.  All of this is whole-number arithmetic.

The terms that set a group apart are found without ranking all of them: the figure
rises with the group's count and falls with the language's, so a term behind k others in
both counts and in UTF-8 order can't be among the first k.  Each partition keeps
the others (the k-skyband), the skybands of a group are merged, and what is left is
ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.runtime import materialize_table

MIN_DOCUMENTS = 3
#: Lower-cases A-Z, keeps letters and non-ASCII bytes, and blanks the rest.
SIGNS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
#: Bytes of a text that are cut into words at a time.
TEXT_STEP = 1 << 20
#: Counters that a task holds before it passes them on.
HELD_COUNTERS = 500_000
#: Kept terms that are compared between sources in one task, about.
TERMS_PER_BLOCK = 1 << 15
COMPARED_CELLS = 1 << 20
SKYBAND_STEP = 512

TERM_USE = "lang string, source string, term string, uses long, documents long"
SKYBAND = "lang string, source string, term string, uses long, lang_uses long, share long, lang_share long"


def words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded length."""
    signs = text.translate(SIGNS)
    start = 0
    while start < len(signs):
        end = signs.find(b" ", start + TEXT_STEP)
        end = len(signs) if end < 0 else end
        yield signs[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of terms and of documents with them, per language and source."""
    uses, documents = defaultdict(Counter), defaultdict(Counter)

    def partial_counts() -> Iterator[pa.RecordBatch]:
        for (lang, source), counter in uses.items():
            terms, seen = list(counter), documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, len(terms)),
                    pa.repeat(source, len(terms)),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array(counter.values(), pa.int64()),
                    pa.array([seen[t] for t in terms], pa.int64()),
                ],
                ["lang", "source", "term", "uses", "documents"],
            )
        uses.clear()
        documents.clear()

    for batch in batches:
        langs, sources, texts = batch.columns
        for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts.to_pylist()):
            distinct = set()
            for part in words(text):
                uses[lang, source].update(part)
                distinct.update(part)
            documents[lang, source].update(distinct)
        if sum(map(len, uses.values())) > HELD_COUNTERS:
            yield from partial_counts()
    yield from partial_counts()


def kept_terms(texts: DataFrame) -> DataFrame:
    """One row for each kept term of a language, with its count in every source that has it."""
    partial = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(count_terms, TERM_USE)
    by_source = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents")
    )
    return (
        by_source.groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("uses").alias("lang_uses"),
            F.collect_list(F.struct("source", "uses")).alias("sources"),
        )
        .where(F.col("documents") >= MIN_DOCUMENTS)
        .drop("documents")
    )


def share(count: Column, total: Column) -> Column:
    """Smoothed share of 10^9, exact at any size."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(10**9), total.cast("decimal(20,0)")) + 1


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """As ``share``, by long division in thousands, which stays within 64 bits."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def compare_sources(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Differences between all sources of a language, summed over a block of its terms."""
    names, totals = groups["source"].combine_chunks(), groups["total"].to_numpy()
    if not len(names):
        return pa.table({"lang": [], "source": [], "item": [], "value": []}, PAIR_SUMS)
    total = np.zeros((len(names), len(names)), np.int64)
    step = max(1, COMPARED_CELLS // len(names))
    for at in range(0, len(terms), step):
        lists = terms["sources"].slice(at, step).combine_chunks()
        found = lists.flatten()
        counts = np.zeros((len(lists), len(names)), np.int64)
        rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        counts[rows, pc.index_in(found.field("source"), names).to_numpy()] = found.field("uses").to_numpy()
        p = shares(counts, totals)
        for other in range(len(names)):
            q = p[:, other : other + 1]
            total[:, other] += ((p - q) ** 2 // q).sum(axis=0)
    source, other = np.nonzero(~np.eye(len(names), dtype=bool))
    columns = [pa.repeat(groups["lang"][0], len(source)), names.take(source), names.take(other), pa.array(total[source, other])]
    return pa.Table.from_arrays(columns, schema=PAIR_SUMS)


PAIR_SUMS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for every ordered pair of sources of a language; zero where it keeps no term."""
    blocks = F.ceil(F.col("kept") / TERMS_PER_BLOCK).cast("int")
    sizes = groups.select("lang", blocks.alias("blocks")).distinct()
    left = terms.join(sizes, "lang").select("lang", F.pmod(F.hash("term"), "blocks").alias("block"), "sources")
    right = groups.where("kept > 0").select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source", "total")
    sums = (
        left.groupBy("lang", "block")
        .cogroup(right.groupBy("lang", "block"))
        .applyInArrow(compare_sources, "lang string, source string, item string, value long")
    )
    others = groups.select("lang", F.col("source").alias("item"))
    nothing = groups.select("lang", "source").join(others, "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    return sums.unionByName(nothing).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The terms of one group that fewer than ``k`` others surpass or equal in every respect.

    Rows are taken so that those that surpass a row come before it.  It is enough to
    count kept rows: of all that surpass a row, the first k are kept themselves.
    """
    place = rows["term"].argsort().argsort().to_numpy()
    uses, lang_uses = rows["uses"].to_numpy(), rows["lang_uses"].to_numpy()
    order = np.lexsort((place, lang_uses, -uses))
    kept = order[:0]
    for at in range(0, len(order), SKYBAND_STEP):
        step = order[at : at + SKYBAND_STEP]
        ahead = np.concatenate([kept, step])
        above = (lang_uses[ahead] <= lang_uses[step, None]) & (place[ahead] <= place[step, None])
        above[:, len(kept) :] &= np.tri(len(step), k=-1, dtype=bool)
        kept = np.concatenate([kept, step[above.sum(axis=1) < k]])
    return rows.iloc[kept]


def keep_skybands(rows: DataFrame, k: int) -> DataFrame:
    """The skyband of each group within each partition; memory holds one group's at a time."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            rows = pd.concat([held, batch]) if len(held) else batch
            parts = [skyband(group, k) for _, group in rows.groupby(["lang", "source"], sort=False)]
            yield from parts[:-1]
            held = parts[-1] if parts else held
        if len(held):
            yield held

    return rows.sortWithinPartitions("lang", "source").mapInPandas(keep, SKYBAND)


def marked_terms(terms: DataFrame, groups: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` terms of each group that stand out most against its language."""
    used = terms.select("lang", "term", "lang_uses", F.inline("sources")).join(groups, ["lang", "source"])
    used = used.withColumns({"share": share(F.col("uses"), F.col("total")), "lang_share": share(F.col("lang_uses"), F.col("lang_total"))})
    used = used.where("share > lang_share").select("lang", "source", "term", "uses", "lang_uses", "share", "lang_share")
    merged = keep_skybands(keep_skybands(used, limit).repartition("lang", "source"), limit)
    apart = F.col("share") - F.col("lang_share")
    return merged.select("lang", "source", F.col("term").alias("item"), F.call_function("div", apart * apart, F.col("lang_share")).alias("value"))


def source_divergence(documents: DataFrame, limit: int = 200) -> DataFrame:
    """Rank the other sources of each group's language, and the terms that set the group apart.

    Returns ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item`` (a source or a
    term), ``value`` and ``rank``, by falling value and then by ``item``.  Pairs are all
    there, and terms up to ``limit``.  A null text, language or source counts as empty, and
    each row as a document of its own, repeated or not.  A group without terms still has its
    pairs.  The result has a row for each pair of sources, so sources should be few
    (thousands a language at most), while terms and documents may be any number.
    """
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = materialize_table(kept_terms(texts), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_uses").alias("lang_total"))
    sizes = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = texts.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
    kept = F.coalesce("kept", F.lit(0))
    groups = materialize_table(
        groups.select(
            "lang",
            "source",
            kept.alias("kept"),
            (F.coalesce("total", F.lit(0)) + kept).alias("total"),
            (F.coalesce("lang_total", F.lit(0)) + kept).alias("lang_total"),
        ),
        "term-totals",
    )
    found = source_pairs(terms, groups).withColumn("part", F.lit("pair"))
    found = found.unionByName(marked_terms(terms, groups, limit).withColumn("part", F.lit("term")))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= limit)).select("lang", "source", "part", "item", "value", "rank")
