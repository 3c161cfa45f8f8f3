"""Mixing sources to target weights.

Each source is dealt into blocks by a permutation of its documents.  A source's
target fixes how often every block is used and how far an extra, partial pass
goes, which gives exact block quotas.  A splitting tree hands the quotas out:
at each node a multivariate hypergeometric draw says how many blocks of each
source go left, until every output shard has its own quota.  Shards then take
disjoint ranges of each source's permuted blocks and are shuffled on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.runtime import materialize

#: Documents are permuted by a hash of this many bits, searched one digit at a time.
KEY_BITS, DIGIT_BITS = 48, 8


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space in a text; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], most: int) -> list[Fraction]:
    """Targets that share the sum of all sizes by weight, none above `most` times its size.

    What a capped source can't take is shared again among the others by weight.
    """
    weight, left = [Fraction(w) for w in weights], Fraction(sum(sizes))
    targets, open_ = [Fraction(0)] * len(sizes), {i for i, w in enumerate(weight) if w > 0}
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = Fraction(most * sizes[i]) if full else unit * weight[i]
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: rows are shards, columns sum to `quotas`."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


@dataclass(frozen=True)
class Share:
    """What the mix takes of one source: whole passes, then documents whose key is
    below `cut`, then the document whose key is `last` (-1 for none)."""

    source: str | None
    size: int
    target: Fraction
    blocks: int
    passes: int
    cut: int
    last: int

    @property
    def quota(self) -> int:
        """Blocks used, repeats included; one of which a part is used counts, and takes in `last`."""
        partial = (max(self.cut - 1, 0) >> 16) * self.blocks >> 32 if self.cut or self.last >= 0 else -1
        return self.passes * self.blocks + partial + 1


def find_cuts(keyed: DataFrame, wanted: list[Fraction]) -> tuple[list[int], list[int]]:
    """For each source, the key below which documents hold at most the wanted number of words,
    and the key of the other document that comes closest to what is then missing, or -1.

    `keyed` has columns `place` (the source's position in `wanted`), `key` and
    `size`.  Keys are searched digit by digit, so that each pass gathers at most
    a few hundred sums for a source however large it is.
    """
    cuts, below = [0] * len(wanted), [0] * len(wanted)
    open_ = {i for i, words in enumerate(wanted) if words > 0}
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        if not open_:
            break
        prefix = F.get(F.array(*[F.lit(cut >> (shift + DIGIT_BITS) if i in open_ else -1) for i, cut in enumerate(cuts)]), "place")
        rest = keyed.where(F.shiftright("key", shift + DIGIT_BITS) == prefix)
        digit = F.shiftright("key", shift).alias("digit")
        sums = rest.groupBy("place", digit).agg(F.sum("size").alias("words"), F.count("*").alias("n")).orderBy("place", "digit")
        crossed = set()
        for row in sums.collect():
            i = row["place"]
            if i in crossed:
                continue
            if below[i] + row["words"] <= wanted[i]:
                below[i] += row["words"]
                cuts[i] = (row["digit"] + 1) << shift
                continue
            crossed.add(i)
            cuts[i] = row["digit"] << shift
            if row["n"] == 1:
                open_.discard(i)
        open_ &= crossed
    missing = [round(words - b) for words, b in zip(wanted, below)]
    of_place = lambda values: F.get(F.array(*[F.lit(v) for v in values]), "place")
    gap = F.abs(F.col("size") - of_place(missing))
    others = keyed.where(F.col("key") >= of_place(cuts)).where(gap < of_place(missing))
    last = {row["place"]: row["best"]["key"] for row in others.groupBy("place").agg(F.min(F.struct(gap, "key")).alias("best")).collect()}
    return cuts, [last.get(i, -1) for i in range(len(wanted))]


def mix(
    documents: DataFrame,
    weights: Callable[[list[str | None]], Sequence[float]],
    most: int = 3,
    block_words: int = 100_000,
    shard_words: int = 2_000_000,
    seed: int = 7,
) -> DataFrame:
    """Say for every document how often, and into which shards, the mix takes it.

    `weights` gets the sources in code-point order, null last, and returns their
    weights.  All words together are shared out by weight, but no source gets
    more than `most` times its own.  Returns `documents` with a struct column
    `mix`: `source_size` and `target` in words, and `shards`, an array with the
    output shard of each copy; it is empty for documents left out.  An input
    column of that name is replaced.

    Documents are drawn by doc_id, so rows that share one are taken alike.  Empty
    texts go with the others of their source, and a source without any word is
    left out.  The driver holds a table with one row for each source name and one
    number for each source and shard, never one for each document; very large
    corpora want a larger `shard_words`.
    """
    documents = documents.drop("mix")
    key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << KEY_BITS))
    sizes = materialize(documents.select("source", key.alias("key"), word_count(F.col("text")).alias("size")))
    totals = {row["source"]: row["words"] for row in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    sources = sorted(totals, key=lambda name: (name is None, name or ""))
    if not sources:
        sources, totals = [None], {None: 0}
    targets = share_out([totals[s] for s in sources], weights(sources), most)
    spark = documents.sparkSession
    place = spark.createDataFrame(list(enumerate(sources)), "place int, name string")
    keyed = sizes.join(F.broadcast(place), F.col("source").eqNullSafe(F.col("name"))).select("place", "key", "size")
    passes = [int(t // totals[s]) if totals[s] else 0 for s, t in zip(sources, targets)]
    cuts, lasts = find_cuts(keyed, [t - p * totals[s] for s, t, p in zip(sources, targets, passes)])
    shares = [
        Share(s, totals[s], t, max(1, -(-totals[s] // block_words)), p, c, last)
        for s, t, p, c, last in zip(sources, targets, passes, cuts, lasts)
    ]
    shards = max(1, round(sum(totals.values()) / shard_words))
    quotas = split_quotas(np.array([s.quota for s in shares]), shards, np.random.default_rng(seed))
    ends = spark.sparkContext.broadcast(np.cumsum(quotas, axis=0).T)  # of each source, by shard

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def deal(places: pd.Series, first: pd.Series, copies: pd.Series, blocks: pd.Series) -> pd.Series:
        """Shards of a document's copies; copy k uses block `first + k * blocks` of its source."""
        rows = zip(places, first, copies, blocks)
        return pd.Series(
            [
                np.searchsorted(ends.value[p], np.minimum(f + b * np.arange(n), ends.value[p][-1] - 1), side="right").astype(np.int32)
                for p, f, n, b in rows
            ],
            dtype=object,
        )

    plan = spark.createDataFrame(
        [(i, s.source, s.size, float(s.target), s.blocks, s.passes, s.cut, s.last) for i, s in enumerate(shares)],
        "_place int, _source string, _size long, _target double, _blocks long, _passes int, _cut long, _last long",
    )
    dealt = documents.withColumn("_key", key).join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))
    )
    first = F.shiftright(F.shiftright("_key", 16) * F.col("_blocks"), 32)
    copies = F.col("_passes") + ((F.col("_key") < F.col("_cut")) | (F.col("_key") == F.col("_last"))).cast("int")
    chosen = F.struct(
        F.col("_size").alias("source_size"),
        F.col("_target").alias("target"),
        deal("_place", first, copies, "_blocks").alias("shards"),
    )
    return dealt.select(*[F.col(f"`{c}`") for c in documents.columns], chosen.alias("mix"))


def write_order(mixed: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: one row for each copy taken, gathered by shard and shuffled inside it.

    Takes what `mix` returns and gives back the columns of the documents.
    """
    columns = [F.col(f"`{c}`") for c in mixed.columns if c != "mix"]
    copies = mixed.select(*columns, F.posexplode("mix.shards").alias("_copy", "_shard"))
    shuffled = copies.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64(F.lit(seed + 1), "doc_id", "_copy"))
    return shuffled.select(*columns)
