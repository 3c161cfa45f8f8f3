"""Exact top-k text search by BM25 over sharded inverted indexes.

Documents are dealt into a fixed number of slices, which tasks read piece by piece.
A piece is indexed by word.  Words that many of its documents hold would take nearly all
the time of reading postings, so their weights are kept as a table, and one matrix
product adds them up for many queries at once.  These sums are rounded; documents that
may be among the best by them are then scored exactly.  The k-th score carries over to
the next piece.  Word statistics are those of the whole corpus, hence the best of all
slices are the best of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.runtime import materialize, materialize_table

#: Slices of the documents, fewest documents of a slice, and queries that meet a slice together.
SLICES, SLICE, QUERIES = 32, 1_000, 40_000
#: A word is frequent if one document of this many holds it; the most frequent ones have a table.
FREQUENT, TABLE, PRODUCT = 20, 1_024, 256
K1, B = 1.2, 0.75
#: Sums of the table's rounded weights differ from exact ones by less than this.
SLACK = 1 - 3e-4
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def split(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN).split()


def hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64).view(np.int64)


def bag(text: bytes | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct words as sorted hashes, how often each occurs, and the number of words."""
    words = split(text)
    counts = Counter(words)
    hashed = hashes(counts)
    order = np.argsort(hashed)
    return hashed[order], np.fromiter(counts.values(), np.int32, len(counts))[order], len(words)


def words_of(documents: DataFrame) -> DataFrame:
    """`doc_id`, `word` (a hash) and `count` for every distinct word of every document."""

    @F.pandas_udf("words array<long>, counts array<int>, size int")
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([bag(text) for text in texts], columns=["words", "counts", "size"])

    bags = documents.select("doc_id", count(F.col("text").cast("binary")).alias("bag"))
    zipped = F.arrays_zip(F.col("bag.words").alias("word"), F.col("bag.counts").alias("count"))
    return bags.select("doc_id", F.explode(zipped).alias("w")).select("doc_id", "w.*")


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def word_counts(texts: DataFrame) -> DataFrame:
    """`word` (a hash), the number `n` of documents that hold it and how often they do (`uses`)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, uses = Counter(), Counter()
            for text in batch["text"]:
                words = split(text)
                n.update(set(words))
                uses.update(words)
            yield pd.DataFrame({"word": hashes(n), "n": n.values(), "uses": [uses[word] for word in n]})

    counts = texts.select("text").mapInPandas(count, "word long, n long, uses long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


class Index:
    """Postings of some documents by word and by document, and a table of the weights of frequent words."""

    def __init__(self, ids: np.ndarray, texts: pd.Series, average: float) -> None:
        self.ids = ids
        words, counts, sizes = zip(*map(bag, texts))
        doc = np.repeat(np.arange(len(ids)), [len(w) for w in words])
        word, count = np.concatenate(words), np.concatenate(counts).astype(np.float64)
        length = np.array(sizes, np.float64)[doc]
        self.weight = count * (K1 + 1) / (count + K1 * (1 - B + B * length / average))
        order = np.argsort(word, kind="stable")
        word, self.doc, self.by_word = word[order], doc[order], self.weight[order]
        new = np.diff(word, prepend=word[:1] - 1) != 0
        self.starts = np.flatnonzero(new)
        self.words, self.uses = word[self.starts], np.diff(self.starts, append=len(word))
        self.places = np.empty(len(word), np.int64)
        self.places[order] = np.cumsum(new) - 1
        self.places += doc * len(self.words)
        frequent = np.argsort(-self.uses, kind="stable")[:TABLE]
        frequent = frequent[self.uses[frequent] * FREQUENT >= len(ids)]
        self.row = np.full(len(self.words), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), len(ids)), np.float32)
        posting = runs(self.starts[frequent], self.uses[frequent])
        self.table[np.repeat(np.arange(len(frequent)), self.uses[frequent]), self.doc[posting]] = self.by_word[posting]

    def search(self, asked: Queries, least: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, numbers and scores of all documents that may be among its k best and reach its ``least``."""
        place = np.searchsorted(self.words, asked.distinct)
        place[place == len(self.words)] = 0
        place = np.where(self.words[place] == asked.distinct, place, -1) if len(self.words) else place - 1
        for start in range(0, len(least), PRODUCT):
            group = []
            rarities = np.zeros((min(PRODUCT, len(least) - start), len(self.table)), np.float32)
            for i in range(len(rarities)):
                own = slice(asked.ends[start + i], asked.ends[start + i + 1])
                at = place[asked.word[own]]
                at, rarity = at[at >= 0], asked.rarity[own][at >= 0]
                row = self.row[at]
                rarities[i, row[row >= 0]] = rarity[row >= 0]
                group.append((at, rarity, row < 0))
            for i, scores in enumerate(rarities @ self.table):
                yield self.best(*group[i], scores, least[start + i], k)

    def best(
        self, at: np.ndarray, rarity: np.ndarray, rare: np.ndarray, scores: np.ndarray, least: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add the words that have no place in the table to ``scores``, and score the best documents exactly."""
        uses = self.uses[at[rare]]
        posting = runs(self.starts[at[rare]], uses)
        scores += np.bincount(self.doc[posting], np.repeat(rarity[rare], uses) * self.by_word[posting], len(scores))
        if len(scores) > k:
            least = max(least, np.partition(scores, -k)[-k])
        found = np.flatnonzero((scores >= least * SLACK) & (scores > 0))
        wanted = (found[:, None] * len(self.words) + at).ravel()
        place = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        weight = np.where(self.places[place] == wanted, self.weight[place], 0.0)
        # summed one by one in the order of the words, so that equal documents have equal scores
        return found, np.bincount(np.repeat(np.arange(len(found)), len(at)), weight * np.tile(rarity, len(found)), len(found))


class Queries:
    """The words of many queries, one after the other, as numbers of their distinct words."""

    def __init__(self, words: list[np.ndarray], held: list[np.ndarray], total: int) -> None:
        self.ends = np.append(0, np.cumsum([len(w) for w in words]))
        self.distinct, self.word = np.unique(np.concatenate(words), return_inverse=True)
        held = np.concatenate(held)
        self.rarity = np.log1p((total - held + 0.5) / (held + 0.5))


def highest_scores(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of each query, best first; equal scores by doc_id."""
    found = found.iloc[np.lexsort((found["doc_id"], -found["score"], found["query"]))]
    query = found["query"].to_numpy()
    return found[np.arange(len(query)) - np.searchsorted(query, query) < k]


def search_slice(pieces: Iterator[pd.DataFrame], total: int, average: float, k: int) -> pd.DataFrame:
    """The k best documents of a slice for each query; queries come before documents."""
    ids, words, held, asked = [], [], [], None
    best = pd.DataFrame({"query": np.zeros(0, np.int64), "doc_id": np.zeros(0, np.int64), "score": np.zeros(0)})
    for rows in pieces:
        queries, documents = rows[rows["asks"]], rows[~rows["asks"]]
        ids.extend(queries["id"])
        words.extend(queries["words"])
        held.extend(queries["held"])
        if documents.empty or not ids:
            continue
        asked = asked or Queries(words, held, total)
        index = Index(documents["id"].to_numpy(), documents["text"], average)
        least = np.zeros(len(ids))
        last = best[best.groupby("query").cumcount() == k - 1]
        least[last["query"]] = last["score"]
        docs, scores = zip(*index.search(asked, least, k))
        query = np.repeat(np.arange(len(ids)), [len(d) for d in docs])
        new = pd.DataFrame({"query": query, "doc_id": index.ids[np.concatenate(docs)], "score": np.concatenate(scores)})
        best = highest_scores(pd.concat([best, new]), k)
    return pd.DataFrame({"query_id": np.array(ids, np.int64)[best["query"]], "doc_id": best["doc_id"], "score": best["score"]})


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents with the highest BM25 score for each query.

    Both inputs have `doc_id` and `text`; a query is the set of words (letters and
    digits, A-Z lower-cased) of its whole text.  Returns `query_id`, `rank`,
    `doc_id` and `score`; equal scores rank by doc_id.  Only documents that share a
    word with the query are returned, so a null or empty query finds nothing.
    Rows without a doc_id are ignored.  Repeated documents are found repeatedly, while
    a repeated query asks once.
    """
    texts = documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    held = materialize_table(word_counts(texts), "word-counts")
    total = texts.count()
    average = max(1.0, (held.agg(F.sum("uses")).first()[0] or 0) / max(1, total))
    asked = words_of(queries.where("doc_id is not null")).join(held, "word")
    pairs = F.sort_array(F.collect_set(F.struct("word", F.col("n").cast("int").alias("held"))))
    whole = materialize(asked.groupBy(F.col("doc_id").alias("query_id")).agg(pairs.alias("pairs")))

    slices, parts = min(SLICES, max(1, total // SLICE)), max(1, -(-whole.count() // QUERIES))
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda key, count: F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    left = texts.select(dealt("doc_id", slices).alias("slice"), spread(parts).alias("part"), F.lit(False).alias("asks"), F.col("doc_id").cast("long").alias("id"), "text")
    right = whole.select(
        dealt("query_id", parts).alias("part"), spread(slices).alias("slice"), F.lit(True).alias("asks"),
        F.col("query_id").cast("long").alias("id"), F.col("pairs.word").alias("words"), F.col("pairs.held").alias("held"),
    )
    tile = (F.col("slice") * parts + F.col("part")).alias("tile")
    rows = left.unionByName(right, allowMissingColumns=True).select(tile, "asks", "id", "text", "words", "held")
    rows = rows.repartitionById(slices * parts, "tile").sortWithinPartitions("tile", F.desc("asks"))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (piece for batch in batches for piece in batch.groupby("tile"))
        for _, own in groupby(pieces, itemgetter(0)):
            yield search_slice(map(itemgetter(1), own), total, average, k)

    found = rows.mapInPandas(best, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
