"""A quality classifier that needs no labelled documents.

Overlapping heuristic labellers vote on every document.  Expectation-maximisation
estimates how accurate each labeller is from how they agree, which gives each
pattern of votes a posterior.  A linear scorer over hashed byte runs and repeated
words then learns from those posteriors, so that it also judges documents on
which the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Buckets for hashed runs of three bytes; one more holds the share of repeated words.
BUCKETS = 4096
#: Bytes of a text that are looked at together, which bounds memory for very long ones.
TEXT_STEP = 1 << 20
BAD, GOOD, ABSTAIN = 0, 1, 2


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    chosen = np.zeros(256, bool)
    for first, last in ranges:
        chosen[first : last + 1] = True
    return chosen


UPPER, LOWER, DIGITS = _bytes((65, 90)), _bytes((97, 122)), _bytes((48, 57))
BEYOND_ASCII, SPACE = _bytes((128, 255)), _bytes((9, 13), (32, 32))
SYMBOLS = ~(UPPER | LOWER | DIGITS | BEYOND_ASCII | SPACE) & ~_bytes(*[(c, c) for c in b".,;:'\"-()?"]) & _bytes((33, 126))


class Profile:
    """Counts of a text that the labellers and the scorer look at."""

    def __init__(self, text: bytes) -> None:
        self.bytes = np.zeros(256, np.int64)
        for at in range(0, len(text), TEXT_STEP):
            self.bytes += np.bincount(np.frombuffer(text, np.uint8, min(TEXT_STEP, len(text) - at), at), minlength=256)
        words = text.split()
        self.words = len(words)
        self.repeats = sum(starmap(eq, zip(words, words[1:])))

    def share(self, part: np.ndarray, whole: np.ndarray) -> float:
        """Share of some bytes among others; a few bytes alone don't make it high."""
        return self.bytes[part].sum() / (self.bytes[whole].sum() + 20)


def vote(value: float, good: float, bad: float) -> int:
    """Good up to one threshold, bad from another, and no vote between them."""
    return GOOD if value <= good else BAD if value >= bad else ABSTAIN


#: Each labeller sees one sign of text that isn't prose: stray symbols, shouting,
#: repeated words, and cells of tables.
LABELLERS = (
    lambda p: vote(p.share(SYMBOLS, ~SPACE), 0.02, 0.05),
    lambda p: vote(p.share(UPPER, UPPER | LOWER | BEYOND_ASCII), 0.20, 0.40),
    lambda p: vote(p.repeats / (p.words + 5), 0.05, 0.20),
    lambda p: vote(p.bytes[list(b"|\t")].sum() / (p.words + 5), 0.05, 0.20),
)


def vote_pattern(text: bytes | None) -> int | None:
    """All votes on a text as one number in base three; none for a text without words."""
    profile = Profile(text or b"")
    cast = [labeller(profile) for labeller in LABELLERS]
    return sum(v * 3**i for i, v in enumerate(cast)) if profile.words else None


@F.pandas_udf(T.IntegerType())
def vote_patterns(texts: pd.Series) -> pd.Series:
    return pd.Series([vote_pattern(text) for text in texts], dtype="Int32")


def posteriors(counts: dict[int, int], rounds: int = 100) -> np.ndarray:
    """Probability that a document is good, for every pattern of votes.

    Expectation-maximisation over two classes with independent labellers.  As
    each labeller sees one kind of bad text, it starts from the belief that a
    vote for good says little and one for bad says much.  That belief weighs as
    much as the documents: kinds of bad text that never occur together would
    else be taken for good text.
    """
    n = len(LABELLERS)
    patterns = np.arange(3**n)
    votes = patterns[:, None] // 3 ** np.arange(n) % 3
    weight = np.array([counts.get(p, 0) for p in patterns], float)
    # how often a labeller casts each vote on bad and on good documents
    prior = np.array([[0.3, 0.6, 0.1], [0.0001, 0.8999, 0.1]])
    cast = np.repeat(prior[:, None], n, axis=1)
    good = 0.8
    for _ in range(rounds):
        chance = np.log(np.take_along_axis(cast, np.broadcast_to(votes.T, (2, n, len(patterns))), axis=2)).sum(axis=1)
        odds = chance[1] - chance[0] + np.log(good / (1 - good))
        belief = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        held = np.stack([weight * (1 - belief), weight * belief])
        for v in range(3):
            cast[:, :, v] = held @ (votes == v) + weight.sum() * prior[:, v, None]
        cast /= np.maximum(cast.sum(axis=2, keepdims=True), 1e-9)
        good = (held[1].sum() + 8) / (weight.sum() + 10)
    return belief


def features(text: bytes) -> np.ndarray:
    """Shares of hashed three-byte runs, and of words that repeat the one before."""
    out = np.zeros(BUCKETS + 1, np.float32)
    for at in range(0, max(1, len(text) - 2), TEXT_STEP):
        part = np.frombuffer(text, np.uint8, min(TEXT_STEP + 2, len(text) - at), at).astype(np.uint32)
        runs = part[:-2] * 65_537 + part[1:-1] * 257 + part[2:]
        out[:-1] += np.bincount((runs * np.uint32(2_654_435_761)) >> np.uint32(20), minlength=BUCKETS)
    words = text.split()
    # a short text keeps close to the intercept, as it says little
    out[:-1] *= 100 / (float(out[:-1].sum()) + 100)
    out[-1] = 20 * sum(starmap(eq, zip(words, words[1:]))) / (len(words) + 10)
    return out


def fit(rows: np.ndarray, belief: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression on soft labels."""
    weights, speed, size = np.zeros((3, rows.shape[1]), np.float32)
    # both classes count alike, however rare one is
    each = belief / max(belief.sum(), 1) + (1 - belief) / max((1 - belief).sum(), 1)
    for step in range(1, rounds + 1):
        error = each * (1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) - belief)
        slope = error @ rows + 1e-4 * weights
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        weights = weights - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-6)
    return weights


def train(documents: DataFrame, sample: int = 4000, seed: int = 11) -> np.ndarray:
    """Weights of the scorer for these documents.

    All documents vote; the scorer learns from about `sample` of them, chosen by
    a hash of doc_id, which bounds what the one training task holds.
    """
    voted = documents.select(vote_patterns(F.col("text").cast("binary")).alias("votes"))
    counts = {row["votes"]: row["n"] for row in voted.groupBy("votes").agg(F.count("*").alias("n")).collect()}
    total = sum(n for votes, n in counts.items() if votes is not None)
    if not total:
        return np.zeros(BUCKETS + 2, np.float32)
    belief = posteriors(counts)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")), F.lit(1 << 30)) < int(min(1, sample / total) * (1 << 30))
    chosen = documents.where(drawn).select(F.col("text").cast("binary").alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Features, with a last one that is always 1 for the intercept, and the belief that a text is good."""
        for batch in batches:
            voted = [(text, vote_pattern(text)) for text in batch["text"]]
            rows = [(np.append(features(t), np.float32(1)).tobytes(), belief[v]) for t, v in voted if v is not None]
            yield pd.DataFrame(rows, columns=["row", "good"])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, good = [np.zeros((0, BUCKETS + 2), np.float32)], []
        for batch in batches:
            rows.append(np.frombuffer(b"".join(batch["row"]), np.float32).reshape(len(batch), -1))
            good += batch["good"].tolist()
        if good:
            yield pd.DataFrame({"weights": [fit(np.concatenate(rows), np.array(good, np.float32)).tobytes()]})

    described = chosen.mapInPandas(describe, "row binary, good double").repartition(1)
    learnt = described.mapInPandas(learn, "weights binary").collect()
    return np.frombuffer(learnt[0]["weights"], np.float32) if learnt else np.zeros(BUCKETS + 2, np.float32)


def quality_score(documents: DataFrame, text: Column) -> Column:
    """Probability that a text is good prose, by a scorer trained on `documents`.

    A null text and one without words score zero.  Without anything to learn
    from, every other text scores one half.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(documents))

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        weights = shared.value
        odds = [float(features(t) @ weights[:-1] + weights[-1]) if t and t.strip() else -np.inf for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, float), -np.inf, 50))))

    return score(text.cast("binary"))


def judged(documents: DataFrame) -> DataFrame:
    """The documents with columns `quality_score` and `accepted` (a score of one half or more).

    Input columns of these names are replaced.
    """
    scored = documents.withColumn("quality_score", quality_score(documents, F.col("text")))
    return scored.withColumn("accepted", F.col("quality_score") >= 0.5)
