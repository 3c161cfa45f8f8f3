"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the lower-cased UTF-8 bytes of fixed-length
windows; the strongest answer of each filter goes into a softmax over the
languages.  The network is trained with numpy on labelled texts, and a text's
language is the one that its windows together make most likely.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 16
#: Windows that go through the network together.
BATCH = 256
UNKNOWN = "und"


def windows_of(text: bytes) -> np.ndarray:
    """A text as rows of WINDOW bytes, the last one filled up with zeros."""
    rows = np.zeros((max(1, -(-len(text) // WINDOW)), WINDOW), np.uint8)
    rows.reshape(-1)[: len(text)] = np.frombuffer(text, np.uint8)
    return rows


class ByteNetwork:
    """Multi-width byte filters, max pooling and a softmax."""

    def __init__(self, languages: list[str], rng: np.random.Generator) -> None:
        self.languages = languages
        # A filter over one-hot bytes is a table of what each byte adds at each place.
        self.filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages))).astype(np.float32)

    def pool(self, rows: np.ndarray) -> list[np.ndarray]:
        """Answers of each width's filters at every place of every window."""
        out = []
        for table in self.filters:
            places = WINDOW - len(table) + 1
            total = table[0].take(rows[:, :places], axis=0)
            for k in range(1, len(table)):
                total += table[k].take(rows[:, k : k + places], axis=0)
            out.append(total)
        return out

    def classify(self, strongest: np.ndarray) -> np.ndarray:
        """Log probabilities of the languages from the strongest answers."""
        logits = np.maximum(strongest, 0) @ self.dense[:-1] + self.dense[-1]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        parts = [
            self.classify(np.concatenate([a.max(axis=1) for a in self.pool(rows[i : i + BATCH])], axis=1))
            for i in range(0, len(rows), BATCH)
        ]
        return np.concatenate(parts)

    def train(self, rows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, rounds: int) -> None:
        """Adam on the cross entropy; only the strongest place of a filter learns."""
        weights = [*self.filters, self.dense]
        speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), 64):
                part, wanted = rows[order[at : at + 64]], labels[order[at : at + 64]]
                answers = self.pool(part)
                places = [a.argmax(axis=1) for a in answers]
                strongest = np.concatenate([a.max(axis=1) for a in answers], axis=1)
                error = np.exp(self.classify(strongest))
                error[np.arange(len(part)), wanted] -= 1
                error /= len(part)
                back = (error @ self.dense[:-1].T) * (strongest > 0)
                slopes = []
                for i, table in enumerate(self.filters):
                    slope, own = np.zeros_like(table), back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(len(table)):
                        seen = np.take_along_axis(part, places[i] + k, axis=1)
                        np.add.at(slope[k], (seen, np.arange(FILTERS)[None]), own)
                    slopes.append(slope)
                slopes.append(np.concatenate([np.maximum(strongest, 0).T @ error, error.sum(axis=0)[None]]))
                step += 1
                for w, s, v, z in zip(weights, slopes, speed, size):
                    v += 0.1 * (s - v)
                    z += 0.01 * (s * s - z)
                    w -= 0.01 * (v / (1 - 0.9**step)) / (np.sqrt(z / (1 - 0.99**step)) + 1e-7)


def training_windows(labelled: DataFrame, texts_per_language: int) -> pd.DataFrame:
    """Two windows, one of them short, from about so many texts of each language.

    Texts are drawn by a hash, with a share for each language that follows from
    its number of texts.
    """
    totals = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return pd.DataFrame({"lang": [], "part": []})
    share = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, texts_per_language / n))])
    drawn = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1 << 30)) < F.try_element_at(share, "lang") * float(1 << 30)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, lang in zip(batch["text"], batch["lang"]):
                raw = text.lower().encode()
                rng = np.random.default_rng(zlib.crc32(raw))
                for length in (WINDOW, int(rng.integers(16, 100))):
                    start = int(rng.integers(0, max(1, len(raw) - length + 1)))
                    out.append((lang, raw[start : start + length]))
            yield pd.DataFrame(out, columns=["lang", "part"])

    return labelled.where(drawn).mapInPandas(cut, "lang string, part binary").toPandas()


def train(documents: DataFrame, texts_per_language: int = 1500, rounds: int = 8, seed: int = 3) -> ByteNetwork | None:
    """A network for the languages in column `lang`, learnt from column `text`.

    Rows without a language or without a letter teach nothing; None if no row does.
    """
    labelled = documents.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = training_windows(labelled, texts_per_language).sort_values(["lang", "part"])
    if not len(rows):
        return None
    languages, labels = np.unique(rows["lang"].to_numpy(str), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(languages.tolist(), rng)
    network.train(np.concatenate([windows_of(part) for part in rows["part"]]), labels, rng, rounds)
    return network


def language(documents: DataFrame, text: Column, **options: int) -> Column:
    """Struct of `lang` and `score` for a text, by a network trained on `documents`.

    `score` is the mean probability that the text's windows give its language.  A
    null text or one without a letter is `und` with score zero, as is every text
    if there was nothing to learn from.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(documents, **options))

    @F.pandas_udf(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
    def identify(texts: pd.Series) -> pd.DataFrame:
        network, found = shared.value, [(UNKNOWN, 0.0)] * len(texts)
        judged = [i for i, t in enumerate(texts) if network and t and any(map(str.isalpha, t))]
        at = 0
        while at < len(judged):  # as many texts as fill a batch, or one long text
            group, rows, filled = [], [], 0
            while at < len(judged) and (not filled or filled < BATCH):
                rows.append(windows_of(texts.iloc[judged[at]].lower().encode()))
                group.append(judged[at])
                filled += len(rows[-1])
                at += 1
            chances = network.log_probabilities(np.concatenate(rows))
            starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
            best = np.add.reduceat(chances, starts).argmax(axis=1)
            means = np.add.reduceat(np.exp(chances), starts) / np.array([len(r) for r in rows])[:, None]
            for i, lang, mean in zip(group, best, means):
                found[i] = network.languages[lang], float(min(1.0, mean[lang]))
        return pd.DataFrame(found, columns=["lang", "score"])

    return identify(text)
