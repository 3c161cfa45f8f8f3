"""Removal of byte passages that occur earlier in the corpus.

Texts are parsed into phrases whose ends a rolling hash triggers, so that equal
passages are cut alike wherever they stand.  Each phrase is taken with the bytes
that a passage starting in it can reach.  Sorting the phrases settles equal ones as
a whole: all but the first repeat.  Only distinct phrases that share a trigger form
the dictionary, whose suffixes are sorted to find the passages that they share.
Repetitive text thus costs no more than its distinct phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.runtime import materialize_table

#: Bytes of the rolling hash that triggers the end of a phrase.
TRIGGER = 24
#: Bytes parsed together; longer texts are parsed in overlapping pieces.
STEP = 1 << 20
#: Passages sorted together, at least.
SORTED = 200_000
PHRASE = "doc_id long, at int, run int, phrase long, trigger long"


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random 64-bit number for each byte, and powers of a base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    values = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
    return values, *(
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(2 * STEP + 4096, b, np.uint64)]))
        for b in (base, pow(base, -1, 1 << 64))
    )


class Hashes:
    """Hashes of any byte range of a buffer, equal for equal bytes wherever they stand."""

    def __init__(self, text: np.ndarray) -> None:
        values, self.up, self.down = powers()
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * self.up[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


def pieces(documents: Iterable[tuple], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into buffers of about STEP bytes.

    Yields each buffer with, for every piece in it, its place in the buffer, the
    number of the document and the offset in its text.  Pieces of one text
    overlap so that each passage of `length` bytes starts in exactly one.
    """
    parts, places, held = [], [], 0
    for number, text in enumerate(documents):
        for offset in range(0, max(0, len(text) - length + 1), STEP):
            part = text[offset : offset + STEP + length - 1]
            places.append((held, number, offset))
            parts.append(part)
            held += len(part)
            if held >= STEP:
                yield np.frombuffer(b"".join(parts), np.uint8), *np.array(places).T
                parts, places, held = [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), *np.array(places).T


def parse(text: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of joined pieces: first start, number of starts, and the hashes of phrase and trigger.

    A passage belongs to the trigger whose hash is smallest in it, which depends
    on its own bytes alone.  A phrase is a run of starts with the same trigger.
    """
    hashes = Hashes(text)
    grams = np.arange(len(text) - TRIGGER + 1)
    trigger = hashes.of(grams, grams + TRIGGER)
    smallest = (trigger & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    width, span = length - TRIGGER + 1, 1
    while span * 2 <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    starts = len(text) - length + 1
    smallest = np.minimum(smallest[:starts], smallest[width - span : width - span + starts])
    where = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(starts, bool)  # starts whose passage ends in the same piece
    for begin in begins[1:]:
        inside[max(0, begin - length + 1) : begin] = False
    new = np.concatenate([[True], (where[1:] != where[:-1]) | (inside[1:] != inside[:-1])])
    first = np.nonzero(new)[0]
    run = np.diff(np.append(first, starts))
    first, run = first[inside[first]], run[inside[first]]
    at = where[first]
    phrase = hashes.of(first, first + run + length - 1) + ((at - first) * 1009 + run).astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    return first, run, phrase.view(np.int64), trigger[at].view(np.int64)


def phrases_of(documents: DataFrame, length: int) -> DataFrame:
    """All phrases of the texts, with their place, number of starts and hashes."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for text, begins, numbers, offsets in pieces(batch["text"], length):
                first, run, phrase, trigger = parse(text, begins, length)
                piece = np.searchsorted(begins, first, side="right") - 1
                at = first - begins[piece] + offsets[piece]
                yield pd.DataFrame({"doc_id": ids[numbers[piece]], "at": at, "run": run, "phrase": phrase, "trigger": trigger})

    return documents.mapInPandas(split, PHRASE)


def repeated_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases that repeat as a whole (`open` is false) or may share passages with others.

    All phrases are sorted over the cluster, so copies stand side by side and a
    group of any size spans as many partitions as it needs.  In a partition, every
    copy but the first repeats.  The first is opened if another phrase has its
    trigger, or if it stands at an edge, beyond which there may be one.
    """
    key = ["trigger", "phrase", "doc_id", "at"]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the phrase that the rows before ended with
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.assign(open=last is None and np.arange(len(batch)) == 0)
            rows = rows if last is None else pd.concat([last, rows], ignore_index=True)
            trigger, phrase = rows["trigger"].to_numpy(), rows["phrase"].to_numpy()
            new = np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (phrase[1:] != phrase[:-1])])
            first = np.nonzero(new)[0][np.cumsum(new) - 1]
            elsewhere = (rows[["doc_id", "at"]].to_numpy() != rows[["doc_id", "at"]].to_numpy()[first]).any(axis=1)
            yield rows[elsewhere]
            rows = rows[new]
            shared = np.nonzero(trigger[new][1:] == trigger[new][:-1])[0]
            opened = rows["open"].to_numpy(copy=True)
            opened[shared] = opened[shared + 1] = True
            rows = rows.assign(open=opened)
            last = rows[-1:]
            yield rows[:-1][opened[:-1]]
        if last is not None:
            yield last.assign(open=True)

    return phrases.repartitionByRange(*key).sortWithinPartitions(*key).mapInPandas(mark, PHRASE + ", open boolean")


def bytes_of(documents: DataFrame, opened: DataFrame, length: int) -> DataFrame:
    """The dictionary: opened phrases with all bytes that their passages reach."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, runs in batch.itertuples(index=False):
                ends = [r["at"] + r["run"] + length - 1 for r in runs]
                rows = [(r["trigger"], doc_id, r["at"], r["run"], text[r["at"] : end]) for r, end in zip(runs, ends) if end <= len(text)]
                yield pd.DataFrame(rows, columns=["trigger", "doc_id", "at", "run", "bytes"])

    runs = opened.groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "at", "run")).alias("runs"))
    return documents.join(runs, "doc_id").mapInPandas(split, "trigger long, doc_id long, at int, run int, bytes binary")


def starts_in(phrases: pd.DataFrame, length: int) -> tuple[np.ndarray, ...]:
    """Joined bytes of phrases, and for each passage its start there, its phrase and its place in that."""
    run = phrases["run"].to_numpy(np.int64)
    owner = np.repeat(np.arange(len(run)), run)
    number = np.arange(len(owner))
    return np.frombuffer(b"".join(phrases["bytes"]), np.uint8), number + owner * (length - 1), owner, number - (np.cumsum(run) - run)[owner]


def repeats_in_order(phrases: pd.DataFrame, length: int) -> pd.DataFrame:
    """Passages that occur earlier in these phrases, which come in the order of the corpus.

    Sorts the suffixes of the phrases by their first `length` bytes.  The sort is
    stable, so a passage equal to its neighbour before repeats an earlier one.
    """
    phrases = phrases.drop_duplicates(["doc_id", "at"])
    text, starts, owner, offset = starts_in(phrases, length)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[starts]
    order = np.argsort(suffixes.view(f"V{length}").ravel(), kind="stable")
    repeats = np.zeros(len(order), bool)
    for i in range(1, len(order), 65536):
        here = order[i - 1 : i + 65536]
        repeats[here[1:]] = (suffixes[here[1:]] == suffixes[here[:-1]]).all(axis=1)
    # neighbouring passages of one phrase leave as one run
    edge = offset == 0
    first = np.nonzero(repeats & (edge | ~np.roll(repeats, 1)))[0]
    last = np.nonzero(repeats & (np.roll(edge, -1) | ~np.roll(repeats, -1)))[0]
    doc_id, at = (phrases[c].to_numpy()[owner[first]] for c in ("doc_id", "at"))
    return pd.DataFrame({"doc_id": doc_id, "at": at + offset[first], "run": last - first + 1})


def repeats_by_trigger(dictionary: DataFrame, length: int) -> DataFrame:
    """Repeated passages among phrases with the same trigger, sorted in one task each."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(part["run"].sum() for part in held) >= SORTED:
                rows = pd.concat(held, ignore_index=True)
                # the last trigger may go on in the next batch
                whole = (rows["trigger"] != rows["trigger"].iloc[-1]).to_numpy()
                held = [rows[~whole]]
                if whole.any():
                    yield repeats_in_order(rows[whole], length)
        if held and sum(map(len, held)):
            yield repeats_in_order(pd.concat(held, ignore_index=True), length)

    rows = dictionary.repartition("trigger").sortWithinPartitions("trigger", "doc_id", "at")
    return rows.mapInPandas(compare, "doc_id long, at int, run int")


def repeats_by_hash(dictionary: DataFrame, length: int) -> DataFrame:
    """Repeated passages of triggers with too many phrases for one task: one row for each passage."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 5000):
                part = batch.iloc[i : i + 5000]
                text, starts, owner, offset = starts_in(part, length)
                rows = part[["trigger", "doc_id", "at"]].iloc[owner]
                yield rows.assign(at=rows["at"] + offset, passage=Hashes(text).of(starts, starts + length).view(np.int64))

    passages = materialize_table(dictionary.mapInPandas(split, "trigger long, doc_id long, at int, passage long"), "passages")
    place = F.struct("doc_id", "at")
    seen = passages.groupBy("trigger", "passage").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = passages.join(seen, ["trigger", "passage"]).where(place != F.col("first"))
    return later.select("doc_id", "at", F.lit(1).alias("run"))


def cut(text: bytes, runs: list | None, length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text without the passages that start in `runs`, and the removed spans."""
    if runs is None or not len(runs):
        return text, []
    change = np.zeros(len(text) + 1, np.int32)
    at = np.array([r["at"] for r in runs])
    np.add.at(change, at, 1)
    np.add.at(change, at + np.array([r["run"] for r in runs]) + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.nonzero(np.diff(np.concatenate([[False], gone, [False]])))[0]
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def remove_repeated_passages(documents: DataFrame, length: int = 100, together: int = 10_000) -> DataFrame:
    """`doc_id`, `kept` (bytes), `n_bytes` and `spans` (removed, from and to) of every document.

    Removes each byte that a passage of `length` bytes covers which also starts
    earlier: in a smaller doc_id, or before in the same text.  Passages never
    cross documents and are judged on the input.  A null text counts as empty.
    Texts without a doc_id have no place in that order and stay whole; exact
    repeats of a row are treated alike.  Up to `together` phrases with the same
    trigger are sorted in one task; the passages of larger groups are spread out.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    long_enough = texts.where((F.length("text") >= length) & F.col("doc_id").isNotNull())
    repeated = materialize_table(repeated_phrases(materialize_table(phrases_of(long_enough, length), "phrases")), "repeated-phrases")
    opened = repeated.where("open")
    crowded = opened.groupBy("trigger").agg(F.count("*").alias("n")).where(F.col("n") > together).select("trigger")
    dictionary = materialize_table(bytes_of(long_enough, opened, length), "dictionary")
    gone = (
        repeated.where("not open").select("doc_id", "at", "run")
        .union(repeats_by_trigger(dictionary.join(crowded, "trigger", "left_anti"), length))
        .union(repeats_by_hash(dictionary.join(crowded, "trigger", "left_semi"), length))
    )
    gone = gone.groupBy("doc_id").agg(F.collect_list(F.struct("at", "run")).alias("runs"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(doc_id, len(text), *cut(text, runs, length)) for doc_id, text, runs in batch.itertuples(index=False)]
            frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "kept", "spans"])
            yield frame.astype({"doc_id": "Int64"})

    return texts.join(gone, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, kept binary, spans array<struct<start:int,stop:int>>"
    )
