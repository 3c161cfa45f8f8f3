"""Removal of lines that repeat, exactly or nearly, across documents.

Two lines of high edit similarity have three words in a row in common.  Each line is
therefore entered under its sequences of three words: a line of up to ALL_OF words under
all of them, a longer one under a few, chosen by their hashes so that similar lines
choose alike.  Lines under the same sequence are compared, and of each connected group
of similar lines the first occurrence stays.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import LINK, connected_components, merge_labels
from tillroll.runtime import materialize_table

#: Lower case, and white space for punctuation.
PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 or c == 10 else 32 for c in range(256)
)
#: Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = re.compile(
    rb"(\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80\x81\x9e\x9f][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}|\xf0[\xa0-\xb3][\x80-\xbf]{2})"
)
#: Words described together, which bounds memory for documents of many lines.
WORD_STEP = 100_000
#: Words up to which a line is entered under all its sequences, and sequences of a longer one.
#: Of long lines that are just similar, with their changes spread out, about 98 % then meet;
#: nearly all do from a similarity of 0.9 on.
ALL_OF, SEQUENCES = 30, 10
#: Lines of one sequence beyond which they are cut into parts.
PART = 50_000
LINE = "doc long, doc_id long, line int, key long, words binary"


def split_words(text: bytes) -> list[list[bytes]]:
    """The normalised words of each line; a character counts as a word in scripts without spaces."""
    plain = text.translate(PLAIN)
    if not plain.isascii():
        plain = UNSPACED.sub(rb" \1 ", plain)
    return [line.split() for line in plain.split(b"\n")]


def most_edits(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Edits that a line of so many words and a shorter one may be apart."""
    return np.floor((1 - similarity) * sizes + 1e-6).astype(np.int64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes in which every bit depends on all bits of the value."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(32))


def chosen_sequences(keys: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sequences under which to enter lines, and the keys of the lines."""
    signs = np.frombuffer(b"".join(words), np.uint16).astype(np.uint64)
    sizes = np.array([len(w) // 2 for w in words], np.int64)
    line = np.repeat(np.arange(len(words)), sizes)
    three = (signs[:-2] << np.uint64(32)) | (signs[1:-1] << np.uint64(16)) | signs[2:]
    whole = line[:-2] == line[2:]
    # Five words may be similar around a changed third one.
    start = (np.cumsum(sizes) - sizes)[sizes == 5]
    around = (signs[start] << np.uint64(48)) | (signs[start + 1] << np.uint64(32)) | (signs[start + 3] << np.uint64(16)) | signs[start + 4]
    hashes = mixed(np.concatenate([three[whole], ~around]))
    line = np.concatenate([line[:-2][whole], np.flatnonzero(sizes == 5)])
    order = np.lexsort((hashes, line))
    hashes, line = hashes[order], line[order]
    chosen = (np.arange(len(line)) - np.searchsorted(line, line) < SEQUENCES) | (sizes[line] <= ALL_OF)
    return hashes[chosen].view(np.int64), keys[line[chosen]]


def lines_of(documents: DataFrame, min_words: int) -> DataFrame:
    """One row for each line that isn't blank, with 16 bits for each word of those of `min_words` or more."""
    texts = documents.where("text is not null").select(document_key(), "doc_id", F.col("text").cast("binary").alias("text"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            where, lines, held = [], [], 0
            for doc, doc_id, text in batch.itertuples(index=False):
                for number, (line, words) in enumerate(zip(text.split(b"\n"), split_words(text))):
                    if not line.strip():
                        continue
                    long = len(words) >= min_words
                    same = b" ".join(words) if long else line.strip()
                    where.append((doc, doc_id, number, xxhash.xxh64_intdigest(same) - (1 << 63)))
                    lines.append(np.array([zlib.crc32(w) & 0xFFFF for w in words], np.uint16).tobytes() if long else b"")
                    held += len(words) + 1
                    if held >= WORD_STEP:
                        yield frame(where, lines)
                        where, lines, held = [], [], 0
            if lines:
                yield frame(where, lines)

    def frame(where: list[tuple], lines: list[bytes]) -> pd.DataFrame:
        rows = pd.DataFrame(where, columns=["doc", "doc_id", "line", "key"]).astype({"doc_id": "Int64"})
        return rows.assign(words=lines)

    return texts.mapInPandas(split, LINE)


def document_key() -> Column:
    """Tells rows apart even where they share a doc_id or have none."""
    return F.xxhash64("doc_id", "text").alias("doc")


def within_edits(left: list[bytes], right: list[bytes], most: np.ndarray) -> np.ndarray:
    """Whether the words of each pair, 16 bits each, are at most so many edits apart."""
    n, m = (np.array([len(x) // 2 for x in side]) for side in (left, right))
    a, b = (
        np.frombuffer(b"".join(x.ljust(2 * k, b"\0") for x in side), np.uint16).reshape(-1, k)
        for side, k in ((left, n.max()), (right, m.max()))
    )
    steps = np.arange(b.shape[1] + 1, dtype=np.int32)
    row, out, open_ = np.tile(steps, (len(b), 1)), np.zeros(len(b), bool), np.arange(len(b))
    for i in range(a.shape[1]):
        changed = np.minimum(row[:, 1:] + 1, row[:, :-1] + (b != a[:, i : i + 1]))
        row = np.concatenate([np.full((len(b), 1), i + 1, np.int32), changed], axis=1)
        row = np.minimum.accumulate(row - steps, axis=1) + steps
        done = np.nonzero(n[open_] == i + 1)[0]
        out[open_[done]] = row[done, m[open_[done]]] <= most[open_[done]]
        if i % 8 == 7:  # the least value of a row never falls again
            live = (row.min(axis=1) <= most[open_]) & (n[open_] > i + 1)
            a, b, row, open_ = a[live], b[live], row[live], open_[live]
            if not len(open_):
                break
    return out


def link_similar(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links that connect all similar lines among those entered under the same sequence.

    Each line is compared with ever farther ones of its sequence, which are sorted by
    length.  Only pairs already connected by similar lines are left out.  Words count
    as the same if 16 bits of their hashes are.
    """
    sizes = rows["words"].str.len().to_numpy(np.int64) // 2
    order = np.lexsort((sizes, rows["sequence"]))
    sizes, word, words = sizes[order], rows["sequence"].to_numpy()[order], rows["words"].to_numpy()[order]
    keys, place = np.unique(rows["key"].to_numpy()[order], return_inverse=True)
    # an edit changes at most two of the bits that say which signs occur an odd number of times
    signs = np.frombuffer(b"".join(words), np.uint16) % 256
    ones, starts = np.uint64(1) << (signs % 64).astype(np.uint64), np.cumsum(sizes) - sizes
    odd = np.stack([np.bitwise_xor.reduceat(np.where(signs // 64 % 2 == i, ones, np.uint64(0)), starts) for i in (0, 1)], axis=1)
    line = np.repeat(np.arange(len(sizes)), sizes)
    held = np.bincount(line * 256 + signs.astype(np.int64), minlength=256 * len(sizes)).astype(np.int32).reshape(-1, 256)
    most, labels = most_edits(sizes, similarity), np.arange(len(keys))
    runs = np.concatenate([[0], np.nonzero(np.diff(word))[0] + 1])
    run_of = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(word))))
    left, far = np.arange(len(word)), 1
    while len(left := left[left + far < len(word)]):
        right = left + far
        left = left[(run_of[left] == run_of[right]) & (sizes[right] - sizes[left] <= most[right])]
        right = left + far
        near = np.bitwise_count(odd[left] ^ odd[right]).sum(axis=1, dtype=np.int64) <= 2 * most[right]
        near = left[near & (labels[place[left]] != labels[place[right]])]
        # nor can lines be similar that have too few signs in common
        parts = [near[at : at + 5000] for at in range(0, len(near), 5000)]
        common = [np.minimum(held[part], held[part + far]).sum(axis=1) for part in parts]
        near = near[np.concatenate([np.zeros(0, int), *common]) >= (sizes - most)[near + far]]
        near = near[np.argsort(sizes[near], kind="stable")]
        while len(near):
            some = near[: max(1, 1_000_000 // int(sizes[near[: 1000] + far].max()))][:1000]
            near = near[len(some) :]
            some = some[within_edits(list(words[some]), list(words[some + far]), most[some + far])]
            merge_labels(labels, place[some], place[some + far])
        if far & (far - 1) == 0:
            roots = labels[place]
            whole = np.minimum.reduceat(roots, runs) == np.maximum.reduceat(roots, runs)
            left = left[~whole[run_of[left]]]
        far += 1
    linked = labels != np.arange(len(keys))
    return pd.DataFrame({"a": keys[linked], "b": keys[labels[linked]]})


def entered_lines(lines: DataFrame) -> DataFrame:
    """`sequence` and `key` of lines that share a sequence with another line.

    Sequences shared by exactly the same lines count once.  The lines of a frequent
    sequence are cut into parts, and each pair of parts gets a number of its own.
    """

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("key")
            for at in range(0, len(batch), 5000):
                part = batch[at : at + 5000]
                sequence, key = chosen_sequences(part["key"].to_numpy(), part["words"].tolist())
                yield pd.DataFrame({"sequence": sequence, "key": key})

    long = lines.where("length(words) > 0").select("key", "words")
    together = Window.partitionBy("sequence")
    found = long.mapInPandas(enter, "sequence long, key long").repartition("sequence").distinct()
    found = found.withColumns({"lines": F.count("key").over(together), "members": F.bit_xor("key").over(together)})
    found = found.where("lines > 1").select("key", "members", F.ceil(F.col("lines") / PART).cast("int").alias("parts"))
    own, other = F.pmod("key", "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    parted = found.select("key", "members", own.alias("own"), other.alias("other"))
    return parted.select("key", F.xxhash64("members", F.least("own", "other"), F.greatest("own", "other")).alias("sequence")).distinct()


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Links `a`, `b` between keys that connect similar lines."""
    entered = materialize_table(entered_lines(lines), "entered-lines")
    words = lines.join(entered.select("key"), "key", "left_semi").groupBy("key").agg(F.first("words").alias("words"))
    tasks = entered.count() // 20_000 + 1
    dealt = entered.join(words, "key").withColumn("task", F.pmod(F.xxhash64("sequence"), F.lit(tasks)))
    links = dealt.groupBy("task").applyInPandas(lambda rows: link_similar(rows, similarity), LINK)
    return materialize_table(links, "similar-lines")


def remove_repeated_lines(documents: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents with `text` freed of repeated lines, and `lines_removed`.

    A line repeats another if their normalised words have at least this edit
    similarity; of each connected group the occurrence with the smallest doc_id
    and position stays.  Lines of fewer than `min_words` words repeat only lines
    that are the same to the letter.  Blank lines stay, as do null and empty texts.
    Exact repeats of a whole row keep the same lines.  Input columns named `lines_removed` are replaced.
    """
    lines = materialize_table(lines_of(documents, min_words), "lines")
    place = F.struct("doc_id", "doc", "line")
    distinct = lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    groups = connected_components(similar_lines(lines, similarity)).withColumnRenamed("node", "key")
    repeated = distinct.join(groups, "key", "left").where("n > 1 or component is not null")
    repeated = repeated.select("key", "first", F.coalesce("component", "key").alias("component"))
    kept = repeated.groupBy("component").agg(F.min("first").alias("kept"))
    fate = repeated.join(kept, "component").select("key", "kept")
    dropped = lines.select("key", "doc", "line", place.alias("place")).join(fate, "key").where("not place <=> kept")
    dropped = materialize_table(dropped.groupBy("doc").agg(F.collect_set("line").alias("dropped")), "repeated-lines")

    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.when(~F.array_contains("dropped", i), line))
    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "lines_removed")]
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(numbered, "\n"))
    cleaned = documents.withColumn("doc", document_key()).join(dropped, "doc", "left")
    return cleaned.select(*columns, text.alias("text"), F.coalesce(F.size("dropped"), F.lit(0)).alias("lines_removed"))
