"""SimHash fingerprints of documents and the groups they form.

Fingerprints are compared exactly: distinct ones are dealt into tiles by how
many of their bits are set, and only tiles whose counts are within the radius
of each other meet, in tasks that take exclusive-ors and count bits with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import LINK, connected_components, merge_labels
from tillroll.runtime import materialize

#: Bytes of a text that are split into words at once.
TEXT_STEP = 1 << 20
#: Fingerprints in a tile.  Two tiles and the matrix below are what a task holds.
TILE = 1 << 17
#: Cells of the comparison matrix computed at once.
CELLS = 1 << 20


def word_runs(text: bytes, length: int) -> Iterator[list[bytes]]:
    """The words of a long text in pieces; each repeats the last `length - 1` words before it."""
    at, carried = 0, []
    while at < len(text):
        end = at + TEXT_STEP
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        words = carried + text[at:end].split()
        if words:
            yield words
        carried = words[len(words) - length + 1 :] if len(words) >= length else words
        at = end


def shingle_hashes(text: bytes, length: int, seed: int) -> np.ndarray:
    """XXH64 of every run of `length` words, repeats included; a shorter text is one run."""
    hashes: list[int] = []
    digest, short = xxhash.xxh64_intdigest, []
    for words in word_runs(text, length):
        if len(words) < length:
            short = words
            continue
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        start = np.cumsum(sizes) - sizes
        end = start[length - 1 :] + sizes[length - 1 :] - 1
        joined = b" ".join(words)
        hashes += [digest(joined[a:b], seed) for a, b in zip(start.tolist(), end.tolist())]
    if not hashes and short:
        hashes = [digest(b" ".join(short), seed)]
    return np.array(hashes, np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The number whose bits are set where more than half of the hashes have them set."""
    if not len(hashes):
        return 0
    full = np.zeros((-(-len(hashes) // 255) * 255, 8), np.uint8)
    full[: len(hashes)] = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    # one byte for each bit; up to 255 of them add up inside a byte, eight bytes at a time
    bits = np.unpackbits(full, axis=1, bitorder="little").view(np.uint64).reshape(-1, 255, 8)
    counts = bits.sum(axis=1).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, length: int, seed: int = 42) -> Column:
    """SimHash of a text's lower-cased (A-Z) word shingles as a 64-bit integer.

    Words are runs of anything but ASCII white space.  A null text or one
    without words has fingerprint zero.
    """

    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        prints = [majority(shingle_hashes((text or b"").lower(), length, seed)) for text in texts]
        return pd.Series(np.array(prints, np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def compare_tiles(left: np.ndarray, right: np.ndarray, distance: int) -> pd.DataFrame:
    """Links that connect what two tiles hold within `distance`: a spanning forest, not all pairs.

    Both tiles are sorted by the bits set in the lower half, so that each block
    of rows meets only columns whose count there can be within the distance.
    """
    sides = []
    for side in (left, right):
        half = np.bitwise_count(side.astype(np.uint32))
        order = np.argsort(half, kind="stable")
        sides.append((side[order], half[order].astype(np.int64)))
    (rows, row_half), (columns, column_half) = sides
    values = np.concatenate([rows, columns])
    labels = np.arange(len(values))
    at = 0
    while at < len(rows):
        first = np.searchsorted(column_half, row_half[at] - distance)
        end = at + max(1, CELLS // max(1, len(columns) - first))
        last = np.searchsorted(column_half, row_half[min(end, len(rows)) - 1] + distance, side="right")
        near = np.bitwise_count(rows[at:end, None] ^ columns[None, first:last]) <= distance
        i, j = np.nonzero(near)
        merge_labels(labels, i + at, j + first + len(rows))
        at = end
    links = pd.DataFrame({"a": values.view(np.int64), "b": values[labels].view(np.int64)})
    return links[links["a"] != links["b"]].drop_duplicates()


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links `a`, `b` that connect distinct fingerprints at `distance` or fewer bits.

    `prints` holds distinct values in column `fingerprint`.  The links connect
    the same groups as all pairs within the distance would.
    """
    ones = F.bit_count("fingerprint")
    sizes = {row["ones"]: row["n"] for row in prints.groupBy(ones.alias("ones")).agg(F.count("*").alias("n")).collect()}
    tiles = F.array(*[F.lit(-(-sizes.get(n, 0) // TILE)) for n in range(65)])  # by bits set
    own = prints.select("fingerprint", ones.alias("p")).withColumn(
        "tile", F.struct("p", F.pmod(F.xxhash64("fingerprint"), F.get(tiles, "p")).cast("int").alias("k"))
    )
    met = own.withColumn(
        "q", F.explode(F.sequence(F.greatest(F.col("p") - distance, F.lit(0)), F.least(F.col("p") + distance, F.lit(64))))
    ).where(F.get(tiles, "q") > 0)
    met = met.withColumn("k", F.explode(F.sequence(F.lit(0), F.get(tiles, "q") - 1)))
    other = F.struct(F.col("q").alias("p"), "k")
    met = met.select(
        "fingerprint",
        F.least("tile", other).alias("low"),
        F.greatest("tile", other).alias("high"),
        (F.col("tile") == F.least("tile", other)).alias("is_low"),
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values, low = rows["fingerprint"].to_numpy().view(np.uint64), rows["is_low"].to_numpy()
        return compare_tiles(values[low], values if low.all() else values[~low], distance)

    return met.groupBy("low", "high").applyInPandas(compare, LINK)


def near_duplicate_groups(documents: DataFrame, length: int, distance: int, seed: int = 42) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id` of every document.

    Documents are linked when their fingerprints differ in `distance` or fewer
    bits; `component_id` is the smallest doc_id reachable.  Null texts and texts
    without words share fingerprint zero.  A repeated row comes back repeated; a
    null doc_id is kept but never names a component, unless no other id is there.
    """
    prints = materialize(documents.select("doc_id", fingerprint(F.col("text"), length, seed).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = members.groupBy("component").agg(F.min("first").alias("component_id"))
    owners = members.join(named, "component").select("fingerprint", "component_id")
    return prints.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(documents: DataFrame, length: int, distance: int, seed: int = 42) -> DataFrame:
    """The documents without near duplicates: the smallest doc_id of each group stays.

    Rows without a doc_id all stay.  Rows that share one stay or go together,
    and of exact repeats one stays.
    """
    groups = near_duplicate_groups(documents.dropna(subset=["doc_id"]), length, distance, seed)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    unique = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return unique.unionByName(documents.where("doc_id is null"))
