"""Near-duplicate vectors by exact comparison within cells.

Every vector lives in the cell of its nearest cluster centre and visits each
other cell that can hold a vector close enough to it.  A cell compares its own
vectors with all that live in it or visit it, so each link is met, and counts
once at each of its ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import connected_components, merge_labels
from tillroll.runtime import materialize

#: Vectors of a cell on average, and of each side of a comparison in one task.
CELL, PART = 4000, 8000


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows of double-precision vectors of length one."""
    rows = np.array(vectors.tolist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(vectors: DataFrame, count: int, sample: int = 20_000, seed: int = 5) -> np.ndarray:
    """Centres of `count` clusters by k-means on at most about `sample` vectors."""
    chosen = vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample).select("embedding")
    rows = unit(materialize(chosen).toPandas()["embedding"])
    middle = rows[np.random.default_rng(seed).permutation(len(rows))[:count]]
    for _ in range(5):
        nearest = np.concatenate([(rows[i : i + 4096] @ middle.T).argmax(axis=1) for i in range(0, len(rows), 4096)])
        total = np.zeros_like(middle)
        np.add.at(total, nearest, rows)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        middle = np.where(size > 0, total / np.maximum(size, 1e-12), middle)
    return middle


def cells_in_reach(spark, middle: np.ndarray, least: float) -> Column:
    """Cells that can hold vectors at `least` cosine or more to a vector, its own first.

    The plane halfway between two centres parts their cells, so a vector farther
    from that plane than linked vectors are from each other has no link beyond it.
    """
    apart = np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 0))
    shared = spark.sparkContext.broadcast((middle.T, apart * np.sqrt(2 - 2 * least) + 1e-9))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def assign(embeddings: pd.Series) -> pd.Series:
        (columns, reach), out = shared.value, []
        for at in range(0, len(embeddings), 1024):
            near = unit(embeddings.iloc[at : at + 1024]) @ columns
            own = near.argmax(axis=1)
            near = near.max(axis=1, keepdims=True) - near <= reach[own]
            near[np.arange(len(own)), own] = False
            out += [np.append(cell, np.nonzero(row)[0]).astype(np.int32) for cell, row in zip(own, near)]
        return pd.Series(out, dtype=object)

    return assign("embedding")


def compare(own: pd.DataFrame, others: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links from `own` to `others`: how many copies each is linked to, and a vector of its group."""
    if not len(own) or not len(others):
        return pd.DataFrame({"vec_id": [], "n": [], "root": []}).astype("int64")
    ids, place = np.unique(np.concatenate([own["vec_id"], others["vec_id"]]), return_inverse=True)
    left, right = place[: len(own)], place[len(own) :]
    rows, columns, copies = unit(own["embedding"]), unit(others["embedding"]).T, others["copies"].to_numpy()
    labels, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for at in range(0, len(rows), 256):
        near = (rows[at : at + 256] @ columns >= least) & (left[at : at + 256, None] != right)
        linked[left[at : at + 256]] = near @ copies
        i, j = np.nonzero(near)
        merge_labels(labels, left[at + i], right[j])
    found = (linked > 0) | (labels != np.arange(len(ids)))
    return pd.DataFrame({"vec_id": ids[found], "n": linked[found], "root": ids[labels[found]]})


def links_in_cells(vectors: DataFrame, middle: np.ndarray, least: float) -> DataFrame:
    """All links, as rows `vec_id`, `n` (copies linked to) and `root` (a vector in the same group).

    `vectors` has `vec_id`, `embedding` and `copies`.  A vector can have several
    rows, whose `n` add up.  Large cells are cut into parts, and each part meets
    each part of the cell's vectors and visitors in a task of its own.
    """
    placed = materialize(vectors.withColumn("cells", cells_in_reach(vectors.sparkSession, middle, least)))
    dealt = placed.select(F.posexplode("cells").alias("place", "cell")).groupBy("cell")
    sizes = {r["cell"]: r for r in dealt.agg(F.count_if(F.col("place") == 0).alias("own"), F.count("*").alias("all")).collect()}
    parts = lambda side: F.get(F.array(*[F.lit(-(-sizes[i][side] // PART) if i in sizes else 0) for i in range(len(middle))]), "cell")
    part = lambda side: F.pmod(F.xxhash64("vec_id"), parts(side)).cast("int")
    # a cell in which no vector lives has no part to visit
    every = lambda side: F.explode(F.filter(F.sequence(F.lit(0), parts(side)), lambda i: i < parts(side)))
    own = placed.withColumn("cell", F.get("cells", F.lit(0))).withColumn("i", part("own")).withColumn("j", every("all"))
    others = placed.withColumn("cell", F.explode("cells")).withColumn("j", part("all")).withColumn("i", every("own"))
    sides = [side.select("cell", "i", "j", "vec_id", "embedding", "copies").groupBy("cell", "i", "j") for side in (own, others)]
    met = sides[0].cogroup(sides[1]).applyInPandas(lambda a, b: compare(a, b, least), "vec_id long, n long, root long")
    return materialize(met)


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every vector.

    Vectors are linked at a cosine of `least` or more.  `n_links` counts the
    other vectors that a vector is linked to, `component_id` is the smallest
    vec_id reachable, and `kept` says that it is the vector's own.  Vectors that are
    null, empty, zero or hold a null or non-finite component are linked with nothing.
    Exact copies are compared once.  Only vectors with equally many components can be linked.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = embeddings.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    good = rows.where("sound and vec_id is not null")
    copies = materialize(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    found = copies.limit(0).selectExpr("vec_id", "copies as n", "vec_id as root")
    # one pass for each number of components: tables hold one, or a few after a change of model
    for length, total in copies.groupBy(F.size("embedding")).count().collect():
        same = copies.where(F.size("embedding") == length)
        found = found.union(links_in_cells(same, centres(same, min(4096, max(1, total // CELL))), least))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    owners = copies.join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left").select(
        "embedding",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    linked = good.join(owners, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound or vec_id is null").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
