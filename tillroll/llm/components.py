"""Connected components: within one task's links and over a whole graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.runtime import materialize

LINK = "a long, b long"


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked positions the smallest label of their component, in place.

    `labels` holds for each position the position of its root and starts as
    `arange`; `left` and `right` are the two ends of each link.
    """
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of links by one link from every node to its root."""
    for links in batches:
        nodes, ends = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
        ends = ends.reshape(-1, 2)
        labels = np.arange(len(nodes))
        merge_labels(labels, ends[:, 0], ends[:, 1])
        linked = labels != np.arange(len(nodes))
        yield pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns `node` and `component`.

    `links` has two integer columns `a` and `b`; direction, repeats and loops
    do not matter.  A component is named by its smallest node; nodes without a
    link to another node are not returned.  Alternates two steps until nothing
    changes: every node's larger neighbours are linked to its smallest one,
    then every node's smaller neighbours are.  Both keep the number of links,
    so no step holds all pairs of a group, and joins on busy nodes can be
    split by Spark.
    """
    spread = F.xxhash64("a", "b").cast("decimal(38,0)")
    links = links.select("a", "b").dropna().where("a <> b").mapInPandas(_contract, LINK)
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(spread)).first())
        if state == before or not state[0]:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = materialize(lower.where("a <> b").distinct())
