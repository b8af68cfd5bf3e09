"""Connected components: of a few links inside a task, and of any number of links on the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node connected to each of the nodes 0 to n - 1."""
    label = np.arange(n)
    while len(left):
        a, b = label[left], label[right]
        open_ = a != b
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """id and component, the smallest id reachable, of every node in the columns ``a`` and ``b`` of ``links``.

    Each step hangs the neighbours of a node under their smallest one, first the
    larger neighbours and then the smaller. Links only ever move toward the
    smallest node, so the steps end with one star per component. Grouping is by
    minima and plain joins, which a node with very many links does not hold up.
    """
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    stars = stored(stars, "links")
    seen = None
    while True:
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stored(small.union(lowest).distinct(), "components")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
