"""Connected components of a graph given by its links.

Large-star and small-star steps in turn (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014).  Both keep the components as they are and
bring each node closer to the smallest id of its own, until every node is linked
to that id alone.  A round is one aggregation and one join over the links, which
shrink in number as they go; no component is ever gathered in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.toDF("a", "b").union(moved)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every id that has a link.

    ``links`` has two columns of ids; direction, order and repeats don't matter,
    and links with a null end or from an id to itself are ignored.
    """
    # Stored first, as each round reads the links several times.
    links = stored(links.toDF("a", "b").filter("a != b").distinct(), "links")
    state = None
    while True:
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "components")
        # Equal sums over all links mean that the step changed nothing.
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.toDF("id", "component").union(
                links.select("b", "b").distinct()).toDF("id", "component")


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 linked by the pairs of ``a`` and ``b``: the first node of each one's component."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if (after == label).all():
            return label
        label = after
