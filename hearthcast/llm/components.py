"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is merged into the node with the lowest hash among itself and its neighbours. This shrinks
any graph, including long chains, by a constant factor, so the number of iterations is logarithmic.
Each iteration is written to shared storage, and only row counts are returned to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from hearthcast.operators.joins import broadcast_if_small
from hearthcast.sources.storage import stage_to_disk

_EDGES_PER_TASK = 250_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` connected to another by an (``a``, ``b``) edge.

    Each component is identified by the id of one of its nodes.
    """
    edges_df = stage_to_disk(_normalize_edges(edges_df), "links")
    labels_df = edges_df.select(
        col("a").alias("node"), col("a").alias("component")
    ).limit(0)
    iterations = []
    while n_edges := edges_df.count():
        n_partitions = math.ceil(n_edges / _EDGES_PER_TASK)
        leaders_df = stage_to_disk(
            _select_leaders(edges_df, seed=len(iterations)).coalesce(n_partitions),
            "leaders",
        )
        for endpoint in ("a", "b"):
            edges_df = _relabel_nodes(edges_df, endpoint, leaders_df, 2 * n_edges)
        edges_df = stage_to_disk(
            _normalize_edges(edges_df).coalesce(n_partitions), "links"
        )
        iterations.append((leaders_df, 2 * n_edges))

    max_labels = 0
    for leaders_df, max_nodes in reversed(iterations):
        labels_df = _relabel_nodes(leaders_df, "component", labels_df, max_labels)
        max_labels = max_nodes
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered_df.filter(col("a") != col("b")).distinct()


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    candidates_df = edges_df.withColumn("node", explode(array("a", "b")))
    candidates_df = candidates_df.withColumn("choice", explode(array("a", "b")))
    leader = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates_df.groupBy("node").agg(leader.alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, max_labels: int
) -> DataFrame:
    """Replace node ids in ``column`` with component ids, leaving unmatched nodes unchanged."""
    mapping_df = labels_df.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    joined_df = df.join(broadcast_if_small(mapping_df, max_labels), column, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).select(df.columns)
