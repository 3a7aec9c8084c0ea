"""Find groups of indicators that repeatedly breach together.

Two indicators are *linked* if both breached in the same city on enough dates. A self-join would
produce a row for every pair and date in a high-volume city, so links are never materialized as rows:

* Indicators with identical breaches are collapsed into one node, weighted by their count.
* Nodes are partitioned into blocks by the city in which they breach most. Two blocks are compared
  only if they share enough dates, and only on the cities they have in common.
* Each task compares two blocks using date bitmasks and returns a single row per node: its neighbor
  count and one node that it is connected to.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.operators.components import component_roots, non_root_components
from barrelwise.operators.joins import lookup_join
from barrelwise.operators.layout import group_for_python_udf
from barrelwise.plans.indicators.rules import flag_breaches
from barrelwise.session import register_module_by_value
from barrelwise.workspace import materialize

register_module_by_value(__name__)

# `reach` counts the indicators linked to a node. Its own are counted once across all its rows.
_EDGE_SCHEMA = "node string, connected_to string, reach bigint"


def co_breach_groups(
    readings: DataFrame, rules: DataFrame, min_days: int = 3, block_size: int = 512
) -> DataFrame:
    """Return each linked indicator with its number of `links` and its connected component."""
    breach_days = materialize(
        flag_breaches(readings, rules)
        .where("breach AND city IS NOT NULL")
        .groupBy("kri_id", "city")
        .agg(F.sort_array(F.collect_set(F.unix_date(F.to_date("ts")))).alias("days"))
    )
    eligible = materialize(_get_eligible_indicators(breach_days, min_days))
    nodes = eligible.groupBy("signature", "home").agg(
        F.min("kri_id").alias("node"), F.count("*").alias("weight")
    )

    def compare_pair(block_pair: pd.DataFrame) -> pd.DataFrame:
        return _compare_blocks(block_pair, min_days)

    node_days = _assign_blocks(nodes, block_size).join(
        breach_days.withColumnRenamed("kri_id", "node"), "node"
    )
    block_pairs = group_for_python_udf(
        _build_block_pairs(materialize(node_days), min_days), "tile"
    )
    edges = materialize(block_pairs.applyInPandas(compare_pair, _EDGE_SCHEMA))
    roots = non_root_components(edges.selectExpr("node AS a", "connected_to AS b"))
    linked_nodes = materialize(
        edges.groupBy("node")
        .agg((F.sum("reach") - 1).alias("links"))
        .where("links > 0")
        .join(nodes, "node")
        .join(roots, "node", "left")
        .selectExpr("signature", "coalesce(root, node) AS group_id", "weight", "links")
    )
    group_sizes = linked_nodes.groupBy("group_id").agg(
        F.sum("weight").alias("group_size")
    )
    indicators = lookup_join(
        lookup_join(eligible, linked_nodes, ["signature"]), group_sizes, ["group_id"]
    )
    return indicators.select("kri_id", "group_id", "group_size", "links")


def _get_eligible_indicators(breach_days: DataFrame, min_days: int) -> DataFrame:
    """Return the indicators that breached on at least `min_days` dates.

    `home` is the city with the most breach dates, and `signature` hashes all (city, date) pairs.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "city", "day")) for seed in (1, 2))
    return (
        breach_days.select(
            "kri_id",
            "city",
            F.size("days").alias("stay"),
            F.explode("days").alias("day"),
        )
        .groupBy("kri_id")
        .agg(
            F.array(*hashes).alias("signature"),
            F.max(F.struct("stay", "city"))["city"].alias("home"),
            F.size(F.collect_set("day")).alias("dates"),
        )
        .where(F.col("dates") >= min_days)
        .drop("dates")
    )


def _assign_blocks(nodes: DataFrame, block_size: int) -> DataFrame:
    block_counts = nodes.groupBy("home").agg(
        F.ceil(F.count("*") / block_size).alias("pieces")
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "pieces")).alias("block")
    return lookup_join(nodes, block_counts, ["home"]).select("node", "weight", block)


def _build_block_pairs(node_days: DataFrame, min_days: int) -> DataFrame:
    """Return the node rows for each candidate block pair, limited to cities where they overlap."""
    block_days = (
        node_days.select("block", "city", F.explode("days").alias("day"))
        .groupBy("block", "city")
        .agg(F.collect_set("day").alias("days"))
    )
    # The threshold check needs at most `min_days` shared dates per city.
    shared_days = F.slice(F.array_intersect("days", "other_days"), 1, min_days).alias(
        "shared"
    )
    candidate_pairs = (
        block_days.join(block_days.toDF("other", "city", "other_days"), "city")
        .where("block <= other AND arrays_overlap(days, other_days)")
        .select(F.array("block", "other").alias("tile"), "city", shared_days)
        .withColumn(
            "dates",
            _distinct_count(F.collect_set("shared").over(Window.partitionBy("tile"))),
        )
        .where(F.col("dates") >= min_days)
        .select("tile", "city", F.explode(F.array_distinct("tile")).alias("block"))
    )
    side_flags = {
        "is_left": F.expr("block = tile[0]"),
        "is_right": F.expr("block = tile[1]"),
    }
    return node_days.join(candidate_pairs, ["block", "city"]).withColumns(side_flags)


def _distinct_count(arrays: Column) -> Column:
    return F.size(F.array_distinct(F.flatten(arrays)))


def _compare_blocks(block_pair: pd.DataFrame, min_days: int) -> pd.DataFrame:
    node_codes, node_ids = pd.factorize(block_pair.node)
    weights = np.zeros(len(node_ids), np.int64)
    weights[node_codes] = block_pair.weight
    masks = _to_date_bitmasks(block_pair.days)
    is_left = block_pair.is_left.to_numpy()
    is_right = block_pair.is_right.to_numpy()

    shared_masks = np.zeros((len(node_ids), len(node_ids), masks.shape[1]), np.uint64)
    for row_indices in block_pair.groupby("city").indices.values():
        left = row_indices[is_left[row_indices]]
        right = row_indices[is_right[row_indices]]
        shared_masks[np.ix_(node_codes[left], node_codes[right])] |= (
            masks[left, None] & masks[None, right]
        )
    adjacency = np.bitwise_count(shared_masks).sum(axis=2) >= min_days

    reach = (adjacency | adjacency.T) @ weights
    roots = component_roots(len(node_ids), *np.nonzero(adjacency))
    return pd.DataFrame(
        {"node": node_ids, "connected_to": node_ids[roots], "reach": reach}
    )[reach > 0]


def _to_date_bitmasks(days: pd.Series) -> np.ndarray:
    """Encode each list of dates as a bitmask over the distinct dates across all lists."""
    unique_days, bit_positions = np.unique(
        np.concatenate(days.to_numpy()), return_inverse=True
    )
    bits = np.zeros((len(days), (len(unique_days) + 63) // 64 * 64), bool)
    bits[np.repeat(np.arange(len(days)), days.map(len)), bit_positions] = True
    return np.packbits(bits, axis=1).view(np.uint64)
