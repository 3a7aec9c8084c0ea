"""Exact Jaccard self-join of shingle sets, using prefix filtering with multiple global orderings.

Each ordering puts rarer shingles first and uses its own hash to order those of similar frequency
(based on Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

Candidate pairs are never materialized as rows. Sets likely to be similar share a blocking key
(`clan`), and each block is split into *cells* of bounded size. Two cells are paired in a *tile*
only if they share a prefix shingle under the first ordering. A single task filters and verifies a
tile's candidate pairs under all orderings.

A very large group of near-duplicates would still need a tile for every pair of its cells. To avoid
this, the cells of an oversized block are first compared along the edges of a tree. Each large
connected component found becomes its own block, whose cells need no further mutual comparison.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barrelwise.llm.shingles import (
    SimilaritySettings,
    rank_shingles,
    spanning_edges,
    find_tile_pairs,
)
from barrelwise.operators.components import connected_components
from barrelwise.operators.joins import lookup_join
from barrelwise.session import get_shuffle_partitions
from barrelwise.workspace import materialize

_SETS_PER_CELL = 1024


def find_similar_pairs(
    shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return all similar pairs (a, b, jaccard) among sets (doc_id, shingles), smaller ID first."""

    def find_pairs(tile: pa.Table) -> pa.Table:
        return find_tile_pairs(tile, settings)

    ranked = _rank_sets(shingle_sets, settings)
    tiles = _overlap_tiles(
        _assign_cells(ranked, _cell_capacity(ranked, settings)), settings
    )
    return _group_by_tile(tiles).applyInArrow(
        find_pairs, "a long, b long, jaccard double"
    )


def find_connecting_edges(
    shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return edges (a, b) that connect similar sets, without enumerating every pair.

    The edges form the same connected components as the output of `find_similar_pairs`.
    """
    ranked = _rank_sets(shingle_sets, settings)
    capacity = _cell_capacity(ranked, settings)
    cells = _assign_cells(ranked, capacity)
    oversized_blocks = cells.where("pieces > 1")
    if oversized_blocks.isEmpty():
        return _links(_overlap_tiles(cells, settings), settings)

    components = connected_components(
        _links(_tree_tiles(oversized_blocks), settings)
    ).toDF("doc_id", "component")
    component_weights = (
        components.join(ranked, "doc_id")
        .groupBy("component")
        .agg(F.sum("weight").alias("weight"))
    )
    large_components = materialize(
        component_weights.where(2 * F.col("weight") >= capacity).select("component")
    )
    large_component_docs = materialize(
        lookup_join(components, large_components, ["component"])
    )
    cells = _assign_cells(
        lookup_join(ranked, large_component_docs, ["doc_id"], "left"), capacity
    )
    return _links(_overlap_tiles(cells, settings), settings).union(components)


def _rank_sets(shingle_sets: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Deduplicate sets, sort each by the first ordering, and add its `anchor` and cell `weight`."""
    join_keys = ["doc_id", "content"]
    hashed_sets = materialize(
        shingle_sets.withColumn("content", F.xxhash64("shingles"))
    )
    exploded = hashed_sets.select(
        *join_keys, F.posexplode("shingles").alias("position", "shingle")
    )
    frequent_shingles = materialize(
        exploded.groupBy("shingle")
        .count()
        .where(F.col("count") >= settings.common)
        .select("shingle", F.log2("count").cast("tinyint").alias("level"))
    )
    frequency_levels = (
        lookup_join(exploded, frequent_shingles, ["shingle"])
        .groupBy(*join_keys)
        .agg(F.collect_set(F.struct("position", "level")).alias("marks"))
        .selectExpr(*join_keys, "marks.position AS positions", "marks.level AS levels")
    )
    ranked = (
        hashed_sets.dropDuplicates(join_keys)
        .join(frequency_levels, join_keys, "left")
        .mapInArrow(
            partial(rank_shingles, settings=settings),
            "doc_id long, size long, anchor long, shingles array<long>, levels array<tinyint>",
        )
    )
    weight = F.greatest("size", F.lit(settings.cell_shingles // _SETS_PER_CELL))
    return materialize(ranked).withColumn("weight", weight)


def _cell_capacity(ranked: DataFrame, settings: SimilaritySettings) -> int:
    """Return the cell capacity, reduced for small inputs so skewed blocks still span all tasks."""
    total_weight = ranked.agg(F.sum("weight")).first()[0] or 0
    weight_per_task = total_weight // get_shuffle_partitions(ranked.sparkSession)
    return min(
        settings.cell_shingles, max(settings.cell_shingles // 8, weight_per_task)
    )


def _assign_cells(ranked: DataFrame, capacity: int) -> DataFrame:
    """Assign each set a `cell` by salting its blocking key: its large `component`, else anchor."""
    if "component" not in ranked.columns:
        ranked = ranked.withColumn("component", F.lit(None).cast("long"))
    blocking_key = F.when(F.isnull("component"), F.col("anchor")).otherwise(
        F.xxhash64("component")
    )
    keyed_sets = ranked.withColumn("clan", blocking_key)
    cell_counts = keyed_sets.groupBy("clan").agg(
        F.ceil(F.sum("weight") / capacity).alias("pieces")
    )
    return (
        lookup_join(
            keyed_sets, materialize(cell_counts.where("pieces > 1")), ["clan"], "left"
        )
        .fillna({"pieces": 1})
        .withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces"))
        .withColumn("cell", F.xxhash64("clan", "piece"))
    )


def _tree_tiles(cells: DataFrame) -> DataFrame:
    """Arrange each block's cells in a binary tree and build one tile per parent-child pair."""
    children_expr = (
        "filter(array(piece, 2 * piece + 1, 2 * piece + 2), n -> n > 0 AND n < pieces)"
    )
    return (
        cells.withColumn("child", F.explode(F.expr(children_expr)))
        .withColumn("tile", F.struct("clan", "child"))
        .withColumns({"is_left": F.lit(True), "is_right": F.lit(True)})
    )


def _overlap_tiles(cells: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Build a tile for each cell pair (or self-pair) that passes the first ordering's filters.

    Each set hashes to three bits of a mask (`ticket`). The masks of sets that share a shingle are
    ORed into a Bloom filter, which avoids shuffling an entire large cell for just one of its sets.
    """
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64(doc_id, {seed}) & 63))" for seed in range(3)
    )
    cells_with_masks = cells.withColumn("ticket", F.expr(" | ".join(bit_exprs)))
    cell_pairs = _candidate_cell_pairs(
        _build_postings(cells_with_masks, settings.min_percent), settings.min_percent
    )
    tile_assignments = cell_pairs.withColumn(
        "cell", F.explode(F.array_distinct("tile"))
    )
    side_flags = {
        "is_left": F.expr("cell = tile[0]"),
        "is_right": F.expr("cell = tile[1]"),
    }
    return (
        cells_with_masks.join(tile_assignments, "cell")
        .where("tickets & ticket = ticket")
        .withColumns(side_flags)
    )


def _build_postings(cells: DataFrame, min_percent: int) -> DataFrame:
    """Build an inverted index of per-cell statistics for prefix shingles found in multiple sets."""
    size, position = F.col("size"), F.col("position")
    prefix = F.slice(
        "shingles", 1, F.expr(f"int(size * {100 - min_percent} DIV 100) + 1")
    )
    # Positional filter: two sets can overlap only from their first shared shingle onwards.
    max_candidate_size = (
        F.floor((size - position) * (100 + min_percent) / min_percent) - size
    )
    shingle_window = Window.partitionBy("shingle")
    main_component = F.max(
        F.when(F.isnotnull("component"), F.struct("pieces", "component"))
    ).over(shingle_window)
    return materialize(
        cells.select("*", F.posexplode(prefix).alias("position", "shingle"))
        .groupBy("shingle", "cell", "component", "pieces")
        .agg(
            F.count("*").alias("sets"),
            F.bit_or("ticket").alias("tickets"),
            F.min(size).alias("smallest"),
            F.max(size).alias("largest"),
            F.max(max_candidate_size).alias("largest_partner"),
        )
        .withColumn("in_bucket", F.sum("sets").over(shingle_window))
        .withColumn(
            "is_main",
            (F.col("component") == main_component["component"]).eqNullSafe(True),
        )
        .where("in_bucket > 1")
    )


def _candidate_cell_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return (tile, tickets) for cell pairs whose prefixes pass the positional and count filters.

    Sets of sizes m <= n with similarity t share t (m + n) / (1 + t) shingles, and fewer than t n of
    those lie beyond the prefix that ends first. The rest occur in both prefixes.
    """
    # Cells in a shingle's main component are paired with all other cells, never with each other.
    join_condition = """a.shingle = b.shingle AND (a.component = b.component) IS NOT TRUE
        AND (b.is_main OR a.cell < b.cell OR (a.cell = b.cell AND a.sets > 1))"""
    positional_filter = (
        "a.smallest <= b.largest_partner AND b.smallest <= a.largest_partner"
    )
    return (
        postings.where("NOT is_main")
        .alias("a")
        .join(postings.alias("b"), F.expr(join_condition))
        .groupBy(F.sort_array(F.array("a.cell", "b.cell")).alias("tile"))
        .agg(
            F.expr("bit_or(a.tickets | b.tickets) AS tickets"),
            F.expr(f"bool_or({positional_filter}) AS is_early"),
            F.expr("count(*) AS shared"),
            F.expr("min(least(a.smallest, b.smallest)) AS m"),
            F.expr("max(greatest(a.largest, b.largest)) AS n"),
        )
        .where(
            f"is_early AND {100 * (100 + min_percent)} * shared > {min_percent} * (100 * m - {min_percent} * n)"
        )
        .select("tile", "tickets")
    )


def _links(tiles: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return spanning_edges(find_tile_pairs(tile, settings))

    return materialize(_group_by_tile(tiles).applyInArrow(find_edges, "a long, b long"))


def _group_by_tile(tiles: DataFrame) -> GroupedData:
    """Group by tile. Tile sizes are skewed, so range-partition to balance sets across tasks."""
    projected = tiles.select(
        "tile", "is_left", "is_right", "doc_id", "shingles", "levels"
    )
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    return projected.repartitionByRange(num_partitions, "tile").groupBy("tile")
