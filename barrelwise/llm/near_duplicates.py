"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.columns import with_lookup_columns
from barrelwise.llm.jaccard_join import find_connecting_edges, find_similar_pairs
from barrelwise.llm.shingles import SimilaritySettings, build_shingle_sets
from barrelwise.operators.components import non_root_components
from barrelwise.operators.joins import lookup_join, fully_salted_join
from barrelwise.workspace import materialize


def cluster_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row.

    `component_id` is the smallest id in the row's connected component of the similarity graph.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text with fewer words than a shingle becomes a single shingle. Null texts and texts without
    words match nothing. Rows with the same id belong to the same cluster, and rows with a null id
    belong to none.
    """
    doc_stats, duplicate_edges, candidates = _prepare_shingle_sets(documents, settings)
    roots = non_root_components(
        find_connecting_edges(candidates, settings).union(duplicate_edges)
    )
    return doc_stats.join(
        roots, doc_stats["doc_id"] == roots["node"], "left"
    ).selectExpr("doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id")


def find_near_duplicate_pairs(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the edges (a, b, jaccard), with a < b, that underlie `cluster_near_duplicates`.

    Identical shingle sets are represented by the smallest id, which is paired with each of the
    others. All matches between distinct sets are listed, so n near-duplicates produce up to
    n * n / 2 rows.
    """
    _, duplicate_edges, candidates = _prepare_shingle_sets(documents, settings)
    edges = find_similar_pairs(candidates, settings).union(
        duplicate_edges.withColumn("jaccard", F.lit(1.0))
    )
    return edges.where("a < b")


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with its columns unchanged.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept.
    """
    is_representative = F.col("doc_id") == F.col("component_id")
    dedup_flags = materialize(
        cluster_near_duplicates(documents, settings)
        .where("doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").alias("key"), is_representative.alias("value"))
        .count()
        .where("NOT value OR count > 1")
        .drop("count")
    )
    unique_docs = with_lookup_columns(
        documents, F.col("doc_id"), dedup_flags, lambda _: {}, F.isnull
    )
    if dedup_flags.where("value").isEmpty():
        return unique_docs
    tied_docs = with_lookup_columns(
        documents, F.col("doc_id"), dedup_flags, lambda _: {}, lambda flag: flag
    )
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    return unique_docs.union(tied_docs.groupBy("doc_id").agg(first_row).select("row.*"))


def _prepare_shingle_sets(
    documents: DataFrame, settings: SimilaritySettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row shingle counts, (first, doc_id) edges of identical sets, and the sets to join."""
    shingle_sets = build_shingle_sets(documents, settings.shingle_words)
    fingerprint = F.array(*(F.xxhash64(F.lit(seed), "shingles") for seed in (1, 2)))
    n_shingles = F.size("shingles").cast("long").alias("n_shingles")
    doc_stats = materialize(
        shingle_sets.select("doc_id", n_shingles, fingerprint.alias("fingerprint"))
    )

    # Deduplicate identical sets before the join, keeping the one with the smallest id.
    valid_docs = doc_stats.where("doc_id IS NOT NULL AND n_shingles > 0")
    by_fingerprint = valid_docs.groupBy("fingerprint")
    representatives = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    )
    duplicates = fully_salted_join(
        valid_docs, representatives.where("rows > 1"), ["fingerprint"], F.col("doc_id")
    )
    candidate_ids = _find_candidate_ids(
        valid_docs, shingle_sets, settings.min_percent
    ).join(representatives.selectExpr("first AS doc_id"), "doc_id", "semi")
    texts = lookup_join(
        documents.select("doc_id", "text"), materialize(candidate_ids), ["doc_id"]
    )
    return (
        doc_stats,
        duplicates.select("first", "doc_id"),
        build_shingle_sets(texts, settings.shingle_words),
    )


def _find_candidate_ids(
    doc_stats: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return candidate ids, pruning sets whose rarest-first prefix has only shingles unique to them.

    This applies to most texts, and counting shingles in part of the hash range is enough to prove
    it. Any text that cannot be ruled out this way goes on to the join, so no match is lost.
    """
    hash_fraction = min(1.0, 1.5 * (100 - min_percent) / 100)
    unique_counts = (
        shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .where(F.col("shingle") <= round(hash_fraction * (2**32 - 1) - 2**31) * 2**32)
        .groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("doc_id").alias("doc_id"))
        .where("sets = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    sizes = doc_stats.groupBy("doc_id").agg(
        F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("smallest")
    )
    max_overlap = F.col("total") - F.zeroifnull("own")
    is_candidate = 100 * max_overlap >= min_percent * F.col("smallest")
    return (
        sizes.join(unique_counts, "doc_id", "left").where(is_candidate).select("doc_id")
    )
