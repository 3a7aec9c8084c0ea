"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.llm.boilerplate import remove_boilerplate
from barrelwise.llm.columns import word_count
from barrelwise.llm.decontamination import find_contamination
from barrelwise.llm.labelled_pages import build_training_pages
from barrelwise.llm.licenses import scan_licenses
from barrelwise.llm.main_text import extract_main_text, fit_extractor
from barrelwise.llm.mixing import MixConfig, plan_mix
from barrelwise.llm.near_duplicates import cluster_near_duplicates
from barrelwise.llm.quality import BASE_RULES, COUNT_COLUMNS, assess_quality
from barrelwise.llm.scoring import score_documents
from barrelwise.llm.secrets import SECRET_PATTERNS, scan_secrets
from barrelwise.llm.tables import read_corpus
from barrelwise.workspace import materialize

MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, rule violations and `kept` flag."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return assess_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        base_failed.alias("base_failed"),
        "kept",
        *COUNT_COLUMNS[5:],
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their highest containment score."""
    documents = read_corpus(spark, data_dir)
    licenses_by_doc = (
        scan_licenses(documents)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_licenses"),
            F.array_join(F.sort_array(F.collect_list("license")), ",").alias(
                "licenses"
            ),
            F.max("containment").alias("containment"),
        )
    )
    joined = documents.select("doc_id").join(licenses_by_doc, "doc_id", "left")
    return joined.fillna({"n_licenses": 0, "licenses": ""})


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with pattern match counts and a digest.

    The digest includes only known-pattern spans. These cover the full match, so an assignment's
    span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_corpus(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on a 6/7 split of the corpus."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_documents(read_corpus(spark, data_dir), is_training)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated within a source, preserving them in their original documents."""
    documents = read_corpus(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(documents, host=F.col("source"), spare_originals=True)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with its source's size and target."""
    documents = read_corpus(spark, data_dir)
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    return plan_mix(sizes, MIX_CONFIG, size=F.col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(build_training_pages(pages)))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
