"""From raw documents to a training mix: filter, clean, deduplicate, decontaminate and mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
stages except the last preserve the input columns. See each stage's underlying operator for how it
handles nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.llm.boilerplate import drop_boilerplate
from barrelwise.llm.decontamination import drop_contaminated
from barrelwise.llm.mixing import mix_sources
from barrelwise.llm.near_duplicates import drop_near_duplicates
from barrelwise.llm.quality import drop_low_quality
from barrelwise.llm.queries import MIX_CONFIG
from barrelwise.llm.tables import read_corpus
from barrelwise.session import build_session
from barrelwise.workspace import materialize_with_cleanup, tidy


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    If a text is duplicated often enough to be classified as boilerplate, the original is kept.
    """
    return drop_boilerplate(docs, host=F.col("source"), spare_originals=True)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion; `epoch` numbers the copies."""
    return mix_sources(docs, MIX_CONFIG)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each stage's output as Parquet.

    A stage's scratch files are deleted before the next stage starts.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(data_dir: str, output: str) -> None:
    spark = build_session("corpus pipeline")
    with tidy(spark):
        run(spark, data_dir).write.parquet(output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    main(**vars(parser.parse_args()))
