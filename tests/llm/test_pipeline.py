"""End-to-end pipeline tests and edge cases that every operator must handle."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barrelwise import workspace
from barrelwise.llm.__main__ import QUERIES, main
from barrelwise.llm.tables import read_corpus
from barrelwise.session import MAX_BROADCAST_BYTES, setting
from barrelwise.workspace import materialize
from tests.llm import corpus
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    document_rows,
    mutate_text,
    prose,
    write_corpus,
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write an edge-case corpus and return its directory.

    It has nulls in every column, duplicate rows and IDs, and extra columns with conflicting names.
    """
    rows = document_rows([*ODD_TEXTS, *map(prose, range(6)), prose(1)], ("a", None))
    rows += [
        rows[-1],
        rows[-1],
        (None,) * 5,
        (None, prose(2), None, "a", 0),
        (9, prose(8), "", "", 0),
    ]
    pages = [(None, None, None), *[(1, "u", "<article><p>Text</p></article>")] * 2]
    benchmark = [(None, None), *[(1, prose(3, 20))] * 2]
    base_dir = write_corpus(
        tmp_path_factory.mktemp("plain"),
        documents=rows,
        pages=pages,
        benchmark=benchmark,
    )
    corpus_dir = tmp_path_factory.mktemp("odd")
    for name in corpus.SCHEMAS:
        table_df = corpus.with_clashing_columns(read_corpus(spark, base_dir, name))
        table_df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_clean_text(spark, tmp_path):
    clean_texts = [prose(seed) for seed in range(40)]
    footer = "Read more on this site"
    benchmark_text = prose(99, 30)
    bad_texts = [
        "too short",
        clean_texts[0],
        mutate_text(clean_texts[1], 1, 0),
        f"{prose(50)} {benchmark_text}",
    ]
    texts = [
        f"{text}\n{footer}" if i % 2 else text for i, text in enumerate(clean_texts)
    ] + bad_texts
    corpus_dir = write_corpus(
        tmp_path, documents=document_rows(texts), benchmark=[(0, benchmark_text)]
    )
    docs_df, dropped_ids = read_corpus(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            collect_by_id(input_df).keys() - collect_by_id(docs_df).keys()
        )
    assert dropped_ids == [{40}, set(), {41, 42}, {43}]
    assert {doc_id: row.text for doc_id, row in collect_by_id(docs_df).items()} == dict(
        enumerate(clean_texts)
    )

    mix_df = corpus_pipeline.run(spark, corpus_dir)
    assert dict(mix_df.groupBy("epoch").agg(F.count_distinct("text")).collect()) == {
        0: 40,
        1: 20,
    }


def test_pipeline_deduplicates_and_retains_only_stage_outputs(spark, tmp_path):
    texts = [prose(seed) for seed in range(20)] + [prose(3)] * 10
    corpus_dir = write_corpus(tmp_path, documents=document_rows(texts))
    shared_dir = tmp_path / "shared"
    with patch.object(workspace, "shared_folder", return_value=str(shared_dir)):
        mix_df = corpus_pipeline.run(spark, corpus_dir)
    assert dict(mix_df.select("doc_id", "text").collect()) == dict(
        enumerate(texts[:20])
    )
    assert len(list(shared_dir.glob("*/*"))) == len(corpus_pipeline.STAGES)


@pytest.mark.parametrize("broadcast_bytes", [2000, 2**25])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, odd_dir, name, stage, broadcast_bytes
):
    docs_df = read_corpus(spark, odd_dir)
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        result_df = stage(spark, docs_df, odd_dir)
    assert result_df.columns == docs_df.columns
    rows = result_df.collect()
    passthrough_columns = [
        column
        for column in corpus.CLASHING_COLUMN_NAMES.split()
        if (name, column) != ("source_mixing", "epoch")
    ]
    assert rows and all(
        row[column] == f"own {column}" for row in rows for column in passthrough_columns
    )


@pytest.mark.parametrize("name", QUERIES)
def test_queries_preserve_row_count_on_edge_cases(spark, odd_dir, name):
    table = "pages" if name.startswith("page") else "documents"
    rows = QUERIES[name](spark, odd_dir).collect()
    assert len(rows) == read_corpus(spark, odd_dir, table).count()


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "secret_spans", "document_licenses", "source_mix"]
)
def test_native_queries_do_not_run_python_on_executors(spark, odd_dir, name):
    plan = QUERIES[name](spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
    if name in ("quality_verdicts", "secret_spans"):
        assert "hashpartitioning" not in plan


def test_query_runs_from_command_line(spark, odd_dir, tmp_path):
    main(["page_main_texts", odd_dir, f"{tmp_path}/out"], spark)
    texts = [row.text for row in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert sorted(texts) == ["", "Text", "Text"]
