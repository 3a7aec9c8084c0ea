from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barrelwise.llm.boilerplate import drop_boilerplate, remove_boilerplate, url_host
from barrelwise.llm.queries import texts_without_boilerplate
from barrelwise.session import MAX_BROADCAST_BYTES, setting
from tests.compare import assert_rows
from tests.llm.corpus import ODD_TEXTS, document_rows, documents, prose, write_corpus
from tests.support import evaluate_column_function, create_df, load_rows


def reference_remove_boilerplate(
    rows: list[tuple], max_share: float, min_pages: int
) -> list[tuple]:
    """Return (id, host, cleaned text, removed line count) for each (id, host, text) row."""

    def normalize_line(line: str) -> str:
        return line.strip(" \t\v\f\r")

    pages_per_host = Counter(host for _, host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in rows
        for line in set(map(normalize_line, (text or "").split("\n")))
    )
    boilerplate = {
        k
        for k, n in pages_per_line.items()
        if k[1] and n >= min_pages and n / pages_per_host[k[0]] > max_share
    }
    cleaned_rows = []
    for doc_id, host, text in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (host, normalize_line(line)) not in boilerplate
        ]
        cleaned_rows.append(
            (
                doc_id,
                host,
                text and "\n".join(content_lines),
                len(lines) - len(content_lines),
            )
        )
    return cleaned_rows


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_remove_boilerplate_matches_reference(spark, broadcast_bytes):
    rng = Random(0)
    lines = [
        "",
        " ",
        "menu",
        " menu\r",
        "Menu",
        *(f"line {index}" for index in range(40)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    texts += [*ODD_TEXTS, "\n".join(f"menu\nown {index}" for index in range(30_000))]
    hosts = rng.choices(["hot", "hot", "hot", "", None, "small"], k=len(texts))
    rows = [
        (rng.choice([index, index, 7, None]), *page)
        for index, page in enumerate(zip(hosts, texts))
    ]
    rows += rows[:20]
    pages = create_df(spark, "doc_id long, host string, text string", rows).repartition(
        3
    )
    expected = reference_remove_boilerplate(rows, 0.12, 3)
    assert 0 < sum(row[3] > 0 for row in expected) < len(rows)
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        assert_rows(remove_boilerplate(pages, F.col("host"), 0.12, 3), expected)


def test_cleaned_sample_data_matches_reference(spark, sample_dir):
    rows = [
        (row.doc_id, row.source, row.text) for row in load_rows(sample_dir, "documents")
    ]
    assert_rows(
        texts_without_boilerplate(spark, sample_dir),
        reference_remove_boilerplate(rows, 0.005, 3),
    )


def test_removes_footer_on_one_percent_of_pages_and_keeps_original_document(
    spark, tmp_path
):
    bodies = [f"own text {index}" for index in range(396)]
    texts = [f"{body}\nfooter" for body in bodies[:4]] + bodies[4:] + [bodies[9]] * 4
    corpus_dir = write_corpus(tmp_path, documents=document_rows(texts))
    cleaned_df = texts_without_boilerplate(spark, corpus_dir)
    assert_rows(cleaned_df.select("doc_id", "text"), enumerate(bodies + [""] * 4))
    deduplicated_df = corpus_pipeline.line_dedup(
        spark, documents(spark, texts), corpus_dir
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), enumerate(bodies))


def test_removes_only_lines_exceeding_max_share_per_host(spark):
    site_a = ["nav\none", "nav\n \n", "nav\ntwo", None]
    site_b = ["nav\nuno", "nav", "dos", ""]
    df = documents(
        spark, [text for pair in zip(site_a, site_b) for text in pair], ("a", "b")
    )
    cleaned_df = drop_boilerplate(df, F.col("source"), max_share=0.5, min_pages=2)
    assert cleaned_df.columns == df.columns
    assert_rows(
        cleaned_df.select("text", "n_chars"),
        [
            ("one", 3),
            ("two", 3),
            (None, None),
            ("nav\nuno", 7),
            ("nav", 3),
            ("dos", 3),
            ("", None),
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_spare_originals_keeps_original_text_but_removes_footers(
    spark, broadcast_bytes
):
    unique_text = prose(1)
    duplicated_text = f"{prose(2)}\n{prose(3)}"
    rows = [
        (1, f"{unique_text}\nfooter"),
        (3, f"{duplicated_text}\nremark"),
        (4, duplicated_text),
        (5, None),
    ]
    rows += [(2, f"{duplicated_text}\nfooter"), (None, f"{duplicated_text}\nfooter")]
    pages = create_df(spark, "doc_id long, text string", rows).repartition(3)
    pages = pages.withColumn("n_chars", F.length("text"))
    expected = [(1, unique_text, len(unique_text)), (3, "remark", 6), (5, None, None)]
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        assert_rows(drop_boilerplate(pages, F.lit("a")), expected)
        with_originals_df = drop_boilerplate(pages, F.lit("a"), spare_originals=True)
        assert_rows(
            with_originals_df, [*expected, (2, duplicated_text, len(duplicated_text))]
        )


def test_url_host_returns_lowercase_host_or_null(spark):
    urls = ["https://WWW.Example.org:8080/a?b#c", "not a url", None]
    assert evaluate_column_function(spark, url_host, urls) == [
        "www.example.org",
        None,
        None,
    ]
