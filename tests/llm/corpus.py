"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.sources.tables import table_path
from tests.support import arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Ünïcödé 𝒳 \u00a0 K İ ß\x00x \x1c \ufeff",
    "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a",
    "x" * 70_000,
    "line\r\nline\r\nline\nline",
]
# Names that the operators use for their own intermediate and output columns.
CLASHING_COLUMN_NAMES = "key value row salt size Source_Size epoch copies kept count n_words line name a.b __"


def prose(seed: int, length: int = 80) -> str:
    """Generate text of mostly unique random words, in which every fourth word is a stop word."""
    rng = Random(seed)
    random_words = (
        "".join(rng.choices("abdegiklmnoprstué", k=5)) for _ in range(length)
    )
    stop_words = ["the", "of", "and", "with"]
    return " ".join(
        word if index % 4 else rng.choice(stop_words)
        for index, word in enumerate(random_words)
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def tokenize(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    """Split text into tokens, lowercasing ASCII letters only."""
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def document_rows(texts: Iterable[str | None], sources: tuple = ("a",)) -> list[tuple]:
    return [
        (doc_id, text, "en", sources[doc_id % len(sources)], text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None], sources: tuple = ("a",)
) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_df(
        spark, SCHEMAS["documents"], document_rows(texts, sources)
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(f"own {name}") for name in CLASHING_COLUMN_NAMES.split()
    }
    return df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("k"), F.lit("v"))}
    )


def collect_by_id(result: DataFrame, id_column: str = "doc_id") -> dict:
    rows = result.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all four corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)
