"""Corpus tables, stored as `<name>.parquet` in a data directory.

* `documents`: doc_id, text, lang, source, n_chars
* `benchmark`: item_id, text
* `conversations`: conv_id, turn, role, text
* `pages`: page_id, url, html
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelwise.sources.tables import table_path, repartition_small_input


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full corpus table, including any extra columns."""
    path = table_path(data_dir, name)
    return repartition_small_input(spark.read.parquet(path), path)
