"""Run a corpus query on a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barrelwise.llm import queries
from barrelwise.session import build_session
from barrelwise.workspace import tidy

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barrelwise.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"barrelwise {args.query}")
    with tidy(spark):
        QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
