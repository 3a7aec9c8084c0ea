from __future__ import annotations

import os
from pathlib import Path

import pytest

from barrelwise.session import MIN_SLICE_ROWS, build_session
from barrelwise.sources.tables import SCHEMAS, table_path
from tests.awkward import generate_edge_case_tables
from tests.support import add_file, write_tables


@pytest.fixture(scope="session")
def spark():
    """Shared SparkSession, with a low slice size so that small tables trigger hot-key splitting."""
    settings = {"spark.sql.shuffle.partitions": "8", MIN_SLICE_ROWS: "5"}
    session = build_session(
        "tests", "local[*]", {"spark.driver.memory": "4g", **settings}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def scattered_dir(spark, tmp_path_factory) -> str:
    """Directory of the edge-case tables, each split across three files of unequal size."""
    folder = tmp_path_factory.mktemp("scattered")
    for name, rows in generate_edge_case_tables().items():
        for buckets in ({0}, {1, 4}, {2, 3, 5, 6}):
            file_rows = [row for index, row in enumerate(rows) if index % 7 in buckets]
            add_file(Path(table_path(str(folder), name)), name, file_rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["awkward", "sample", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case, sample and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
