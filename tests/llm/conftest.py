"""Shared corpus fixtures for the text operator tests."""

import math
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import (
    edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)
from tremorline.llm.corpus import read_documents


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    invalid_vectors = [None, [0.5, None], [math.nan, 0.5], [math.inf, 0.5]]
    vectors = [
        [0.5, -0.25],
        *[[0.25, 0.25]] * 7,
        [0.0, 0.0],
        [-0.001, 3.0],
        [0.5, -0.25],
        *invalid_vectors,
    ]
    rows = [
        {"vec_id": 25 * index, "embedding": vector}
        for index, vector in enumerate(vectors)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), edge_case_documents(), rows
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def cluttered(spark: SparkSession, odd_corpus: str) -> DataFrame:
    """The edge-case documents, plus columns whose names conflict with the operators' internal columns."""
    return with_conflicting_columns(read_documents(spark, odd_corpus))


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling partition coalescing and reducing the Arrow batch size."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
