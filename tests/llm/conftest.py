"""Shared corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import (
    to_documents_table,
    make_edge_case_documents,
    generate_text,
    write_tables,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    items = [
        (10, generate_text(3, 52)),
        (9, generate_text(3, 52)),
        (1, "two words"),
        (2, None),
        (None, "one"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd corpus"), make_edge_case_documents(), items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty corpus"), [])


@pytest.fixture(params=["tiny", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents(spark):
    return lambda rows: spark.createDataFrame(to_documents_table(list(rows)))


@pytest.fixture
def few_documents(documents):
    return documents(
        [
            (1, generate_text(1, 60)),
            (2, generate_text(1, 60)),
            (3, generate_text(3, 30)),
            (None, None),
        ]
    )
