import random

import pytest

from tests.llm.corpus import generate_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture
def rng():
    return random.Random(7)
