import pytest

from tests.llm.made_up import table, write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Return a corpus directory, parametrized over the realistic, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a multi-partition DataFrame from rows of the named corpus table."""
    return lambda table_name, rows: spark.createDataFrame(
        table(table_name, rows)
    ).repartition(3)


@pytest.fixture
def docs_of(frame):
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: frame("documents", list(enumerate(texts)))
