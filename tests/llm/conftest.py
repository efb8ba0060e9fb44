import pytest

from tests.llm.corpora import create_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_documents(spark):
    return create_documents_df(spark, make_edge_case_rows(), clashing=True)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])
