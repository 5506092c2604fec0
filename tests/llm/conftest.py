import pytest
from hypothesis import HealthCheck, settings

from carestrata.llm.piece_encoding import PieceModel
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

# Lazy imports slow down the first example, so deadlines would make these tests flaky.
settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.read()


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return with_conflicting_columns(documents(spark, odd_rows))
