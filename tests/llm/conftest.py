import pytest

from cohortwise.llm.piece_model import PieceModel
from cohortwise.llm.tables import read_corpus_table
from tests.llm.support import load_reference_tokenizer


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """Return 1,000 documents in four languages, including duplicates and shared passages."""
    return read_corpus_table(spark, str(data_root / "sf0.01"), "documents")


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load()


@pytest.fixture(scope="session")
def library():
    return load_reference_tokenizer()
