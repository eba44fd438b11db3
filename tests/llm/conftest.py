import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """A documents table from a list of texts (doc_id = 0, 1, ...) with columns the operators don't know."""

    def make(texts):
        rows = [(i, text, "x", i) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, digest string, n long")

    return make
