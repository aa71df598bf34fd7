import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with a column that operators must leave alone."""

    def make(texts, first_id=1):
        rows = [(first_id + i, text, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string")

    return make
