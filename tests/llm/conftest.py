import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes documents of (doc_id, text) rows, with columns whose names clash
    with those that the operators add."""
    def make(rows):
        schema = "doc_id long, text string, source string, size string, score string, labels string, n_words string"
        return spark.createDataFrame([(*row, f"s{place % 3}", "x", "x", None, "x") for place, row in enumerate(rows)], schema)
    return make
