import os

import pytest

from tests.llm.texts import corpus


@pytest.fixture(scope="session")
def rows():
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The corpus with further columns whose names operators use themselves."""
    columns = "doc_id long, text string, lang string, class string, bucket int, n_words string, key double"
    return spark.createDataFrame([(i, t, "x", "y", 1, "z", 0.5) for i, t in rows], columns).repartition(5)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
