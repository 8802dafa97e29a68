import os

import pytest

from centsible.llm.queries import read

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark, small):
    """The small corpus; reading it also tells workers where the package lies."""
    read(spark, small, "documents")
    return small


@pytest.fixture(scope="session")
def make_documents(spark, corpus):
    """Documents from texts, numbered from 0, with extra columns whose names
    the operators also use inside."""
    def make(texts):
        rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS).selectExpr(
            "*", "1 AS score", "'x' AS words", "2 AS row", "3 AS id", "4 AS gone", "5 AS doc", "6 AS shift")
    return make


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
