import os

import pytest
from tokenizers import Tokenizer

from homeledger.llm.bpe import DEFAULT_TOKENIZER_FILE, Vocabulary
from homeledger.sources.literal_tables import literal_table


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture
def documents(spark):
    """Return a factory for ``doc_id, text`` DataFrames, with ``extra`` columns set to ``"mine"``."""

    def build(texts, ids=None, extra=()):
        records = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
        df = literal_table(spark, records, "doc_id long, text string").coalesce(3)
        return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra))

    return build
