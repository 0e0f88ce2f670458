"""Check the corpus queries that are expressible in SQL against their SQL definitions."""

import pytest

from homeledger.llm import queries
from tests.comparison import assert_matches_sql_definition


@pytest.mark.parametrize(
    "query",
    [queries.similar_documents, queries.url_verdicts, queries.highest_inner_products],
)
def test_result_matches_sql_definition(spark, query, sample_dir):
    assert_matches_sql_definition(spark, query, [sample_dir])
