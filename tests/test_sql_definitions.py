"""Test that every report and job with a SQL definition returns the same result as that SQL."""

import pytest

from homeledger.catalog import discover_reports
from homeledger.definitions import get_sql_definition
from tests.comparison import assert_matches_sql_definition

FUNCTIONS_WITH_SQL = {
    name: function
    for name, function in discover_reports().items()
    if get_sql_definition(function)
}


@pytest.mark.parametrize("name", FUNCTIONS_WITH_SQL)
def test_result_matches_sql_definition(spark, name, all_dirs):
    assert_matches_sql_definition(spark, FUNCTIONS_WITH_SQL[name], all_dirs)
