"""Value counts and shares for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from homeledger.functions.sql_text import identifier, literal
from homeledger.functions.statistics import percent


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), include_missing: bool = True
) -> DataFrame:
    """Count the rows for each distinct value, returning ``by, column, n_rows``."""
    if not include_missing:
        df = df.filter(f"{identifier(column)} IS NOT NULL")
    return df.groupBy(*map(identifier, [*by, column])).agg(expr("count(*) AS n_rows"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column``, including null."""
    return df.selectExpr(identifier(column)).distinct()


def category_share(
    df: DataFrame, column: str, value: str, weight: str = "1"
) -> DataFrame:
    """Return one row of ``n_rows, n_match, match_pct, other_pct``. Nulls count as other.

    Rows are weighted by ``weight``, so the input can also be the output of :func:`value_counts`.
    """
    match_condition = f"{identifier(column)} = {literal(value)}"
    return df.selectExpr(
        f"coalesce(sum({weight}), 0) AS n_rows",
        f"coalesce(sum({weight}) FILTER (WHERE {match_condition}), 0) AS n_match",
    ).withColumns(
        {
            "match_pct": percent("n_match", "n_rows"),
            "other_pct": percent("n_rows - n_match", "n_rows"),
        }
    )
