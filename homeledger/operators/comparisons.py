"""Comparisons between two price columns. Rows where either is null or NaN match no comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from homeledger.functions.sql_text import identifier
from homeledger.functions.statistics import percent

COMPARISON_OPERATORS = {"above": ">", "below": "<", "at": "="}


def _comparison_sql(comparison: str, left: str, right: str) -> str:
    return f"nanvl({identifier(left)}, NULL) {COMPARISON_OPERATORS[comparison]} nanvl({identifier(right)}, NULL)"


def classify_comparison(left: str, right: str) -> Column:
    """Label ``left`` as ``above``, ``below`` or ``at`` ``right``, or null if either is missing."""
    cases = " ".join(
        f"WHEN {_comparison_sql(label, left, right)} THEN '{label}'"
        for label in COMPARISON_OPERATORS
    )
    return expr(f"CASE {cases} END")


def filter_comparison(
    df: DataFrame, left: str, right: str, comparison: str
) -> DataFrame:
    """Keep rows where ``left`` is ``above``, ``below`` or ``at`` ``right``, per ``comparison``."""
    return df.filter(_comparison_sql(comparison, left, right))


def comparison_pct(comparison: str, left: str, right: str) -> Column:
    """Aggregate the percentage of rows matching ``comparison``, among rows with both values."""
    condition = _comparison_sql(comparison, left, right)
    return percent(f"count_if({condition})", f"count({condition})")


def comparison_shares(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``basis, n_base, above_pct, below_pct, at_pct`` for two denominators.

    The percentages sum to 100 for the ``both_present`` basis, but may not for ``all_rows``.
    """
    counts = df.selectExpr(
        "count(*) AS n_rows",
        *(
            f"count_if({_comparison_sql(label, left, right)}) AS n_{label}"
            for label in COMPARISON_OPERATORS
        ),
    )
    denominators_sql = (
        "stack(2, 'both_present', n_above + n_below + n_at, 'all_rows', n_rows)"
    )
    return counts.selectExpr("*", f"{denominators_sql} AS (basis, n_base)").select(
        "basis",
        "n_base",
        *(
            percent(f"n_{label}", "n_base").alias(f"{label}_pct")
            for label in COMPARISON_OPERATORS
        ),
    )
