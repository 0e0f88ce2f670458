"""Distribution drift between consecutive periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from homeledger.operators.quantiles import frequency_table, running_totals


def ks_against_previous(
    df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of ``value`` between consecutive periods.

    ``period_col`` names an integer column. Returns ``keys, period_col, n_values, n_previous,
    ks_distance`` for each period ``p`` where both ``p`` and ``p - 1`` have non-null values.
    """
    group_cols = [*keys, period_col]
    # Emit each count twice: for its own period, and as the baseline for the next period.
    stack_sql = f"stack(2, {period_col}, n, 0L, {period_col} + 1, 0L, n) AS ({period_col}, later, earlier)"
    paired_counts = (
        frequency_table(df.filter("value IS NOT NULL"), group_cols)
        .selectExpr(*keys, "value", stack_sql)
        .groupBy(*group_cols, "value")
        .agg(expr("sum(later) AS later"), expr("sum(earlier) AS earlier"))
    )
    cdf_diff_sql = "abs(later_through / later_total - earlier_through / earlier_total)"
    return (
        running_totals(
            paired_counts,
            group_cols,
            ["later", "earlier"],
            "later_total > 0 AND earlier_total > 0",
        )
        .groupBy(*group_cols)
        .agg(
            expr("max(later_total) AS n_values"),
            expr("max(earlier_total) AS n_previous"),
            expr(f"max({cdf_diff_sql}) AS ks_distance"),
        )
    )
