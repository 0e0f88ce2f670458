"""Enrich a fact table with a time series.

The series is first aggregated to one row per month or day. Its size is then bounded by the date
range, so it can be broadcast to avoid shuffling the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from homeledger.datasets import MONTH_COLUMN
from homeledger.functions.dates import month_label
from homeledger.functions.sql_text import identifier
from homeledger.functions.statistics import percent, rounded_mean
from homeledger.operators.selection import drop_incomplete, select_columns


def monthly_average(
    series_df: DataFrame, date_col: str, value_col: str, scale: int = 3
) -> DataFrame:
    """Return ``year_month, n_observations`` and the unweighted monthly mean of ``value_col``.

    Missing months are not filled.
    """
    return (
        drop_incomplete(series_df, [date_col, value_col])
        .groupBy(month_label(date_col).alias(MONTH_COLUMN))
        .agg(
            expr("count(*) AS n_observations"),
            rounded_mean(identifier(value_col), scale).alias(value_col),
        )
    )


def join_monthly(fact_df: DataFrame, date_col: str, monthly_df: DataFrame) -> DataFrame:
    """Derive ``year_month`` from the typed column ``date_col`` and left-join ``monthly_df`` on it.

    All fact rows are kept. Months absent from the series get nulls and are never filled from
    nearby months.
    """
    fact_df = fact_df.drop(*monthly_df.columns)
    joined_df = fact_df.withColumn(MONTH_COLUMN, month_label(date_col)).join(
        broadcast(monthly_df), MONTH_COLUMN, "left"
    )
    return select_columns(joined_df, [*fact_df.columns, *monthly_df.columns])


def join_as_of(
    fact_df: DataFrame,
    date_col: str,
    daily_df: DataFrame,
    series_date_col: str,
    max_age_days: int,
) -> DataFrame:
    """As-of join the latest ``daily_df`` row dated 0 to ``max_age_days`` days before ``date_col``.

    ``daily_df`` must have one row per ``series_date_col``. Each row is forward-filled to the dates
    on which it is effective, which turns the as-of join into an equi-join.
    """
    start_date = identifier(series_date_col)
    forward_filled_df = (
        daily_df.selectExpr(
            "struct(*) AS observation",
            f"explode(sequence({start_date}, date_add({start_date}, {max_age_days}))) AS {identifier(date_col)}",
        )
        .groupBy(identifier(date_col))
        .agg(expr(f"max_by(observation, observation.{start_date}) AS observation"))
        .select(identifier(date_col), "observation.*")
    )
    joined_df = fact_df.join(broadcast(forward_filled_df), date_col, "left")
    return select_columns(joined_df, [*fact_df.columns, *daily_df.columns])


def coverage_aggregates(value_col: str) -> list[Column]:
    """Return aggregates for the null count and percentage of ``value_col`` and the month range."""
    n_unmatched_sql = f"count_if({identifier(value_col)} IS NULL)"
    return [
        expr(f"{n_unmatched_sql} AS n_unmatched"),
        percent(n_unmatched_sql, "count(*)").alias("unmatched_pct"),
        expr(f"min({MONTH_COLUMN}) AS min_month"),
        expr(f"max({MONTH_COLUMN}) AS max_month"),
    ]


def join_coverage(enriched_df: DataFrame, value_col: str) -> DataFrame:
    """Return one row of ``n_rows, n_unmatched, unmatched_pct, min_month, max_month``."""
    return enriched_df.agg(expr("count(*) AS n_rows"), *coverage_aggregates(value_col))


def unmatched_rows(enriched_df: DataFrame, value_col: str) -> DataFrame:
    """Return the rows where ``value_col`` is null after the join."""
    return enriched_df.filter(f"{identifier(value_col)} IS NULL")
