"""Exact quantiles and ranks for groups that are too large for a single task.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory, and a window
over a group sorts it in one task. Neither scales to skewed keys, such as a county with a third of
all sales. This module works as follows:

1. Rows are aggregated into a *frequency table*: the grouping keys, ``value`` and its count ``n``.
2. Values are bucketed into narrow ranges, called *bands*. Running totals over a group's band
   counts give the starting rank of each band.
3. Only bands that contain a target rank are kept. Oversized bands are split recursively, and the
   rest are sorted independently.

Each task therefore processes either one row per band of a group, or a bounded number of values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from homeledger.functions.sql_text import identifier, literal
from homeledger.operators.joins import broadcast_if_small, join_null_safe
from homeledger.operators.selection import melt
from homeledger.workspace import MaterializedTable, materialize, materialize_counted

# A band's relative width is 1 / _RESOLUTION: $800 at a price of $800,000.
_RESOLUTION = 1000
MAX_BAND_ROWS = 200_000

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Upper bound on abs(ln(x)) for any positive, finite double.
_LOG_LIMIT = 746


def frequency_table(
    df: DataFrame, keys: Sequence[str], column: str = "value"
) -> DataFrame:
    """Return the frequency table ``keys, value, n`` of a column. NaN is counted as null."""
    value = expr(f"nanvl(CAST({identifier(column)} AS DOUBLE), NULL) AS value")
    return df.groupBy(*map(identifier, keys), value).agg(expr("count(*) AS n"))


def running_totals(
    freq_df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    bands_where: str = "true",
    is_stored: bool = False,
) -> DataFrame:
    """Compute running totals of ``weights`` ordered by ``value``, without sorting whole groups.

    For each weight ``w``, adds ``w_through``, the group's cumulative sum including the current row,
    and ``w_total``, the group total. Null values sort last. Bands are computed eagerly, so
    ``freq_df`` is materialized first unless ``is_stored`` indicates that it already is.

    ``bands_where`` is a SQL predicate that selects the bands whose rows are kept. It can reference
    a band's ``w``, ``w_before`` (the sum over all lower bands) and ``w_total``.
    """
    offset_cols = [f"{w}_{suffix}" for w in weights for suffix in ("before", "total")]

    def accumulate(
        df: DataFrame, keys: list[str], band_sql: str, is_top_level: bool
    ) -> DataFrame:
        band_col = f"band_{len(keys)}"
        keys_sql = ", ".join(map(identifier, keys))
        window_spec = (
            f"PARTITION BY {keys_sql} ORDER BY {band_col}"
            if keys
            else f"ORDER BY {band_col}"
        )
        running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        full_window = f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        agg_exprs = ["min(value) AS lowest", "max(value) AS highest"]
        agg_exprs.append(
            f"count(*) > {MAX_BAND_ROWS} AND min(value) < max(value) AS is_heavy"
        )
        for w in weights:
            start = "0" if is_top_level else f"max({w}_before)"
            total = (
                f"sum(sum({w})) {full_window}" if is_top_level else f"max({w}_total)"
            )
            before = f"{start} + sum(sum({w})) {running_window} - sum({w})"
            agg_exprs += [
                f"{before} AS {w}_before",
                f"{total} AS {w}_total",
                f"sum({w}) AS {w}",
            ]

        banded_df = df.withColumn(band_col, expr(band_sql))
        keys = [band_col, *keys]
        bands_df = banded_df.groupBy(*map(identifier, keys)).agg(*map(expr, agg_exprs))
        bands_df, counts = materialize_counted(
            bands_df.filter(bands_where), n_heavy="is_heavy"
        )
        bands_df = broadcast_if_small(
            MaterializedTable(bands_df.drop(*weights), counts["n_rows"])
        )
        joined_df = join_null_safe(banded_df.drop(*offset_cols), bands_df, keys)

        band_window_spec = (
            f"PARTITION BY {', '.join(map(identifier, keys))} ORDER BY value"
        )
        cumsum_template = (
            "{0}_before + sum({0}) OVER ({1} ROWS UNBOUNDED PRECEDING) AS {0}_through"
        )
        totals_df = joined_df.filter("is_heavy IS NOT TRUE").selectExpr(
            *map(identifier, freq_df.columns),
            *(f"{w}_total" for w in weights),
            *(cumsum_template.format(w, band_window_spec) for w in weights),
        )
        if not counts["n_heavy"]:
            return totals_df
        inner_band = expr(
            f"floor((value - lowest) / (highest - lowest) * {_RESOLUTION})"
        )
        oversized_df = joined_df.filter("is_heavy").withColumn("inner_band", inner_band)
        oversized_df = oversized_df.drop("lowest", "highest", "is_heavy")
        return totals_df.union(
            accumulate(oversized_df, keys, "inner_band", is_top_level=False)
        )

    materialized_df = freq_df if is_stored else materialize(freq_df)
    return accumulate(
        materialized_df, list(keys), _coarsest_band_sql(), is_top_level=True
    )


def _coarsest_band_sql() -> str:
    """Return SQL for an integer band ID that is non-decreasing in ``value``, with nulls last."""
    magnitude = (
        f"floor((least(ln(abs(value)), {_LOG_LIMIT}) + {_LOG_LIMIT}) * {_RESOLUTION})"
    )
    band_sql = f"IF(value = 0, 0, bigint(signum(value)) * {magnitude})"
    return f"coalesce({band_sql}, {2 * _LOG_LIMIT * _RESOLUTION + 1})"


def quantiles(
    freq_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float] = MEDIAN,
    is_stored: bool = False,
) -> DataFrame:
    """Return ``keys, n_rows, n_values, mean`` and named quantiles per group of a frequency table.

    Quantile ``p`` is linearly interpolated at the zero-based position ``p * (n_values - 1)`` of the
    sorted values, so 0 and 1 give the minimum and maximum. A group with no non-null values has a
    null mean and null quantiles. The same value may appear in multiple input rows.
    """
    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError(
            f"probabilities must lie between 0 and 1: {dict(probabilities)}"
        )
    positions = {
        name: f"({p}D * (counted_total - 1))" for name, p in probabilities.items()
    }
    contains_target_rank = " OR ".join(
        f"(counted_before <= ceil({position}) AND counted_before + counted > floor({position}))"
        for position in positions.values()
    )
    ranked_df = running_totals(
        freq_df.selectExpr(
            "*", "IF(value IS NULL, 0, n) AS counted", "value * n AS amount"
        ),
        keys,
        weights=["n", "counted", "amount"],
        bands_where=f"counted_total = 0 OR {contains_target_rank}",
        is_stored=is_stored,
    )
    return ranked_df.groupBy(*map(identifier, keys)).agg(
        expr("coalesce(max(n_total), 0) AS n_rows"),
        expr("coalesce(max(counted_total), 0) AS n_values"),
        expr("try_divide(max(amount_total), max(counted_total)) AS mean"),
        *(
            _interpolate_at(position).alias(name)
            for name, position in positions.items()
        ),
    )


def _interpolate_at(position: str) -> Column:
    lower = f"min(IF(counted_through > floor({position}), value, NULL))"
    upper = f"min(IF(counted_through > ceil({position}), value, NULL))"
    frac = f"max({position} - floor({position}))"
    return expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {frac}) + {upper} * {frac})"
    )


def group_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``keys, n_rows, n_values, mean, median`` for a column; one row if there are no keys."""
    return quantiles(frequency_table(df, keys, column), keys)


def group_medians(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Return ``keys, n_rows`` and the medians of multiple columns, computed in a single scan.

    ``columns`` maps each output column name to its source column.
    """
    group_keys = [*keys, "measure"]
    freq_df = frequency_table(melt(df, keys, list(columns.values())), group_keys)
    return (
        quantiles(freq_df, group_keys)
        .groupBy(*map(identifier, keys))
        .agg(
            expr("coalesce(max(n_rows), 0) AS n_rows"),
            *(
                expr(
                    f"max(IF(measure = {literal(column)}, median, NULL)) AS {identifier(name)}"
                )
                for name, column in columns.items()
            ),
        )
    )


def with_iqr_bounds(quartiles_df: DataFrame, k: float = 1.5) -> DataFrame:
    """Add ``iqr`` and Tukey's fences (``lower_bound``, ``upper_bound``) from ``q1`` and ``q3``."""
    return quartiles_df.selectExpr(
        "*",
        "q3 - q1 AS iqr",
        f"q1 - {k}D * (q3 - q1) AS lower_bound",
        f"q3 + {k}D * (q3 - q1) AS upper_bound",
    )
