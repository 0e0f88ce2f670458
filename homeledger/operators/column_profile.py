"""Per-column profiling statistics. Each report takes one scan, regardless of the column count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from homeledger.functions.sql_text import identifier, literal, nan_to_null_sql
from homeledger.functions.statistics import percent

# A column is sparse when strictly more than this percentage of its values is missing.
SPARSE_PCT = 90

_NON_NULL_COUNT_SQL = "count({})"

# 2**14 HyperLogLog registers give a standard error of about 0.8%. Hash first to support any type.
_APPROX_DISTINCT_SQL = (
    "hll_sketch_estimate(hll_sketch_agg(nvl2({0}, xxhash64({0}), NULL), 14))"
)


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row of ``n_rows, n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def aggregate_per_column(
    df: DataFrame, by: Sequence[str] = (), **metrics: str
) -> DataFrame:
    """Return ``by, column_name, ordinal, data_type, <metrics>, n_rows`` per column not in ``by``.

    Each metric is a SQL aggregate with ``{}`` as the column placeholder. NaN is treated as null.
    """
    fields = [field for field in df.schema if field.name not in by]
    struct_exprs = []
    for ordinal, field in enumerate(fields, start=1):
        field_exprs = [
            f"{literal(field.name)} AS column_name",
            f"{ordinal} AS ordinal",
            f"{literal(field.dataType.simpleString())} AS data_type",
            *(
                f"{sql.format(nan_to_null_sql(field))} AS {name}"
                for name, sql in metrics.items()
            ),
        ]
        struct_exprs.append(f"struct({', '.join(field_exprs)})")
    group_keys = list(map(identifier, by))
    return (
        df.groupBy(*group_keys)
        .agg(
            expr(f"array({', '.join(struct_exprs)}) AS columns"),
            expr("count(*) AS n_rows"),
        )
        .selectExpr(*group_keys, "inline_outer(columns)", "n_rows")
    )


def schema_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's name, ordinal position, data type and non-null count (``n_present``)."""
    return aggregate_per_column(df, by, n_present=_NON_NULL_COUNT_SQL)


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the nulls in each column, returning ``by, column_name, n_rows, null_count``."""
    return schema_profile(df, by).selectExpr(
        *map(identifier, by),
        "column_name",
        "n_rows",
        "n_rows - n_present AS null_count",
    )


def missing_report(
    df: DataFrame, by: Sequence[str] = (), sparse_pct: float = SPARSE_PCT
) -> DataFrame:
    """Return :func:`null_counts` with added ``null_pct`` and ``is_sparse`` columns."""
    return null_counts(df, by).withColumns(
        {
            "null_pct": percent("null_count", "n_rows"),
            "is_sparse": expr(f"100 * null_count > {sparse_pct} * n_rows"),
        }
    )


def sparse_columns(df: DataFrame, sparse_pct: float = SPARSE_PCT) -> DataFrame:
    """Return ``column_name, null_pct`` for each sparse column."""
    report = missing_report(df, sparse_pct=sparse_pct)
    return report.filter("is_sparse").select("column_name", "null_pct")


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name, n_present, distinct_estimate``, using one HLL sketch per column."""
    return aggregate_per_column(
        df, n_present=_NON_NULL_COUNT_SQL, estimate=_APPROX_DISTINCT_SQL
    ).selectExpr(
        "column_name", "n_present", "least(estimate, n_present) AS distinct_estimate"
    )


def sign_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``measure, n_negative, n_zero, min_value, max_value`` to spot placeholders and typos."""
    metrics = {
        "n_negative": "count_if({} < 0)",
        "n_zero": "count_if({} = 0)",
        "min_value": "min({})",
        "max_value": "max({})",
    }
    profile = aggregate_per_column(df.selectExpr(*map(identifier, measures)), **metrics)
    return profile.selectExpr("column_name AS measure", *metrics)
