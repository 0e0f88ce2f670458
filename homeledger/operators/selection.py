"""Helpers for filtering rows, selecting columns, and unioning or reshaping DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from homeledger.datasets import DATASETS, RESIDENTIAL, Dataset
from homeledger.errors import check_required_columns
from homeledger.functions.sql_text import identifier, literal, nan_to_null_sql

IS_RESIDENTIAL = f"property_type = {literal(RESIDENTIAL)}"


def filter_category(df: DataFrame, column: str, value: str) -> DataFrame:
    """Return rows where ``column`` equals ``value``, or no rows if the column is missing."""
    return df.filter(
        f"{identifier(column)} = {literal(value)}" if column in df.columns else "false"
    )


def residential(df: DataFrame) -> DataFrame:
    """Filter to residential properties for sale, excluding leases, land and commercial property."""
    return filter_category(df, "property_type", RESIDENTIAL)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    not_null_conditions = [
        f"{nan_to_null_sql(df.schema[name])} IS NOT NULL" for name in columns
    ]
    return df.filter(" AND ".join(["true", *not_null_conditions]))


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`MissingColumnError` listing the missing columns."""
    check_required_columns(table_name, columns, df.columns)
    return df


def select_columns(
    df: DataFrame, columns: Sequence[str], missing_ok: bool = False
) -> DataFrame:
    """Select ``columns`` in the given order, skipping missing ones if ``missing_ok`` is set."""
    if not missing_ok:
        require_columns(df, columns, "the table")
    return df.selectExpr(*(identifier(name) for name in columns if name in df.columns))


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a null string column for each of ``columns`` that is missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    return df.selectExpr(
        "*", *(f"CAST(NULL AS STRING) AS {identifier(name)}" for name in missing)
    )


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position. Raise ``ValueError`` if the column count does not match."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns but found {df.columns}")
    return df.toDF(*names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend a literal string column for each label."""
    return df.selectExpr(
        *(f"{literal(value)} AS {name}" for name, value in labels.items()), "*"
    )


def union_datasets(build_df: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union ``build_df(dataset)`` for both datasets, labeling rows with a ``dataset`` column."""
    return union_by_name(
        with_labels(build_df(dataset), dataset=dataset.name) for dataset in DATASETS
    )


def melt(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` into ``id_columns, measure, value`` rows, converting NaN to null."""
    id_exprs = list(map(identifier, id_columns))
    value_exprs = [
        f"nanvl(double({name}), NULL) AS {name}" for name in map(identifier, measures)
    ]
    return df.selectExpr(*id_exprs, *value_exprs).unpivot(
        id_exprs, None, "measure", "value"
    )
