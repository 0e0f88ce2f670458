"""Column type coercion. Invalid values become null, and missing columns are skipped."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr
from pyspark.sql.types import StringType, StructField

from homeledger.datasets import (
    COORDINATE_COLUMNS,
    DATE_COLUMNS,
    MEASURE_COLUMNS,
    RATE_COLUMN,
)
from homeledger.functions.parsing import (
    narrowest_type,
    parse_key,
    parse_number,
    parse_timestamp,
)
from homeledger.functions.sql_text import identifier, nan_to_null_sql
from homeledger.operators.twins import include_repeated_columns


def coerce_timestamps(
    df: DataFrame, columns: Iterable[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Cast ``columns`` to ``TIMESTAMP_NTZ``. ``formats`` lists additional datetime patterns."""

    def cast_to_timestamp(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return parse_timestamp(field.name, formats)
        return expr(f"CAST({identifier(field.name)} AS TIMESTAMP_NTZ)")

    return df.withColumns(
        {field.name: cast_to_timestamp(field) for field in _select_fields(df, columns)}
    )


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to double, replacing NaN with null."""

    def cast_to_double(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return parse_number(field.name)
        return expr(f"CAST({nan_to_null_sql(field)} AS DOUBLE)")

    return df.withColumns(
        {field.name: cast_to_double(field) for field in _select_fields(df, columns)}
    )


def coerce_keys(df: DataFrame, columns: Iterable[str] = ("listing_key",)) -> DataFrame:
    """Cast any string columns in ``columns`` to bigint."""
    string_fields = [
        f for f in _select_fields(df, columns) if isinstance(f.dataType, StringType)
    ]
    return df.withColumns(
        {field.name: parse_key(field.name) for field in string_fields}
    )


def coerce_inferred(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string ``columns`` to the narrowest lossless type. Type inference triggers a scan."""
    names = [
        f.name
        for f in _select_fields(df, columns)
        if isinstance(f.dataType, StringType)
    ]
    if not names:
        return df
    [(types,)] = df.agg(array(*map(narrowest_type, names)).alias("types")).collect()
    return df.withColumns(
        {
            name: expr(f"CAST({identifier(name)} AS {data_type or 'string'})")
            for name, data_type in zip(names, types)
        }
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column, since Spark orders NaN above all other numbers."""
    return df.selectExpr(
        *(
            f"{nan_to_null_sql(field)} AS {identifier(field.name)}"
            for field in df.schema
        )
    )


def coerce_known_columns(df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast a fact table's date, measure, coordinate and rate columns, and replace NaN with null.

    A repeated column gets the same type as its base column, so the two can be compared later.
    """
    double_columns = {name for name, data_type in df.dtypes if data_type == "double"}
    numeric_columns = (
        set(
            include_repeated_columns(
                (*MEASURE_COLUMNS, *COORDINATE_COLUMNS, RATE_COLUMN), df.columns
            )
        )
        - double_columns
    )
    date_columns = include_repeated_columns(DATE_COLUMNS, df.columns)
    return coerce_timestamps(
        coerce_numeric(nan_to_null(df), numeric_columns), date_columns, date_formats
    )


def _select_fields(df: DataFrame, columns: Iterable[str]) -> list[StructField]:
    column_names = set(columns)
    return [field for field in df.schema if field.name in column_names]
