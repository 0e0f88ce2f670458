"""Quoting and escaping helpers for SQL expression strings.

Expressions that repeat for every column of a wide table are passed to Spark as SQL strings:
building them through the Python Column API takes longer than running them on a month of data.
"""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StructField


def identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literal_array(values: Iterable[str]) -> str:
    """Return SQL for an array of string literals, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def nan_to_null_sql(field: StructField) -> str:
    """Return SQL that converts a column's NaNs to null, so null is the only missing value."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({identifier(field.name)}, NULL)"
    return identifier(field.name)
