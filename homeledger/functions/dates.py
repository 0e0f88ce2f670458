"""Calendar-month expressions for dates and timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from homeledger.functions.sql_text import identifier


def month_start(column: str) -> Column:
    """Truncate to the first day of the month."""
    return expr(f"trunc(CAST({identifier(column)} AS DATE), 'month')")


def month_label(column: str) -> Column:
    """Format the month as ``yyyy-MM``, which sorts chronologically."""
    return expr(f"left(CAST(CAST({identifier(column)} AS DATE) AS STRING), 7)")


def month_index(column: str) -> Column:
    """Return an integer index that increases by one each calendar month."""
    return expr(f"12 * year({identifier(column)}) + month({identifier(column)}) - 1")


def date_to_month_index(day: date) -> int:
    """Return the :func:`month_index` of a Python date."""
    return 12 * day.year + day.month - 1


def month_from_index(column: str) -> Column:
    """Convert a :func:`month_index` to the first day of that month."""
    return expr(f"add_months(DATE'0001-01-01', {identifier(column)} - 12)")
