"""Normalization of manually entered text so that formatting variants compare equal."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from homeledger.functions.sql_text import identifier


def normalize_name(column: str) -> Column:
    """Lowercase and trim a name or address and collapse repeated spaces; null if blank."""
    return expr(
        f"lower(regexp_replace(nullif(trim({identifier(column)}), ''), ' +', ' '))"
    )


def postal_area(column: str = "postal_code") -> Column:
    """Return the five-character postal code, without any ``-dddd`` extension."""
    return expr(f"left({identifier(column)}, 5)")
