"""Strict parsing of string columns. Invalid values become null instead of raising an error.

Spark's casts alone are too lenient for hand-edited files. They parse ``12d`` as 12 and ``2024``
as 2024-01-01, so casts are guarded by a regex.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from homeledger.functions.sql_text import identifier, literal

# Validation patterns. Leading and trailing spaces are allowed, except in keys.
DATE_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)? *+\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?\d{1,18} *+\z"
BOOLEAN_PATTERN = r"(?i)\A *+(?:true|false) *+\z"
KEY_PATTERN = r"\A\d{1,18}\z"


def _guarded_cast(expr: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        f"IF({expr} RLIKE {literal(pattern)}, try_cast({expr} AS {data_type}), NULL)"
    )


def parse_timestamp(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time of day as a timestamp without time zone.

    Other formats are never inferred. List them in ``formats``, and the first match is used. A
    format that only rearranges ``yyyy``, ``MM`` and ``dd`` follows the same rules, including the
    optional time of day. Any other format is treated as a Spark datetime pattern.
    """
    expr = identifier(column)
    candidates = [_guarded_cast(expr, DATE_PATTERN, "TIMESTAMP_NTZ")]
    for date_format in formats:
        if sorted(parts := re.findall(r"[A-Za-z']+", date_format)) == [
            "MM",
            "dd",
            "yyyy",
        ]:
            pattern = re.sub(
                r"\w+",
                lambda match: rf"(\d{{{len(match[0])}}})",
                re.escape(date_format),
            )
            anchored_pattern = literal(rf"\A *+{pattern}")
            replacement = literal(
                "-".join(f"${parts.index(p) + 1}" for p in ("yyyy", "MM", "dd"))
            )
            iso_expr = f"regexp_replace({expr}, {anchored_pattern}, {replacement})"
            parsed = _guarded_cast(iso_expr, DATE_PATTERN, "TIMESTAMP_NTZ")
        else:
            arguments = f"trim({expr}), {literal(date_format)}"
            is_parseable = f"try_to_timestamp({arguments}) IS NOT NULL"
            parsed = F.expr(f"IF({is_parseable}, to_timestamp_ntz({arguments}), NULL)")
        candidates.append(parsed)
    return coalesce(*candidates) if formats else candidates[0]


def _is_number_sql(expr: str) -> str:
    is_finite = f"abs(try_cast({expr} AS DOUBLE)) < double('Infinity')"
    return f"{expr} RLIKE {literal(NUMBER_PATTERN)} AND {is_finite}"


def parse_number(column: str) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent as a double."""
    expr = identifier(column)
    return F.expr(f"IF({_is_number_sql(expr)}, try_cast({expr} AS DOUBLE), NULL)")


def parse_key(column: str) -> Column:
    """Parse an identifier of 1 to 18 digits as a bigint."""
    return _guarded_cast(identifier(column), KEY_PATTERN, "BIGINT")


def parse_boolean(column: str) -> Column:
    """Parse true/false, yes/no, t/f, y/n or 1/0 as a boolean, ignoring case."""
    return F.expr(f"try_cast({identifier(column)} AS BOOLEAN)")


def narrowest_type(column: str) -> Column:
    """Infer the first of bigint, double, boolean and string that fits every value in a group.

    This is an aggregate expression. It returns null for a group with no non-null values.
    """
    expr = identifier(column)
    # One bit for each type that a value rules out: 1 for bigint, 2 for double, 4 for boolean.
    excluded_mask = f"""bit_or(
        CASE WHEN {expr} RLIKE {literal(INTEGER_PATTERN)} THEN 4
             WHEN {_is_number_sql(expr)} THEN 1 + 4
             WHEN {expr} RLIKE {literal(BOOLEAN_PATTERN)} THEN 1 + 2
             WHEN {expr} IS NOT NULL THEN 1 + 2 + 4 END)"""
    return F.expr(f"""
        CASE WHEN {excluded_mask} & 1 = 0 THEN 'bigint'
             WHEN {excluded_mask} & 2 = 0 THEN 'double'
             WHEN {excluded_mask} & 4 = 0 THEN 'boolean'
             WHEN {excluded_mask} IS NOT NULL THEN 'string' END""")
