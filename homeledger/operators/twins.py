"""Find and compare repeated columns ("twins"): ``x_1``, ``x_2`` when a CSV header repeats ``x``."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from homeledger.functions.sql_text import literal, nan_to_null_sql


def find_repeated_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map each repeated column to its base column, ignoring those whose base column is missing."""
    matches = filter(None, (re.fullmatch(r"(.+)_[1-9]\d*", name) for name in columns))
    return {match[0]: match[1] for match in matches if match[1] in columns}


def include_repeated_columns(names: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Return ``names`` followed by their repeated columns found in ``columns``."""
    return [
        *names,
        *(
            repeated
            for repeated, base in find_repeated_columns(columns).items()
            if base in names
        ),
    ]


def columns_differ_sql(df: DataFrame, left: str, right: str) -> str:
    """Return a SQL predicate that is true for rows where the two columns differ.

    The comparison is null-safe and treats NaN as null. Columns of different types always differ.
    """
    a, b = df.schema[left], df.schema[right]
    return (
        f"{nan_to_null_sql(a)} IS DISTINCT FROM {nan_to_null_sql(b)}"
        if a.dataType == b.dataType
        else "true"
    )


def compare_columns(df: DataFrame, pairs: Mapping[str, str]) -> DataFrame:
    """Return ``twin_column, base_column, n_different, identical`` for each pair, in a single scan.

    Pairs are skipped if either column is missing.
    """
    comparisons = ", ".join(
        f"struct({literal(repeated)}, {literal(base)}, count_if({columns_differ_sql(df, repeated, base)}))"
        for repeated, base in pairs.items()
        if repeated in df.columns and base in df.columns
    )
    row_type = "STRUCT<twin_column STRING, base_column STRING, n_different BIGINT>"
    comparison_df = df.selectExpr(
        f"CAST(array({comparisons}) AS ARRAY<{row_type}>) AS pairs"
    )
    return comparison_df.selectExpr("inline(pairs)").selectExpr(
        "*", "n_different = 0 AS identical"
    )
