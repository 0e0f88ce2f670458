"""Drop sparse and duplicate columns.

The output schema depends on the data, so each step eagerly runs one aggregation that collects a
single row of counts.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from homeledger.functions.sql_text import nan_to_null_sql
from homeledger.operators.column_profile import SPARSE_PCT
from homeledger.operators.twins import columns_differ_sql, find_repeated_columns


@dataclass(frozen=True)
class ColumnStats:
    """Column-level counts used to decide which columns to drop.

    Attributes:
        n_rows: The number of rows.
        n_present: The number of non-missing values per column, in schema order.
        twins: Maps each candidate duplicate column that was compared to its base column.
        n_different: The number of rows in which each candidate differs from its base column.
    """

    n_rows: int
    n_present: dict[str, int]
    twins: dict[str, str]
    n_different: dict[str, int]

    def sparse(
        self, spare: Collection[str] = (), sparse_pct: float = SPARSE_PCT
    ) -> list[str]:
        """Return the columns strictly over ``sparse_pct`` percent missing, excluding ``spare``."""
        return [
            name
            for name, n_present in self.n_present.items()
            if 100 * (self.n_rows - n_present) > sparse_pct * self.n_rows
            and name not in spare
        ]

    def duplicates(self, already_dropped: Collection[str] = ()) -> list[str]:
        """Return the candidate duplicates that equal their base column in every row.

        A pair is skipped if either column is in ``already_dropped``.
        """
        return [
            candidate
            for candidate, base in self.twins.items()
            if self.n_different[candidate] == 0
            and {candidate, base}.isdisjoint(already_dropped)
        ]


def take_census(df: DataFrame, twins: Mapping[str, str] | None = None) -> ColumnStats:
    """Count non-missing values per column and mismatches per pair in ``twins``, in one scan."""
    twins = {
        candidate: base
        for candidate, base in (twins or {}).items()
        if {candidate, base} <= set(df.columns)
    }
    non_null_sql = ", ".join(f"count({nan_to_null_sql(field)})" for field in df.schema)
    mismatch_sql = ", ".join(
        f"count_if({columns_differ_sql(df, candidate, base)})"
        for candidate, base in twins.items()
    )
    [(n_rows, n_present, n_different)] = df.selectExpr(
        "count(*) AS n_rows",
        f"array({non_null_sql}) AS present",
        f"array({mismatch_sql}) AS different",
    ).collect()
    return ColumnStats(
        n_rows, dict(zip(df.columns, n_present)), twins, dict(zip(twins, n_different))
    )


def drop_sparse_columns(
    df: DataFrame, spare: Collection[str] = (), sparse_pct: float = SPARSE_PCT
) -> DataFrame:
    """Drop the columns over ``sparse_pct`` percent missing, except those listed in ``spare``."""
    return df.drop(*take_census(df).sparse(spare, sparse_pct))


def drop_duplicate_columns(
    df: DataFrame, twins: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop the candidate duplicates in ``twins`` that equal their base column in every row."""
    twins = find_repeated_columns(df.columns) if twins is None else twins
    unrelated_cols = set(df.columns) - {*twins, *twins.values()}
    return df.drop(*take_census(df.drop(*unrelated_cols), twins).duplicates())
