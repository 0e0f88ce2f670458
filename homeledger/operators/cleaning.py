"""Fact table cleaning: cast types, prune columns and add quality flags, without dropping rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from homeledger.datasets import Dataset
from homeledger.operators.coercion import coerce_keys, coerce_known_columns
from homeledger.operators.flags import REGIONAL_FLAGS, Flag, add_flags
from homeledger.operators.pruning import ColumnStats, take_census
from homeledger.operators.twins import find_repeated_columns

SHAPE_AUDIT_COLUMNS = (
    "rows_before bigint, rows_after bigint, columns_before int, columns_after int,"
    " dropped_sparse string, dropped_twins string"
)


@dataclass(frozen=True)
class CleaningResult:
    """Typed and flagged rows, with the column statistics that determine which columns to drop."""

    flagged: DataFrame
    flags: Sequence[Flag]
    census: ColumnStats
    dropped_sparse: list[str]
    dropped_twins: list[str]

    @cached_property
    def table(self) -> DataFrame:
        """The analysis-ready table."""
        return self.flagged.drop(*self.dropped_sparse, *self.dropped_twins)

    @property
    def kept_twins(self) -> list[str]:
        """Sorted names of the repeated columns kept because they differ from their base column."""
        return sorted(set(self.census.twins) & set(self.table.columns))

    def shape_audit(self, rows_after: int) -> dict:
        """Return the ``SHAPE_AUDIT_COLUMNS`` metrics, given the row count of :attr:`table`."""
        return {
            "rows_before": self.census.n_rows,
            "rows_after": rows_after,
            "columns_before": len(self.census.n_present),
            "columns_after": len(self.table.columns),
            "dropped_sparse": ",".join(sorted(self.dropped_sparse)),
            "dropped_twins": ",".join(sorted(self.dropped_twins)),
        }


def clean(
    df: DataFrame, dataset: Dataset, flags: Sequence[Flag] = REGIONAL_FLAGS
) -> CleaningResult:
    """Cast known columns, drop sparse non-core columns and duplicate columns, and add ``flags``.

    Other columns pass through. A single eager scan determines both lists of columns to drop.
    """
    typed_df = coerce_known_columns(df, dataset.date_layouts)
    stats = take_census(typed_df, find_repeated_columns(typed_df.columns))
    sparse_columns = stats.sparse(spare=dataset.core_columns)
    duplicate_columns = stats.duplicates(already_dropped=sparse_columns)
    return CleaningResult(
        add_flags(coerce_keys(typed_df), flags),
        flags,
        stats,
        sparse_columns,
        duplicate_columns,
    )
