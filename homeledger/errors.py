"""Exceptions and validation checks that fail a job."""

from collections.abc import Collection, Iterable


class MissingColumnError(KeyError):
    """A table or file is missing a required column."""

    def __str__(self) -> str:
        return str(self.args[0])


class RowCountError(RuntimeError):
    """A step that must preserve the row count dropped or duplicated rows."""


class IncompleteReadError(RuntimeError):
    """Less data was read from a file than its directory listing reports."""


def check_required_columns(
    table_name: str, required: Iterable[str], available: Collection[str]
) -> None:
    """Raise :class:`MissingColumnError` with the table and column names if any are missing."""
    if missing := [name for name in required if name not in available]:
        raise MissingColumnError(
            f"{table_name} lacks the required column {', '.join(missing)}"
        )


def check_row_count(step: str, expected: int, actual: int) -> None:
    """Raise :class:`RowCountError` unless ``step`` produced the expected number of rows."""
    if expected != actual:
        raise RowCountError(f"{step}: expected {expected} rows but found {actual}")
