"""Iterative outlier removal using interquartile range (IQR) bounds."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from homeledger.functions.sql_text import literal
from homeledger.operators.quantiles import frequency_table, running_totals
from homeledger.operators.selection import melt
from homeledger.sources.literal_tables import literal_table
from homeledger.workspace import materialize

_RESULT_SCHEMA = (
    "measure string, n_rounds int, n_values bigint, n_kept bigint,"
    " lower_bound double, upper_bound double, n_below bigint"
)


@dataclass
class _TrimState:
    """Trimming state for one measure: ``n_kept`` values remain, starting at rank ``n_below``."""

    measure: str
    n_rounds: int
    n_values: int
    n_kept: int
    lower_bound: float | None = None
    upper_bound: float | None = None
    n_below: int = 0

    def quartile_positions(self) -> list[float]:
        return [self.n_below + p * (self.n_kept - 1) for p in (0.25, 0.75)]

    def holds(self, first_rank: int, last_rank: int) -> str:
        """Return a SQL predicate for this measure's rows that overlap the inclusive rank range."""
        return (
            f"(measure = {literal(self.measure)}"
            f" AND first_rank <= {last_rank} AND last_rank >= {first_rank})"
        )

    def kept(self) -> str:
        return self.holds(self.n_below, self.n_below + self.n_kept - 1)


def trim_until_stable(
    df: DataFrame, measures: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Remove each measure's outliers and recompute its IQR bounds until no outliers remain.

    Returns ``measure, n_rounds, n_values, n_kept, lower_bound, upper_bound, mean_kept``.

    The input is scanned once to build a ranked table of distinct values. A measure's remaining
    values always form a contiguous rank range, so each iteration only looks up four ranks and
    counts the two tails.
    """
    freq_df = frequency_table(melt(df, [], measures), ["measure"]).filter(
        "value IS NOT NULL"
    )
    ranked_df = materialize(
        running_totals(freq_df, ["measure"], ["n"]).selectExpr(
            "measure",
            "value",
            "n",
            "n_through - n AS first_rank",
            "n_through - 1 AS last_rank",
        )
    )
    counts = dict(ranked_df.groupBy("measure").sum("n").collect())
    states = [
        _TrimState(name, 0, counts.get(name, 0), counts.get(name, 0))
        for name in measures
    ]
    active_states = [state for state in states if state.n_values]
    while active_states:
        _update_iqr_bounds(ranked_df, active_states, k)
        active_states = _remove_outliers(ranked_df, active_states)

    means_df = (
        ranked_df.filter(" OR ".join(state.kept() for state in states))
        .groupBy("measure")
        .agg(expr("sum(value * n) / sum(n) AS mean_kept"))
    )
    result_df = literal_table(
        df.sparkSession, map(astuple, states), _RESULT_SCHEMA
    ).drop("n_below")
    return result_df.join(broadcast(means_df), "measure", "left")


def _update_iqr_bounds(
    ranked_df: DataFrame, states: Sequence[_TrimState], k: float
) -> None:
    quartile_filter = " OR ".join(
        state.holds(math.floor(position), math.ceil(position))
        for state in states
        for position in state.quartile_positions()
    )
    rows = ranked_df.filter(quartile_filter).collect()
    for state in states:
        measure_rows = [row for row in rows if row.measure == state.measure]
        q1, q3 = (
            _interpolate_at(measure_rows, position)
            for position in state.quartile_positions()
        )
        state.lower_bound, state.upper_bound = q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def _interpolate_at(rows: Sequence[Row], position: float) -> float:
    lower = min(row.value for row in rows if row.last_rank >= math.floor(position))
    upper = min(row.value for row in rows if row.last_rank >= math.ceil(position))
    frac = position - math.floor(position)
    return lower if lower == upper else lower * (1 - frac) + upper * frac


def _remove_outliers(
    ranked_df: DataFrame, states: Sequence[_TrimState]
) -> list[_TrimState]:
    """Narrow each rank range to its IQR bounds and return the non-empty states that changed."""
    tail_cases = " ".join(
        f"WHEN {state.kept()} THEN CASE"
        f" WHEN value < nanvl(double('{state.lower_bound}'), NULL) THEN 'low'"
        f" WHEN value > nanvl(double('{state.upper_bound}'), NULL) THEN 'high' END"
        for state in states
    )
    rows = (
        ranked_df.groupBy("measure", expr(f"CASE {tail_cases} END AS tail"))
        .sum("n")
        .collect()
    )
    tail_counts = {(measure, tail): n for measure, tail, n in rows}
    changed_states = []
    for state in states:
        n_low, n_high = (
            tail_counts.get((state.measure, tail), 0) for tail in ("low", "high")
        )
        if n_low or n_high:
            state.n_rounds += 1
            state.n_below += n_low
            state.n_kept -= n_low + n_high
            changed_states.append(state)
    return [state for state in changed_states if state.n_kept]
