"""Pearson and Spearman correlations between measures."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from homeledger.functions.sql_text import identifier, literal
from homeledger.operators.joins import lookup
from homeledger.operators.quantiles import frequency_table, running_totals
from homeledger.operators.selection import drop_incomplete, melt
from homeledger.workspace import MaterializedTable, materialize


def correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``measure_a, measure_b, n_rows, pearson, spearman`` for each pair of measures.

    Rows with any missing measure are excluded. Ranks are exact, and ties get their average rank.
    Ranks are computed per distinct value and joined back, which avoids sorting the input rows.
    Coefficients are null for a constant measure.
    """
    enriched_df = complete_df = drop_incomplete(
        df.selectExpr(*map(identifier, measures)), measures
    )
    deviations = materialize(_deviations_from_mean(melt(enriched_df, [], measures)))
    n_distinct = dict(deviations.groupBy("measure").count().collect())
    for idx, measure in enumerate(measures):
        lookup_df = deviations.filter(f"measure = {literal(measure)}").drop("measure")
        lookup_df = lookup_df.toDF(measure, f"value_{idx}", f"rank_{idx}")
        ranks = MaterializedTable(lookup_df, n_distinct.get(measure, 0))
        enriched_df = lookup(enriched_df, ranks, [measure], key_source=complete_df)

    def build_corr_sql(prefix: str, i: int, j: int) -> str:
        if min(n_distinct.get(measures[idx], 0) for idx in (i, j)) < 2:
            return "double(NULL)"
        a, b = f"{prefix}_{i}", f"{prefix}_{j}"
        return (
            f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a})) * sqrt(sum({b} * {b})))"
        )

    pairs_sql = ", ".join(
        f"struct({literal(a)} AS measure_a, {literal(b)} AS measure_b, count(*) AS n_rows,"
        f" {build_corr_sql('value', i, j)} AS pearson, {build_corr_sql('rank', i, j)} AS spearman)"
        for (i, a), (j, b) in combinations(enumerate(measures), 2)
    )
    return enriched_df.selectExpr(f"array({pairs_sql}) AS pairs").selectExpr(
        "inline_outer(pairs)"
    )


def _deviations_from_mean(long_df: DataFrame) -> DataFrame:
    """Return the mean-centred value and rank for each distinct value of each measure."""
    counts = frequency_table(long_df, ["measure"]).selectExpr(
        "*", "value * n AS amount"
    )
    return running_totals(counts, ["measure"], ["n", "amount"]).selectExpr(
        "measure",
        "value",
        "value - amount_total / n_total AS value_deviation",
        "n_through - (n + n_total) / 2 AS rank_deviation",
    )
