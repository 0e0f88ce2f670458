"""Least-squares fits solved from aggregates, without collecting input rows."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from homeledger.functions.sql_text import identifier
from homeledger.sources.literal_tables import literal_table

# A predictor is collinear if earlier ones leave less than this share of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11

MAX_PERIODS = 1200


def grouped_regression(
    df: DataFrame, keys: Sequence[str], target: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept for each group, in a single aggregation.

    ``target`` and the values of ``predictors`` must be non-null SQL expressions. Returns
    ``keys, n_rows``, one coefficient column per key of ``predictors``, and ``r_squared``. The
    coefficients and ``r_squared`` are null if the solution is not unique or the target is constant.
    """
    terms = [*predictors.values(), target]
    indices = range(len(terms))
    y = indices[-1]
    group_cols = list(map(identifier, keys))
    matrix_df = (
        df.selectExpr(
            *group_cols,
            *(f"CAST({term} AS DOUBLE) AS x{i}" for i, term in enumerate(terms)),
        )
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS n_rows"),
            expr(" AND ".join(f"min(x{i}) < max(x{i})" for i in indices)).alias(
                "is_unique"
            ),
            *(
                expr(f"covar_pop(x{i}, x{j}) AS cov_{i}_{j}")
                for i, j in combinations_with_replacement(indices, 2)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"cov_{min(i, j)}_{max(i, j)} AS a_{i}_{j}"
                for i, j in product(indices, indices)
            ),
        )
    )
    # Gauss-Jordan elimination, one projection per pivot. The last column ends up holding the
    # coefficients, followed by the residual variance.
    for p in indices[:-1]:
        updates = {
            "is_unique": f"is_unique AND a_{p}_{p} > {COLLINEARITY_TOLERANCE} * cov_{p}_{p}"
        }
        for i, j in product(indices, indices[p + 1 :]):
            scaled_sql = f"try_divide(a_{p}_{j}, a_{p}_{p})"
            updates[f"a_{i}_{j}"] = (
                scaled_sql if i == p else f"a_{i}_{j} - a_{i}_{p} * {scaled_sql}"
            )
        matrix_df = matrix_df.withColumns(
            {name: expr(sql) for name, sql in updates.items()}
        )
    return matrix_df.selectExpr(
        *group_cols,
        "n_rows",
        *(
            f"IF(is_unique, a_{i}_{y}, NULL) AS {identifier(name)}"
            for i, name in enumerate(predictors)
        ),
        f"IF(is_unique, 1 - try_divide(a_{y}_{y}, cov_{y}_{y}), NULL) AS r_squared",
    )


def fit_period_effects(
    df: DataFrame, group_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Fit the two-way fixed effects model ``value = group effect + period effect``.

    Returns ``period_col, n_rows, effect``. The earliest period is the baseline, with effect 0.
    Two periods are connected if a group has rows in both. The effect is null for periods outside
    the baseline's connected component.

    The number of groups is unbounded because group effects are eliminated on the cluster. The
    driver solves one equation per period, for at most ``MAX_PERIODS`` periods.
    """
    group_period_totals = df.groupBy(
        identifier(group_col), expr(f"{identifier(period_col)} AS period")
    ).agg(expr("count(*) AS n"), expr(f"sum({identifier(value_col)}) AS total"))
    # Each group has at most one aggregated row per period. The outer product of those rows is the
    # group's contribution to the normal equations.
    entries = (
        group_period_totals.groupBy(identifier(group_col))
        .agg(
            expr("collect_list(struct(period, n, total)) AS cells"),
            expr("sum(n) AS group_n"),
            expr("sum(total) / sum(n) AS group_mean"),
        )
        .selectExpr("*", "explode(cells) AS a")
        .selectExpr("group_n", "group_mean", "a", "explode(cells) AS b")
        .groupBy(expr("a.period AS period"), expr("b.period AS other"))
        .agg(
            expr("sum(a.n / group_n * b.n) AS overlap"),
            expr("sum(a.n) AS n_rows"),
            expr("sum(a.total - a.n * group_mean) AS excess"),
        )
        .take(MAX_PERIODS**2 + 1)
    )
    diagonal = sorted(entry for entry in entries if entry.period == entry.other)
    if len(diagonal) > MAX_PERIODS or len(entries) > MAX_PERIODS**2:
        raise ValueError(f"{period_col} has more than {MAX_PERIODS} values")

    period_index = {entry.period: i for i, entry in enumerate(diagonal)}
    overlap = np.zeros((len(period_index), len(period_index)))
    for entry in entries:
        overlap[period_index[entry.period], period_index[entry.other]] = entry.overlap
    effects = _solve_period_effects(
        overlap, np.array([entry.excess for entry in diagonal])
    )
    period_type = df.schema[period_col].dataType.simpleString()
    return literal_table(
        df.sparkSession,
        [
            (entry.period, entry.n_rows, effects.get(i))
            for i, entry in enumerate(diagonal)
        ],
        f"{identifier(period_col)} {period_type}, n_rows bigint, effect double",
    )


def _solve_period_effects(overlap: np.ndarray, rhs: np.ndarray) -> dict[int, float]:
    """Solve for the effects of the periods connected to period 0, whose effect is fixed at 0."""
    is_connected = np.arange(len(rhs)) == 0
    for _ in rhs:
        is_connected |= overlap[is_connected].any(axis=0)
    free_indices = np.flatnonzero(is_connected)[1:]
    normal_matrix = np.diag(overlap.sum(axis=1)) - overlap
    solution = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return {0: 0.0, **dict(zip(free_indices.tolist(), solution.tolist()))}
