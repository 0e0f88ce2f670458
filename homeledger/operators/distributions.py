"""Distribution statistics for summary tables, histograms, density curves and box plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from homeledger.functions.statistics import rounded_percent
from homeledger.operators.quantiles import QUARTILES, quantiles, with_iqr_bounds
from homeledger.operators.selection import with_labels, melt, union_by_name
from homeledger.sources.literal_tables import literal_table
from homeledger.workspace import materialize

KEYS = ["dataset", "measure"]
IS_OUTLIER = "(value < lower_bound OR value > upper_bound)"

_PROBABILITIES = {
    "min_value": 0,
    "p1": 0.01,
    "p5": 0.05,
    **QUARTILES,
    "p95": 0.95,
    "p99": 0.99,
    "max_value": 1,
}

# The larger of Sturges' rule and the Freedman-Diaconis rule, with the latter capped at 2 * sqrt(n).
_AUTO_BIN_COUNT_SQL = """
    ceil(greatest(
        log2(n_values) + 1,
        least(2 * sqrt(n_values), try_divide(span * cbrt(n_values), 2 * (q3 - q1)))
    ))"""

# The Gaussian kernel underflows to zero in double precision this many bandwidths from its centre.
_KERNEL_CUTOFF = 39
_NEGLIGIBLE_DENSITY = 1e-30


@dataclass(frozen=True)
class Distributions:
    """Distribution statistics per dataset and measure. Create instances with :meth:`of`.

    Every result starts with the columns ``dataset`` and ``measure``. Missing values are ignored.

    Attributes:
        counts: The frequency table ``dataset, measure, value, n``.
        summary: Counts, mean and exact quantiles. It has one row per dataset and measure
            regardless of input size, so it is always safe to broadcast.
    """

    counts: DataFrame
    summary: DataFrame

    @classmethod
    def of(
        cls, tables: Mapping[str, DataFrame], measures: Sequence[str]
    ) -> Distributions:
        """Compute the distributions of ``measures`` in each of the named ``tables``.

        Each table is scanned once, eagerly. All statistics use the materialized frequency table.
        """
        long_dfs = [
            with_labels(melt(table, [], measures), dataset=name).selectExpr(
                "*", "1L AS n"
            )
            for name, table in tables.items()
        ]
        placeholder_df = literal_table(
            long_dfs[0].sparkSession,
            [(name, measure, None, 0) for name in tables for measure in measures],
            "dataset string NOT NULL, measure string NOT NULL, value double, n bigint NOT NULL",
        )
        union_df = union_by_name([*long_dfs, placeholder_df])
        counts = materialize(union_df.groupBy(*KEYS, "value").agg(expr("sum(n) AS n")))
        summary = quantiles(counts, KEYS, _PROBABILITIES, is_stored=True)
        return cls(counts, counts.sparkSession.createDataFrame(summary.toArrow()))

    def describe(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, quartiles and max."""
        stddev_df = self._moments().select(*KEYS, "std_value")
        return self.summary.join(broadcast(stddev_df), KEYS, "left").selectExpr(
            *KEYS,
            "n_values",
            "mean AS mean_value",
            "std_value",
            "min_value",
            "q1 AS p25",
            "median AS p50",
            "q3 AS p75",
            "max_value",
        )

    def percentiles(self) -> DataFrame:
        """Return the min, max and percentiles 1, 5, 25, 50, 75, 95 and 99."""
        return self.summary.select(*KEYS, *_PROBABILITIES).withColumnsRenamed(
            {"q1": "p25", "median": "p50", "q3": "p75"}
        )

    def signs(self) -> DataFrame:
        """Return the counts of negative and zero values, with the min and max."""
        return self.counts.groupBy(*KEYS).agg(
            expr("sum(IF(value < 0, n, 0)) AS n_negative"),
            expr("sum(IF(value = 0, n, 0)) AS n_zero"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )

    def fences(self, k: float = 1.5) -> DataFrame:
        """Return the quartiles and the outlier bounds ``q1 - k * iqr`` and ``q3 + k * iqr``."""
        return with_iqr_bounds(self.summary.select(*KEYS, *QUARTILES), k)

    def outlier_shares(self, k: float = 1.5) -> DataFrame:
        """Return the IQR bounds and the count and percentage of values strictly outside them.

        The percentage is over all rows, including those with a missing value.
        """
        return (
            self.counts.join(broadcast(self.fences(k)), KEYS, "left")
            .groupBy(*KEYS, "q1", "q3", "iqr", "lower_bound", "upper_bound")
            .agg(
                expr(f"sum(IF({IS_OUTLIER}, n, 0)) AS n_outliers"), expr("sum(n) AS n")
            )
            .withColumn("outlier_pct", rounded_percent("n_outliers", "n"))
            .drop("n")
        )

    def outlier_rows(self, df: DataFrame, k: float = 1.5) -> DataFrame:
        """Filter ``dataset, measure, value`` rows to outliers, labelled ``low`` or ``high``."""
        return (
            df.join(broadcast(self.fences(k)), KEYS)
            .filter(IS_OUTLIER)
            .selectExpr(*df.columns, "IF(value < lower_bound, 'low', 'high') AS side")
        )

    def box_plots(self, k: float = 1.5) -> DataFrame:
        """Return box plot statistics: quartiles, whiskers and the outlier count.

        Each whisker is the most extreme value within its IQR bound, and never ends inside the box.
        """
        return (
            self.counts.join(broadcast(self.fences(k)), KEYS, "left")
            .groupBy(*KEYS, *QUARTILES)
            .agg(
                expr("min(IF(value >= lower_bound, value, NULL)) AS lowest"),
                expr("max(IF(value <= upper_bound, value, NULL)) AS highest"),
                expr(f"sum(IF({IS_OUTLIER}, n, 0)) AS n_fliers"),
            )
            .selectExpr(
                *KEYS,
                "least(lowest, q1) AS whisker_lo",
                "q1",
                "median AS median_value",
                "q3",
                "greatest(highest, q3) AS whisker_hi",
                "n_fliers",
            )
        )

    def histograms(self, bins: int | None = None) -> DataFrame:
        """Return equal-width bins from the min to the max value, including empty bins.

        The bin count is derived from the data by default. A constant measure gets a single bin
        of width 1.
        """
        bin_params = (
            self.summary.filter("n_values > 0")
            .selectExpr("*", "max_value - min_value AS span")
            .selectExpr(
                *KEYS,
                "n_values AS n_all",
                "mean AS mean_value",
                "IF(span = 0, min_value - 0.5, min_value) AS origin",
                "IF(span = 0, 1, span) AS span",
                f"CAST(IF(span = 0, 1, {bins or _AUTO_BIN_COUNT_SQL}) AS INT) AS n_bins",
            )
        )
        bin_no_sql = (
            "CAST(least(n_bins, floor((value - origin) * n_bins / span) + 1) AS INT)"
        )
        bin_counts = (
            self.counts.join(broadcast(bin_params), KEYS)
            .groupBy(*KEYS, expr(f"{bin_no_sql} AS bin_no"))
            .agg(expr("sum(IF(value IS NULL, 0, n)) AS n"))
        )
        return (
            bin_params.selectExpr("*", "explode(sequence(1, n_bins)) AS bin_no")
            .join(bin_counts, [*KEYS, "bin_no"], "left")
            .selectExpr(
                *KEYS,
                "bin_no",
                "origin + (bin_no - 1) * span / n_bins AS bin_lo",
                "origin + bin_no * span / n_bins AS bin_hi",
                "coalesce(n, 0) AS n_values",
                "try_divide(n_values, n_all * (bin_hi - bin_lo)) AS density",
                "mean_value",
            )
        )

    def density_curves(self, n_points: int = 200) -> DataFrame:
        """Evaluate a Gaussian kernel density estimate (Scott's rule) on an evenly spaced grid.

        Each distinct value is exploded only to the grid points within the kernel cutoff, so the
        fan-out shrinks as the data grows. Measures with fewer than two distinct values are omitted.
        """
        n_steps = n_points - 1
        kde_params = (
            self._moments()
            .filter("min_value < max_value")
            .selectExpr(
                *KEYS,
                "n_values",
                "min_value",
                "max_value - min_value AS span",
                "std_value * pow(n_values, -0.2D) AS bandwidth",
            )
        )
        x_sql = f"(min_value + step * span / {n_steps})"
        start_sql, end_sql = (
            f"(value {sign} {_KERNEL_CUTOFF} * bandwidth - min_value) / span * {n_steps}"
            for sign in "-+"
        )
        support_sql = f"sequence(greatest(0, floor({start_sql})), least({n_steps}, ceil({end_sql})))"
        kernel_sums = (
            self.counts.join(broadcast(kde_params), KEYS)
            .selectExpr("*", f"explode(nvl2(value, {support_sql}, NULL)) AS step")
            .groupBy(*KEYS, "step")
            .agg(
                expr(
                    f"sum(n * exp(-pow(({x_sql} - value) / bandwidth, 2) / 2)) AS kernels"
                )
            )
        )
        density_sql = "try_divide(kernels, n_values * bandwidth * sqrt(2 * pi()))"
        return (
            kde_params.selectExpr("*", f"explode(sequence(0L, {n_steps})) AS step")
            .join(kernel_sums, [*KEYS, "step"], "left")
            .selectExpr(
                *KEYS,
                "CAST(step + 1 AS INT) AS point_no",
                f"{x_sql} AS x",
                f"IF({density_sql} >= {_NEGLIGIBLE_DENSITY}, {density_sql}, 0D) AS density",
            )
        )

    def _moments(self) -> DataFrame:
        """Return the count, min, max and sample standard deviation.

        Values are mean-centred before squaring for numerical stability.
        """
        count_sql = "sum(nvl2(value, n, 0))"
        means = self.summary.select(*KEYS, "mean")
        sum_squares_sql = (
            "IF(min(value) = max(value), 0D, sum(n * pow(value - mean, 2)))"
        )
        return (
            self.counts.join(broadcast(means), KEYS)
            .groupBy(*KEYS)
            .agg(
                expr(f"{count_sql} AS n_values"),
                expr("min(value) AS min_value"),
                expr("max(value) AS max_value"),
                expr(
                    f"sqrt(try_divide({sum_squares_sql}, {count_sql} - 1)) AS std_value"
                ),
            )
        )
