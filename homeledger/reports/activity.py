"""Market activity reports: inventory, sell-through, time to contract and office market share."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, last_day, least, lit, product

from homeledger.datasets import (
    COUNTY_COLUMN,
    FIRST_MONTH,
    LAST_MONTH,
    LISTING,
    MONTH_COLUMN,
    SOLD,
)
from homeledger.functions.dates import (
    month_from_index,
    month_label,
    month_index,
    date_to_month_index,
)
from homeledger.functions.statistics import percent
from homeledger.functions.text import normalize_name
from homeledger.operators.quantiles import frequency_table, quantiles
from homeledger.operators.ranking import top_per_group
from homeledger.operators.selection import drop_incomplete
from homeledger.sources.tables import read_typed

# Statuses of listings that left the market unsold.
OFF_MARKET_STATUSES = ("Expired", "Withdrawn", "Canceled")


def office_market_share(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` offices per county by transaction sides (seller and buyer)."""
    sides_sql = "stack(2, true, list_office_name, false, buyer_office_name) AS (is_seller, name)"
    offices = (
        drop_incomplete(read_typed(spark, data_dir, SOLD), [COUNTY_COLUMN])
        .selectExpr(COUNTY_COLUMN, "close_price", sides_sql)
        .filter("trim(name) != ''")
        .groupBy(COUNTY_COLUMN, normalize_name("name").alias("office"))
        .agg(
            expr("count(*) AS n_sides"),
            expr("count_if(is_seller) AS n_list_sides"),
            expr("sum(close_price) AS volume"),
        )
    )
    county_totals = offices.groupBy(COUNTY_COLUMN).agg(
        expr("sum(n_sides) AS county_sides")
    )
    return (
        top_per_group(
            offices, [COUNTY_COLUMN], [desc("n_sides"), "office"], k, "office_rank"
        )
        .join(county_totals, COUNTY_COLUMN)
        .withColumn("share_pct", percent("n_sides", "county_sides"))
        .select(
            COUNTY_COLUMN,
            "office_rank",
            "office",
            "n_sides",
            "n_list_sides",
            "volume",
            "share_pct",
        )
    )


def listing_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sell-through rate and time to close for each monthly cohort of new listings.

    Each key counts once. Its distinct close dates are collected into one array before the join,
    and the number of calendar days bounds that array's size.
    """
    listing_dates = (
        drop_incomplete(read_typed(spark, data_dir, LISTING), ["listing_key"])
        .groupBy("listing_key")
        .agg(expr("min(to_date(listing_contract_date)) AS listing_day"))
        .filter("listing_day IS NOT NULL")
    )
    close_dates = (
        drop_incomplete(read_typed(spark, data_dir, SOLD), ["listing_key"])
        .groupBy("listing_key")
        .agg(expr("collect_set(to_date(close_date)) AS close_days"))
    )
    first_close_sql = "array_min(filter(close_days, day -> day >= listing_day))"
    outcomes = listing_dates.join(close_dates, "listing_key", "left").select(
        month_label("listing_day").alias(MONTH_COLUMN),
        expr(f"datediff({first_close_sql}, listing_day) AS days_to_close"),
    )
    duration_counts = frequency_table(outcomes, [MONTH_COLUMN], "days_to_close")
    sold_in_90_days = duration_counts.groupBy(MONTH_COLUMN).agg(
        expr("sum(IF(value <= 90, n, 0)) AS n_sold_in_90_days")
    )
    return (
        quantiles(duration_counts, [MONTH_COLUMN])
        .join(sold_in_90_days, MONTH_COLUMN)
        .withColumn("sell_through_pct", percent("n_values", "n_rows"))
        .selectExpr(
            MONTH_COLUMN,
            "n_rows AS n_listings",
            "n_values AS n_sold",
            "n_sold_in_90_days",
            "sell_through_pct",
            "median AS median_days_to_close",
        )
    )


def month_end_inventory(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute month-end active listings, their mean age and months of supply per county."""
    # A listing is active at each month end from its start month up to, but excluding, its end month.
    # Pre-aggregate listings with the same month range before exploding the range into months.
    month_ranges = (
        _on_market_intervals(read_typed(spark, data_dir, LISTING))
        .withColumns(
            {
                "first": greatest(
                    month_index("start"), lit(date_to_month_index(first_month))
                ),
                "last": least(
                    month_index("end") - 1, lit(date_to_month_index(last_month))
                ),
            }
        )
        .filter("first <= last")
        .groupBy(COUNTY_COLUMN, "first", "last")
        .agg(expr("count(*) AS n"), expr("sum(unix_date(start)) AS start_days"))
    )
    inventory = (
        month_ranges.withColumn("month", expr("explode(sequence(first, last))"))
        .groupBy(COUNTY_COLUMN, "month")
        .agg(expr("sum(n) AS n_active"), expr("sum(start_days) AS start_days"))
    )
    monthly_sales = (
        read_typed(spark, data_dir, SOLD)
        .groupBy(COUNTY_COLUMN, month_index("close_date").alias("month"))
        .agg(expr("count(*) AS n_sales"))
    )
    return (
        inventory.join(monthly_sales, [COUNTY_COLUMN, "month"], "left")
        .withColumn("month_end", last_day(month_from_index("month")))
        .selectExpr(
            COUNTY_COLUMN,
            "month_end",
            "n_active",
            "(n_active * unix_date(month_end) - start_days) / n_active AS mean_age_days",
            "n_active / n_sales AS months_of_supply",
        )
    )


def _on_market_intervals(listings: DataFrame) -> DataFrame:
    """Return each listing's county, ``start`` and nullable ``end`` date from its latest extract."""
    off_market_date_sql = (
        f"IF(mls_status IN {OFF_MARKET_STATUSES}, contract_status_change_date, NULL)"
    )
    interval_sql = f"""struct(
        min({COUNTY_COLUMN}) AS {COUNTY_COLUMN},
        to_date(min(listing_contract_date)) AS start,
        to_date(min(least(purchase_contract_date, close_date, {off_market_date_sql}))) AS end)"""
    return (
        drop_incomplete(listings, ["listing_key", COUNTY_COLUMN])
        .groupBy("listing_key", "extract_month")
        .agg(expr(f"{interval_sql} AS spell"))
        .groupBy("listing_key")
        .agg(expr("max_by(spell, extract_month) AS spell"))
        .select("spell.*")
        .filter("start IS NOT NULL")
    )


def time_to_contract_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each county's listings not yet under contract, by days on market.

    This is the Kaplan-Meier estimate: listings without a contract are right-censored at their days
    on market. The window functions run over counts per whole day rather than individual listings.
    """
    # Deduplicate per key, preferring the latest extract, longest duration, a contract, then first county.
    preferred_state_sql = f"""min(struct(
        -unix_date(extract_month),
        -floor(days_on_market) AS negated_days,
        purchase_contract_date IS NULL AS is_open,
        {COUNTY_COLUMN}))"""
    duration_counts = (
        drop_incomplete(
            read_typed(spark, data_dir, LISTING), ["listing_key", COUNTY_COLUMN]
        )
        .filter("days_on_market >= 0")
        .groupBy("listing_key")
        .agg(expr(f"{preferred_state_sql} AS state"))
        .select("state.*")
        .groupBy(COUNTY_COLUMN, expr("-negated_days AS duration_days"))
        .agg(expr("count(*) AS n_ending"), expr("count_if(NOT is_open) AS n_contracts"))
    )
    county_window = Window.partitionBy(COUNTY_COLUMN)
    survival_rate = expr("(n_at_risk - n_contracts) / n_at_risk")
    return (
        duration_counts.withColumn(
            "n_at_risk",
            F.sum("n_ending").over(county_window.orderBy(desc("duration_days"))),
        )
        .filter("n_contracts > 0")
        .withColumn(
            "share_unsold",
            product(survival_rate).over(county_window.orderBy("duration_days")),
        )
        .select(
            COUNTY_COLUMN, "duration_days", "n_at_risk", "n_contracts", "share_unsold"
        )
    )
