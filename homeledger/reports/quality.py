"""Data quality reports for residential rows: flags, office scorecards and coordinate repair."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from homeledger.datasets import COORDINATE_COLUMNS, DATASETS, LISTING, Dataset
from homeledger.functions.geo import REGION_BOUNDS
from homeledger.functions.statistics import percent
from homeledger.functions.text import normalize_name, postal_area
from homeledger.operators import flags
from homeledger.operators.cleaning import SHAPE_AUDIT_COLUMNS, clean
from homeledger.operators.joins import lookup
from homeledger.operators.quantiles import group_medians
from homeledger.operators.ranking import top_per_group
from homeledger.operators.selection import union_datasets
from homeledger.sources.literal_tables import literal_table
from homeledger.sources.tables import read_residential, read_typed
from homeledger.workspace import materialize_sized, run_concurrently


def two_tier_coordinate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each row's coordinates, distinguishing out-of-state from globally invalid values."""
    points = union_datasets(
        lambda dataset: read_typed(spark, data_dir, dataset).select(
            "listing_key", *COORDINATE_COLUMNS
        )
    )
    return flags.add_flags(points, flags.TWO_TIER_COORDINATE_FLAGS)


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each flag, under both coordinate rule sets."""
    return union_datasets(
        lambda dataset: flags.flag_counts(
            read_typed(spark, data_dir, dataset), flags.RULE_SETS
        )
    )


def flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each combination of flags, including rows with none."""
    row_flags = union_datasets(
        lambda d: flags.add_flags(read_typed(spark, data_dir, d)).selectExpr(
            *flags.FLAG_NAMES
        )
    )
    return (
        row_flags.groupBy(*row_flags.columns)
        .agg(expr("count(*) AS n_rows"))
        .withColumn("raised", flags.active_flag_names())
        .selectExpr(
            "dataset",
            "array_join(raised, ',') AS flags",
            "size(raised) AS n_flags",
            "n_rows",
        )
        .withColumn("pct", percent("n_rows", "sum(n_rows) OVER (PARTITION BY dataset)"))
    )


def cleaning_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's shape before and after cleaning, and the columns dropped."""

    def audit_dataset(dataset: Dataset) -> tuple:
        cleaned = clean(read_residential(spark, data_dir, dataset), dataset)
        return (dataset.name, *cleaned.shape_audit(cleaned.table.count()).values())

    rows = run_concurrently(
        spark, *(partial(audit_dataset, dataset) for dataset in DATASETS)
    )
    return literal_table(spark, rows, f"dataset string, {SHAPE_AUDIT_COLUMNS}")


def office_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each listing office's rows have numeric, date or coordinate flags."""
    return (
        flags.add_flags(read_typed(spark, data_dir, LISTING))
        .groupBy(normalize_name("list_office_name").alias("office"))
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count_if({flags.any_flag_sql(flags.NUMERIC_FLAGS)}) AS n_numeric"),
            expr(f"count_if({flags.any_flag_sql(flags.DATE_FLAGS)}) AS n_date"),
            expr(
                f"count_if({flags.any_flag_sql(flags.REGIONAL_COORDINATE_FLAGS)}) AS n_geographic"
            ),
            percent(f"count_if({flags.any_flag_sql()})", "count(*)").alias(
                "flagged_pct"
            ),
        )
    )


def flagged_row_review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a random sample of listing keys per dataset and flag, for manual review.

    Keys are deduplicated and ordered by a seeded hash, so the sample is independent of row order
    and every key is equally likely to be selected, however many rows it has.
    """

    def get_flagged_keys(dataset: Dataset) -> DataFrame:
        with_flags = flags.add_flags(read_typed(spark, data_dir, dataset))
        return with_flags.select(
            explode(flags.active_flag_names()).alias("flag"), "listing_key"
        )

    group_keys = ["dataset", "flag"]
    candidates = (
        union_datasets(get_flagged_keys).filter("listing_key IS NOT NULL").distinct()
    )
    sample_order = [
        expr(f"xxhash64({seed}, dataset, flag, listing_key)"),
        "listing_key",
    ]
    candidate_counts = candidates.groupBy(*group_keys).agg(
        expr("count(*) AS n_candidates")
    )
    return (
        top_per_group(candidates, group_keys, sample_order, size, "draw_no")
        .join(candidate_counts, group_keys)
        .select(*group_keys, "draw_no", "n_candidates", "listing_key")
    )


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose replacements for listing coordinates that are missing or outside the region.

    Repairs are tried in order: negate the longitude, swap latitude and longitude, then impute the
    median coordinates of the valid listings in the same postal code.
    """
    points = read_typed(spark, data_dir, LISTING).select(
        "listing_key", *COORDINATE_COLUMNS, postal_area().alias("postal_area")
    )
    postal_medians = group_medians(
        points.filter(f"{REGION_BOUNDS.contains()} AND postal_area IS NOT NULL"),
        ["postal_area"],
        {"centre_latitude": "latitude", "centre_longitude": "longitude"},
    )
    repair_sql = f"""
        CASE WHEN {REGION_BOUNDS.contains("latitude", "-longitude")}
             THEN struct('sign' AS repair, latitude AS new_latitude, -longitude AS new_longitude)
             WHEN {REGION_BOUNDS.contains("longitude", "latitude")}
             THEN struct('swap' AS repair, longitude AS new_latitude, latitude AS new_longitude)
             ELSE struct(nvl2(centre_latitude, 'postal_median', 'none') AS repair,
                         centre_latitude AS new_latitude, centre_longitude AS new_longitude)
        END"""
    invalid_points = points.filter(f"{REGION_BOUNDS.contains()} IS NOT TRUE")
    return (
        lookup(invalid_points, materialize_sized(postal_medians), ["postal_area"])
        .withColumn("proposal", expr(repair_sql))
        .select("listing_key", *COORDINATE_COLUMNS, "proposal.*")
    )
