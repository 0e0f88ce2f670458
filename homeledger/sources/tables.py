"""Readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.datasets import Dataset
from homeledger.operators.coercion import coerce_known_columns
from homeledger.operators.selection import residential


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without any transformation."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_residential(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the residential rows of a fact table without type coercion."""
    return residential(read_table(spark, data_dir, dataset.name))


def read_typed(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the residential rows of a fact table, with dates and numbers parsed and no NaN values.

    Column pruning ensures that Spark reads and parses only the columns used downstream.
    """
    return coerce_known_columns(read_residential(spark, data_dir, dataset))
