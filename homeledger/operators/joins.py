"""Null-safe joins and joins that handle key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from homeledger.functions.sql_text import identifier
from homeledger.workspace import MaterializedTable, materialize, materialize_sized

MAX_BROADCAST_ROWS = 500_000
HOT_KEYS = 10_000
TILE_ROWS = 256

_SALT_COLUMN = "lookup salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    if not keys:
        raise ValueError("a join needs at least one key")
    key_aliases = {key: f"right_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(a)} <=> {identifier(b)}" for a, b in key_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def broadcast_if_small(side: MaterializedTable) -> DataFrame:
    """Hint a broadcast or sort-merge join based on the actual row count, not Spark's estimate."""
    return side.table.hint(
        "broadcast" if side.n_rows <= MAX_BROADCAST_ROWS else "merge"
    )


def semi_join(df: DataFrame, key_table: MaterializedTable) -> DataFrame:
    """Left-semi join ``df`` to ``key_table``, broadcasting it when small to avoid a shuffle."""
    return df.join(broadcast_if_small(key_table), key_table.table.columns, "left_semi")


def lookup(
    df: DataFrame,
    lookup_table: MaterializedTable,
    keys: Sequence[str],
    max_broadcast_rows: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Null-safe left-join ``df`` to a lookup table with at most one row per key.

    The table is broadcast if its row count is within the limit; lower ``max_broadcast_rows`` for
    wide rows. Otherwise both sides are shuffled and hot keys are salted. Hot key detection reads
    only the key columns of ``df``. Pass ``key_source`` to scan a cheaper DataFrame with the same
    keys instead.
    """
    if lookup_table.n_rows <= (max_broadcast_rows or MAX_BROADCAST_ROWS):
        return join_null_safe(df, broadcast(lookup_table.table), keys, "left")
    hot_keys_df = broadcast(
        materialize(_find_hot_keys(df if key_source is None else key_source, keys))
    )
    n_salts = coalesce(col(_SALT_COLUMN), lit(1))
    salted_df = join_null_safe(df, hot_keys_df, keys, "left").withColumn(
        _SALT_COLUMN, spark_partition_id() % n_salts
    )
    salted_lookup_df = join_null_safe(
        lookup_table.table, hot_keys_df, keys, "left"
    ).withColumn(_SALT_COLUMN, explode(sequence(lit(0), n_salts - 1)))
    return join_null_safe(
        salted_df, salted_lookup_df, [*keys, _SALT_COLUMN], "left"
    ).drop(_SALT_COLUMN)


def join_in_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, spreading the output of each hot key across tasks.

    Spark splits a join by input size, but a key's output can be far larger than its input. Each
    side of a key is therefore hashed into buckets of about ``TILE_ROWS`` rows, and each pair of
    left and right buckets is joined as a separate tile.
    """
    bucket_cols = ["left lot", "right lot"]
    tagged_dfs = [
        df.select(*keys, lit(i).alias(_SALT_COLUMN))
        for i, df in enumerate((left, right))
    ]
    bucket_counts = (
        ceil(count_if(col(_SALT_COLUMN) == i) / TILE_ROWS).alias(bucket_cols[i])
        for i in (0, 1)
    )
    tiled_keys = tagged_dfs[0].union(tagged_dfs[1]).groupBy(*keys).agg(*bucket_counts)
    tiled_keys = materialize_sized(
        tiled_keys.filter(col(bucket_cols[0]) * col(bucket_cols[1]) > 1)
    )
    if not tiled_keys.n_rows:
        return left.join(right, list(keys))
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        n_buckets, n_replicas = (
            coalesce(col(name), lit(1)) for name in (hash_col, replica_col)
        )
        return (
            lookup(df, tiled_keys, keys)
            .withColumn(
                hash_col, pmod(xxhash64(*map(identifier, df.columns)), n_buckets)
            )
            .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
            .repartition(n_partitions, *keys, *bucket_cols)
        )

    return (
        assign_tiles(left, *bucket_cols)
        .join(assign_tiles(right, *reversed(bucket_cols)), [*keys, *bucket_cols])
        .drop(*bucket_cols)
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that account for over ``1 / HOT_KEYS`` of all rows, with their salt counts.

    The result therefore always has fewer than ``HOT_KEYS`` rows.
    """
    counts = df.groupBy(*map(identifier, keys)).agg(count("*").alias(_SALT_COLUMN))
    row_fraction = col(_SALT_COLUMN) / counts.agg(F.sum(_SALT_COLUMN)).scalar()
    return counts.withColumn(
        _SALT_COLUMN, ceil(row_fraction * HOT_KEYS).cast("int")
    ).filter(col(_SALT_COLUMN) > 1)
