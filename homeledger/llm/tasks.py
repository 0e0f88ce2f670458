"""Helpers for applying Python functions to Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeledger.session import share_package_with_workers

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``function`` that yields columns in DDL ``schema`` order."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def run(batches):
        for columns in function(batch for batch in batches if batch.num_rows):
            yield from _table(columns, arrow_schema).to_batches()

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and run ``applyInArrow``. The caller must bound the group sizes."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda rows: _table(function(rows), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but cogroup two DataFrames and skip keys missing from either."""
    arrow_schema = _prepare_arrow_schema(left.sparkSession, schema)

    def run(left_rows, right_rows):
        if not (left_rows.num_rows and right_rows.num_rows):
            return arrow_schema.empty_table()
        return _table(function(left_rows, right_rows), arrow_schema)

    # Re-alias the columns to avoid ambiguous references when both sides share a source table.
    right = right.toDF(*right.columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def with_computed_columns(
    df: DataFrame, function: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``function`` to ``inputs`` as an Arrow UDF.

    Existing columns with the same names are replaced. Only ``inputs`` leave the JVM.
    """
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def run(*arrays: pa.Array) -> pa.Array:
        rows = _table(function(*arrays), arrow_schema).to_struct_array()
        # Python workers are reused and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()
        return rows.chunk(0) if rows.num_chunks == 1 else rows.combine_chunks()

    # Nondeterministic so the optimizer cannot inline the UDF into a later filter and run it twice.
    udf_result = arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()(
        *inputs
    )
    temp_column = unique_column_name(df, "computed")
    fields = {name: col(temp_column)[name] for name in arrow_schema.names}
    return df.withColumn(temp_column, udf_result).withColumns(fields).drop(temp_column)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_key_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_key_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches(
                [*pending, batch[:last_key_start]]
            ).combine_chunks()
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches none of the lowercased column names."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def _table(columns: Columns, schema: pa.Schema) -> pa.Table:
    arrays = [
        (
            column
            if isinstance(column, pa.Array | pa.ChunkedArray)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.Table.from_arrays(arrays, schema=schema)


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    share_package_with_workers(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
