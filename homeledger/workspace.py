"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from homeledger.sources.filesystem import FileSystem, escape_glob
from homeledger.sources.sinks import Counts, write_parquet

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


class MaterializedTable(NamedTuple):
    """A materialized DataFrame and its exact row count."""

    table: DataFrame
    n_rows: int


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="homeledger-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _local_temp_dir().name
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    app_id = spark.conf.get("spark.app.id")
    return f"{shared_folder(spark)}/homeledger-{app_id}/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, deleted when the enclosing :func:`scratch_tables` (if any) exits."""
    folder = new_folder(spark, purpose)
    if (folders := _scratch_folders.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables written inside the block."""
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            FileSystem(spark, folder).remove(folder)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> MaterializedTable:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = scratch_folder(spark, "table")
    with scratch_tables(spark):
        return materialize_sized(build(), path)


def materialize_counted(
    df: DataFrame, path: str | None = None, **count_where: str
) -> tuple[DataFrame, Counts]:
    """Materialize ``df``, counting all rows (``n_rows``) and those matching each SQL condition."""
    spark = df.sparkSession
    path = path or scratch_folder(spark, "table")
    counts = write_parquet(df, path, count_where)
    return spark.read.schema(df.schema).parquet(escape_glob(path)), counts


def materialize_sized(df: DataFrame, path: str | None = None) -> MaterializedTable:
    """Materialize ``df``, truncating its lineage and counting its rows in the same pass."""
    table, counts = materialize_counted(df, path)
    return MaterializedTable(table, counts["n_rows"])


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that downstream steps can reuse it without recomputation."""
    return materialize_sized(df).table


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
