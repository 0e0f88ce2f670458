"""End-to-end pipeline from monthly CSV extracts and a rate file to the analysis-ready table."""

import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homeledger.datasets import DATASETS, Dataset
from homeledger.errors import check_required_columns, check_row_count
from homeledger.operators.cleaning import clean
from homeledger.operators.flags import REGIONAL_FLAGS, Flag
from homeledger.operators.pruning import drop_sparse_columns
from homeledger.operators.selection import residential
from homeledger.plans.clean import save_cleaned
from homeledger.plans.enrich import report_coverage, with_rates
from homeledger.plans.ingest import stack_extracts
from homeledger.plans.output import Output
from homeledger.sources.extracts import (
    Extracts,
    list_extracts,
    read_extract_files,
    read_extract_folder,
)
from homeledger.sources.filesystem import FileSystem, escape_glob
from homeledger.sources.literal_tables import literal_table
from homeledger.sources.rates import stored_monthly_rates
from homeledger.sources.sinks import read_export, write_parquet
from homeledger.workspace import (
    MaterializedTable,
    materialize_sized,
    run_concurrently,
    scratch_tables,
)

logger = logging.getLogger(__name__)

STAGES = ("stacked", "residential", "pruned", "enriched", "cleaned")

_SHAPE_FILE = "_shape.json"


def _require_month_date(extracts: Extracts, dataset: Dataset) -> None:
    """Check the headers for the month date column, to fail fast before reading all records."""
    check_required_columns(dataset.name, [dataset.month_date], extracts.column_names())


def build_analysis_table(
    spark: SparkSession,
    extract_dir: str,
    rate_file: str,
    output_dir: str,
    dataset: Dataset,
    flags: Sequence[Flag] = REGIONAL_FLAGS,
    snake_case: bool = False,
) -> DataFrame:
    """Build the ``cleaned`` CSV export from a directory of extracts and read it back."""
    output = Output(spark, output_dir)
    with scratch_tables(spark):
        extracts = read_extract_folder(spark, extract_dir, snake_case=snake_case)
        _require_month_date(extracts, dataset)
        (residential_df, n_residential), rates_df = run_concurrently(
            spark,
            partial(
                stack_extracts,
                extracts,
                output,
                materialize_sized,
                residential_only=True,
            ),
            partial(stored_monthly_rates, spark, rate_file),
        )
        enriched_df = with_rates(residential_df, rates_df, dataset)
        cleaned, _ = run_concurrently(
            spark,
            partial(clean, enriched_df.drop("source_file"), dataset, flags),
            partial(report_coverage, enriched_df, dataset, output),
        )
        check_row_count("enrichment", n_residential, cleaned.census.n_rows)
        save_cleaned(cleaned, output)
    return read_export(spark, output.path("cleaned"), cleaned.table.schema)


def run_stages(
    spark: SparkSession,
    landing_dir: str,
    rate_file: str,
    output_dir: str,
    stop_after: str = STAGES[-1],
    flags: Sequence[Flag] = REGIONAL_FLAGS,
    snake_case: bool = False,
    date_layouts: Sequence[str] = (),
) -> DataFrame:
    """Run the stages for both datasets, writing each to ``<output_dir>/<dataset>/<stage>``.

    Reruns skip stages that already completed with the same inputs. Returns
    ``dataset, stage, n_rows, n_columns`` for every stage up to and including ``stop_after``.
    """
    stages = STAGES[: STAGES.index(stop_after) + 1]

    def run_dataset(dataset: Dataset) -> list[tuple]:
        output = Output(spark, output_dir).within(dataset.name)
        extract_dir = f"{landing_dir}/{dataset.name}"
        return _StageRunner(
            dataset, extract_dir, rate_file, output, flags, snake_case
        ).finish(stages)

    datasets = [
        replace(dataset, date_layouts=tuple(date_layouts)) for dataset in DATASETS
    ]
    with scratch_tables(spark):
        sold, listing = run_concurrently(
            spark, *(partial(run_dataset, dataset) for dataset in datasets)
        )
    return literal_table(
        spark,
        sold + listing,
        "dataset string, stage string, n_rows bigint, n_columns int",
    )


class _StageRunner:
    """Run the stages for one dataset, each reading the previous stage's saved output.

    A stage is complete once its directory contains a success marker. The marker is written last and
    its name includes a hash of the inputs, so partial or stale output is never treated as complete.
    """

    def __init__(
        self,
        dataset: Dataset,
        extract_dir: str,
        rate_file: str,
        output: Output,
        flags: Sequence[Flag],
        snake_case: bool,
    ):
        self._spark = output.spark
        self._dataset = dataset
        self._rate_file = rate_file
        self._output = output
        self._flags = flags
        self._snake_case = snake_case
        self._extract_files = list_extracts(self._spark, extract_dir)
        self._storage = FileSystem(self._spark, output.folder)

    def finish(self, stages: Sequence[str]) -> list[tuple]:
        """Run any incomplete ``stages`` and return the row and column counts of every stage."""
        rate_files = FileSystem(self._spark, self._rate_file).children(self._rate_file)
        # Map each stage to its function and its dependencies other than the previous stage.
        stage_specs = {
            "stacked": (self._stack, [self._extract_files, self._snake_case]),
            "residential": (self._filter, []),
            "pruned": (self._prune, self._dataset.core_columns),
            "enriched": (self._enrich, [rate_files, self._dataset.date_layouts]),
            "cleaned": (self._clean, self._flags),
        }
        input_hash = hashlib.sha256()
        for stage in stages:
            run_stage, stage_inputs = stage_specs[stage]
            input_hash.update(json.dumps(stage_inputs).encode())
            marker_path = self._output.path(
                f"{stage}/_FINISHED_{input_hash.hexdigest()}"
            )
            if self._storage.exists(marker_path):
                logger.info(
                    "%s: stage %s is already finished", self._dataset.name, stage
                )
                continue
            df, n_rows = run_stage()
            shape = {
                "n_rows": n_rows,
                "n_columns": len(set(df.columns) - {"source_file"}),
            }
            self._storage.write_line(
                self._output.path(f"{stage}/{_SHAPE_FILE}"), json.dumps(shape)
            )
            self._storage.write_line(marker_path, "")
        return [
            (self._dataset.name, stage, *self._shape(stage).values())
            for stage in stages
        ]

    def _stack(self) -> MaterializedTable:
        extracts = read_extract_files(
            self._spark, self._extract_files, self._snake_case
        )
        _require_month_date(extracts, self._dataset)
        return stack_extracts(
            extracts, self._output, partial(self._output.store, "stacked")
        )

    def _filter(self) -> MaterializedTable:
        return self._output.store(
            "residential", residential(self._saved("stacked").table)
        )

    def _prune(self) -> MaterializedTable:
        residential_df, n_rows = self._saved("residential")
        pruned_df = drop_sparse_columns(
            residential_df, spare=self._dataset.core_columns
        )
        dropped_cols = [
            name for name in residential_df.columns if name not in pruned_df.columns
        ]
        self._output.report_figures("pruning", {"dropped_columns": dropped_cols})
        return self._save("pruned", pruned_df, n_rows)

    def _enrich(self) -> MaterializedTable:
        pruned_df, n_rows = self._saved("pruned")
        rates_df = stored_monthly_rates(self._spark, self._rate_file)
        saved = self._save(
            "enriched", with_rates(pruned_df, rates_df, self._dataset), n_rows
        )
        report_coverage(saved.table, self._dataset, self._output)
        return saved

    def _clean(self) -> MaterializedTable:
        cleaned = clean(self._saved("enriched").table, self._dataset, self._flags)
        return MaterializedTable(
            cleaned.table, save_cleaned(cleaned, self._output, write_parquet)
        )

    def _save(self, stage: str, df: DataFrame, expected_rows: int) -> MaterializedTable:
        saved = self._output.store(stage, df)
        check_row_count(
            f"{self._dataset.name} stage {stage}", expected_rows, saved.n_rows
        )
        return saved

    def _saved(self, stage: str) -> MaterializedTable:
        df = self._spark.read.parquet(escape_glob(self._output.path(stage)))
        return MaterializedTable(df, self._shape(stage)["n_rows"])

    def _shape(self, stage: str) -> dict[str, int]:
        return json.loads(
            self._storage.first_line(self._output.path(f"{stage}/{_SHAPE_FILE}"))
        )
