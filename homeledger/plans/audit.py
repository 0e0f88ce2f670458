"""Checking a landing area before anything is loaded from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homeledger.datasets import DATASETS
from homeledger.operators import extract_audit
from homeledger.operators.selection import union_by_name
from homeledger.plans.output import Output
from homeledger.sources.extracts import Extracts, read_extract_folder
from homeledger.workspace import materialize, run_concurrently

_AUDITS = (
    extract_audit.first_records,
    extract_audit.header_drift,
    extract_audit.inferred_types,
    extract_audit.coercion_losses,
    extract_audit.resent_records,
)


def audit_landing_area(
    spark: SparkSession, landing_dir: str, output_dir: str, snake_case: bool = False
) -> DataFrame:
    """Write a report for each audit of the raw files; return which files have what stages need."""
    output = Output(spark, output_dir)
    folders = [
        read_extract_folder(
            spark, f"{landing_dir}/{dataset.name}", snake_case=snake_case
        )
        for dataset in DATASETS
    ]
    extracts = Extracts(
        union_by_name(folder.files for folder in folders),
        sum(folder.n_files for folder in folders),
        materialize(union_by_name(folder.contents for folder in folders)),
    )

    def report(audit) -> None:
        output.report_table(audit.__name__, audit(extracts))

    run_concurrently(spark, *(partial(report, audit) for audit in _AUDITS))
    return extract_audit.required_columns(extracts)
