"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous stage. All but the last preserve the ``documents``
schema: ``doc_id, text, lang, source, n_chars``, plus any extra input columns.
Duplicate rows are reduced to one, and an empty input produces an empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, when

from homeledger.llm.bpe import Vocabulary
from homeledger.llm.jaccard import drop_near_duplicates
from homeledger.llm.language import LanguageModel
from homeledger.llm.packing import split_into_pieces, pack_pieces
from homeledger.llm.passages import remove_repeated_passages
from homeledger.llm.pii import resolve_corpus_secret, replace_personal_data
from homeledger.plans.output import Output
from homeledger.sources.filesystem import FileSystem, escape_glob
from homeledger.sources.sinks import write_parquet
from homeledger.sources.tables import read_table
from homeledger.workspace import scratch_folder, scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    The model is fitted on the labelled input rows. A null ``lang`` is filled with the prediction.
    """
    predictions_df = LanguageModel.fit(docs).predict(_alias_passthrough_columns(docs))
    accepted_df = predictions_df.filter("NOT rejected").withColumn(
        "lang", coalesce("lang", "lang_pred")
    )
    return _restore_columns(docs, accepted_df)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and drop documents left blank.

    Documents with nothing removed pass through unchanged, even if their text is null or empty.
    """
    stripped_df = remove_repeated_passages(
        _alias_passthrough_columns(docs).drop("n_chars"), whole_characters=True
    )
    is_unchanged = size("removed_spans") == 0
    text = when(is_unchanged, col("text")).otherwise(col("kept").cast("string"))
    filtered_df = stripped_df.withColumn("text", text).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    return _restore_columns(docs, _recompute_char_count(filtered_df))


def replace_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are preserved, and null texts stay null."""
    return _restore_columns(
        docs,
        _recompute_char_count(
            replace_personal_data(
                _alias_passthrough_columns(docs), resolve_corpus_secret(docs)
            )
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ``tokens``, assigned sequence and offset.

    Null text is treated as empty, and only texts longer than a sequence are split. Duplicate rows
    are packed separately, and other columns are ignored. ``assemble_sequences`` joins the pieces.
    """
    pieces_df = split_into_pieces(docs, Vocabulary.load())
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("tokens")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", replace_private_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output.

    With ``output_dir``, each output is saved there under the stage's name, and a rerun resumes
    after the last completed stage; use a new directory for new documents. Outputs before
    ``personal_data`` still contain PII. Without ``output_dir``, only the final table is retained.
    """
    output = Output.at(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark):
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            retain_output = output_dir or stage_number == len(STAGES)
            path = output.path(name) if retain_output else scratch_folder(spark, name)
            docs = _load_or_build_table(
                spark, path, partial(stage, spark, docs, sf_dir)
            )
    return docs


def _load_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, first writing it with ``build`` if ``_SUCCESS`` is missing."""
    if not FileSystem(spark, path).exists(f"{path}/_SUCCESS"):
        with scratch_tables(spark):
            write_parquet(build(), path)
    return spark.read.parquet(escape_glob(path))


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias the columns that no stage reads, so that stage outputs cannot overwrite them."""
    input_columns = ("doc_id", "text", "lang", "n_chars")
    return docs.toDF(
        *(
            c if c in input_columns else f"carried_{i}"
            for i, c in enumerate(docs.columns)
        )
    )


def _restore_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from ``result_df``, undoing the passthrough aliases."""
    return result_df.select(_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
