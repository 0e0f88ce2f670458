"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from homeledger.llm.bpe import Vocabulary
from homeledger.llm.inner_products import top_inner_products
from homeledger.llm.jaccard import find_similarity_groups
from homeledger.llm.language import LanguageModel
from homeledger.llm.neighbours import GraphIndex
from homeledger.llm.packing import split_into_pieces, pack_pieces
from homeledger.llm.passages import remove_repeated_passages
from homeledger.llm.pii import resolve_corpus_secret, replace_personal_data
from homeledger.llm.tokens import round_trip
from homeledger.llm.toxicity import Lexicon, SeverityModel, grade_by_intensity
from homeledger.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from homeledger.operators.joins import lookup
from homeledger.sources.tables import read_table
from homeledger.workspace import materialize, materialize_sized, scratch_tables

URL_RULES = (
    Rule.parse(ALLOW, "org/"),
    Rule.parse(BLOCK, "example.org/es/"),
    Rule.parse(BLOCK, "example.org/en/1"),
    Rule.parse(ALLOW, "com/fr/"),
    Rule.parse(BLOCK, "com/de/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    predictions_df = LanguageModel.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip(docs, Vocabulary.load(tokenizer)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similarity links."""
    return find_similarity_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate-passage statistics and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by cosine for each ID divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten integer inner products for each row whose ID is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of its surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, resolve_corpus_secret(docs)).selectExpr(
        "doc_id", "text", "bigint(size(replaced)) AS n_replaced", "replaced"
    )


def toxicity_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity (0 to 3), training without the 20% holdout set.

    The labels are binary, so toxic documents are graded by intensity.
    A document with multiple labels counts as toxic if any label is positive.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", _is_held_out())
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    with scratch_tables(spark):
        labels = materialize_sized(
            labels.groupBy("doc_id").agg(F.max("toxic").alias("grade"))
        )
        train_df = materialize(
            lookup(docs, labels, ["doc_id"]).filter("grade IS NOT NULL")
        )
        lexicon = Lexicon.learn(train_df)
        model = SeverityModel.fit(grade_by_intensity(train_df, lexicon), lexicon)
    return model.score(docs).selectExpr(
        "doc_id",
        "held_out",
        "severity",
        "grade",
        "toxic_probability",
        "grade > 0 AS toxic",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces_df = split_into_pieces(
        read_table(spark, data_dir, "documents"), Vocabulary.load(tokenizer)
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    )


def _is_held_out() -> Column:
    """Flag a 20% holdout set using a checksum of ``doc_id``. The result is null for a null ID."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
