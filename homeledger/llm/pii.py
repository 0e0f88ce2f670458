"""PII pseudonymization with surrogates that are consistent and unique across a corpus."""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from homeledger.functions.sql_text import identifier
from homeledger.llm.entities import PREFILTER_PATTERNS, find_mentions
from homeledger.llm.surrogates import propose_surrogate, match_original_format
from homeledger.llm.tasks import Columns, unique_column_name, with_computed_columns
from homeledger.llm.texts import sanitize_text
from homeledger.operators.joins import lookup
from homeledger.workspace import (
    MaterializedTable,
    materialize,
    materialize_sized,
    materialize_and_clean_up,
)

SECRET_CONFIG_KEY = "spark.homeledger.surrogate.secret"
MAX_ATTEMPTS = 64

_MENTIONS_TYPE = "array<struct<start: long, end: long, kind: string, value: string>>"
_REPLACED_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def replace_personal_data(
    docs: DataFrame, secret: bytes, text: str = "text"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add or overwrite the ``replaced`` column.

    Names, street, email and IP addresses, phone, card, account and social security numbers, and
    credentials are replaced with values of the same kind, gender, script and format. An entity maps
    to the same surrogate in every mention and document. Surrogates are unique per entity and never
    equal a real value detected in the corpus. ``replaced`` lists each surrogate's ``kind, start,
    end``, as character offsets into the new text. Intermediate tables containing real values are
    deleted before this function returns.

    Texts with no detected PII, including null and empty ones, are unchanged and never shuffled.
    Duplicate rows are preserved and rewritten identically. Empty input gives empty output.
    """
    mentions_col = unique_column_name(docs, "mentions")
    row_id_col = unique_column_name(docs, "number")
    scanned_df = with_computed_columns(
        docs, _find_mentions, f"{mentions_col} {_MENTIONS_TYPE}", sanitize_text(text)
    )

    def rewrite_pii_rows() -> DataFrame:
        pii_df = scanned_df.filter(size(mentions_col) > 0)
        pii_df = materialize(
            pii_df.withColumn(row_id_col, monotonically_increasing_id())
        )
        mentions_df = pii_df.select(row_id_col, inline(mentions_col))
        edit_struct = struct("start", "end", "kind", "surrogate")
        edits_df = (
            lookup(
                mentions_df, assign_surrogates(mentions_df, secret), ["kind", "value"]
            )
            .groupBy(row_id_col)
            .agg(sort_array(collect_list(edit_struct)).alias(mentions_col))
        )
        return with_computed_columns(
            pii_df.drop(mentions_col).join(edits_df.hint("shuffle_hash"), row_id_col),
            _apply_edits,
            f"{identifier(text)} string, replaced {_REPLACED_SPANS_TYPE}",
            sanitize_text(text),
            col(mentions_col),
        ).drop(row_id_col, mentions_col)

    unchanged_df = scanned_df.filter(size(mentions_col) == 0).drop(mentions_col)
    unchanged_df = unchanged_df.withColumn(
        "replaced", array().cast(_REPLACED_SPANS_TYPE)
    )
    return unchanged_df.union(
        materialize_and_clean_up(docs.sparkSession, rewrite_pii_rows).table
    )


def resolve_corpus_secret(docs: DataFrame, text: str = "text") -> bytes:
    """Return the session's ``SECRET_CONFIG_KEY`` value, or a digest of all original texts if unset.

    The digest makes runs reproducible without a stored key, and computing it requires the entire
    original corpus. Configure a secret to keep surrogates stable as the corpus changes.
    """
    if secret := docs.sparkSession.conf.get(SECRET_CONFIG_KEY, None):
        return secret.encode()
    hashes = (
        xxhash64(lit(seed), identifier(text)).cast("decimal(38)") for seed in range(4)
    )
    return ",".join(map(str, docs.agg(*map(F.sum, hashes)).first())).encode()


def assign_surrogates(entities_df: DataFrame, secret: bytes) -> MaterializedTable:
    """Return ``kind, value, surrogate`` for each distinct ``kind, value`` in ``entities_df``.

    Each round generates a candidate for every pending entity. A candidate is rejected if it is a
    real value or is already assigned. When candidates collide, the smallest ``kind, value`` gets
    the surrogate. Unassigned entities are retried in the next round.
    """
    pending_df, n_entities = materialize_sized(
        entities_df.select("kind", "value").distinct()
    )
    reserved_df = pending_df.select(col("value").alias("surrogate"))
    assigned_df, n_assigned = None, 0
    for attempt in range(MAX_ATTEMPTS):
        propose = partial(_propose_surrogates, secret=secret, attempt=attempt)
        candidates_df = with_computed_columns(
            pending_df, propose, "surrogate string", col("kind"), col("value")
        )
        accepted_df, n_accepted = materialize_sized(
            candidates_df.unionByName(reserved_df, allowMissingColumns=True)
            .groupBy("surrogate")
            .agg(
                expr("min(struct(kind, value)) AS claim"),
                expr("any(kind IS NULL) AS taken"),
            )
            .filter("NOT taken")
            .select("claim.*", "surrogate")
        )
        assigned_df = (
            accepted_df if assigned_df is None else assigned_df.union(accepted_df)
        )
        n_assigned += n_accepted
        if n_assigned == n_entities:
            return MaterializedTable(assigned_df, n_entities)
        reserved_df = reserved_df.union(accepted_df.select("surrogate"))
        pending_df = materialize(
            pending_df.join(accepted_df, ["kind", "value"], "left_anti")
        )
    raise RuntimeError(
        f"no free surrogate is left for {n_entities - n_assigned} entities"
    )


def _find_mentions(texts: pa.Array) -> Columns:
    """Find PII mentions, using a vectorized prefilter so Python only scans candidate texts."""
    prefilter_hits = np.stack(
        [
            pc.match_substring_regex(texts, pattern)
            for pattern in PREFILTER_PATTERNS.values()
        ],
        axis=1,
    )
    mentions = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(prefilter_hits.any(axis=1)):
        mentions[row] = find_mentions(
            texts[row].as_py(), set(compress(PREFILTER_PATTERNS, prefilter_hits[row]))
        )
    return [mentions]


def _propose_surrogates(
    kinds: pa.Array, values: pa.Array, secret: bytes, attempt: int
) -> Columns:
    entities = zip(kinds.to_pylist(), values.to_pylist(), strict=True)
    return [
        [propose_surrogate(secret, kind, value, attempt) for kind, value in entities]
    ]


def _apply_edits(texts: pa.Array, edit_lists: pa.Array) -> Columns:
    new_texts, span_lists = [], []
    for text, edits in zip(texts.to_pylist(), edit_lists.to_pylist(), strict=True):
        parts, spans, n_read, n_written = [], [], 0, 0
        for start, end, kind, surrogate in map(dict.values, edits):
            parts += text[n_read:start], match_original_format(
                text[start:end], kind, surrogate
            )
            n_read = end
            n_written = n_written + len(parts[-2]) + len(parts[-1])
            spans.append((kind, n_written - len(parts[-1]), n_written))
        new_texts.append("".join(parts) + text[n_read:])
        span_lists.append(spans)
    return new_texts, span_lists
