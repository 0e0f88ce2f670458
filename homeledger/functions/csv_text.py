"""Column expressions that parse raw text in the CSV dialect of the extracts.

Fields are comma-separated. Double-quoted fields may contain line breaks and escape inner quotes
by doubling them. Backslashes, and quotes inside an unquoted field, are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from homeledger.functions.sql_text import literal

# Null markers written by spreadsheet and dataframe tools.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Bit flags for a line's quote-state transitions. At the start of a record, it may open a quoted
# field. Inside one, it may stay in a quoted field or close the record; otherwise it is malformed.
OPENS, STAYS_OPEN, CLOSES = 1, 2, 4

# All quantifiers are possessive, so matching never backtracks and needs no stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,\r\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_RECORD_OR_LINE_PATTERN = (
    rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?(?=\n|\z)|[^\n]*+)\n?"
)
_LINE_PATTERNS = {
    OPENS: rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z',
    STAYS_OPEN: rf'\A{_QUOTED_CONTENT_PATTERN}(?:",(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN})?+\z',
    CLOSES: rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z',
}


def _null_if_missing_sql(text: str) -> str:
    return f"IF({text} IN ({', '.join(map(literal, MISSING_MARKERS))}), NULL, {text})"


def _split_raw_fields_sql(text: str) -> str:
    return rf"""
        CASE WHEN NOT (contains({text}, '"') OR contains({text}, '\n') OR contains({text}, '\r'))
             THEN split({text}, ',')
             WHEN {text} RLIKE {literal(_VALID_RECORD_PATTERN)}
             THEN regexp_extract_all(',' || {text}, {literal(f",({_FIELD_PATTERN})")})
        END"""


def _unquote_sql(field: str) -> str:
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped}, {field})"""


def null_if_missing(text: str) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return expr(_null_if_missing_sql(text))


def split_raw_fields(text: str) -> Column:
    """Split a record into an array of raw fields, or return null if its quoting is malformed."""
    return expr(_split_raw_fields_sql(text))


def parse_fields(fields: str) -> Column:
    """Unquote the output of :func:`split_raw_fields` and convert missing values to null."""
    markers = ", ".join(
        literal(f"{q}{marker}{q}") for marker in MISSING_MARKERS for q in ("", '"')
    )
    return expr(
        f"transform({fields}, f -> IF(f IN ({markers}), NULL, {_unquote_sql('f')}))"
    )


def parse_record(text: str) -> Column:
    """Parse a record into an array of nullable fields, or return null if quoting is malformed."""
    return parse_fields(_split_raw_fields_sql(text))


def parse_header(text: str) -> Column:
    """Parse a header into column names, stripping the BOM; empty for a blank or malformed line."""
    without_bom = rf"nullif(regexp_replace({text}, '^\uFEFF', ''), '')"
    names = f"transform({_split_raw_fields_sql(without_bom)}, f -> {_unquote_sql('f')})"
    return expr(f"coalesce({names}, array())")


def to_snake_case_names(names: str) -> Column:
    """Convert an array of names to snake case: ``MLSAreaMajor`` becomes ``mls_area_major``."""
    word_boundary = literal(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|[ .]+")
    return expr(
        f"transform({names}, name -> lower(regexp_replace(name, {word_boundary}, '_')))"
    )


def suffix_duplicate_names(names: str) -> Column:
    """Suffix duplicate names in an array: the second ``x`` becomes ``x_1``, the third ``x_2``."""
    prior_count = f"size(filter(slice({names}, 1, place), earlier -> earlier = name))"
    is_first = f"array_position({names}, name) = place + 1"
    return expr(
        f"transform({names}, (name, place) -> IF({is_first}, name, name || '_' || {prior_count}))"
    )


def quote_state_flags(line: str) -> Column:
    """Return a bitmask of the ``OPENS``, ``STAYS_OPEN`` and ``CLOSES`` flags for a line."""
    flag_exprs = (
        f"IF({line} RLIKE {literal(pattern)}, {flag}, 0)"
        for flag, pattern in _LINE_PATTERNS.items()
    )
    return expr(
        f"""tinyint(IF(contains({line}, '"'), {" + ".join(flag_exprs)}, {STAYS_OPEN}))"""
    )


def split_records(text: str) -> Column:
    """Split file contents into records, using one line per record where quoting is malformed."""
    return expr(f"regexp_extract_all({text}, {literal(_RECORD_OR_LINE_PATTERN)})")
