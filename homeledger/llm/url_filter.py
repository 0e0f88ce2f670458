"""Allow or block URLs by longest-match lookup in a broadcast trie of rules."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
)

from homeledger.functions.sql_text import identifier
from homeledger.llm.tasks import Columns, with_computed_columns

ALLOW, BLOCK = "allow", "block"
# A trie of this size takes about 300 MB in each Python worker.
MAX_TRIE_NODES = 1_500_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Edge label from a host node to its path subtree. A host label can never contain it.
_PATH_ROOT_LABEL = "/"


class Rule(NamedTuple):
    """An allow or block rule for ``host`` and its subdomains, with ``path`` matched as a prefix."""

    verdict: str
    host: str
    path: str = ""

    @classmethod
    def parse(cls, verdict: str, pattern: str) -> "Rule":
        """The rule for a pattern such as ``example.org/es/``, or a bare host for all its URLs."""
        host, slash, path = pattern.partition("/")
        return cls(verdict, host.translate(_ASCII_LOWER), slash + path)

    @property
    def pattern(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prefers the longer pattern, then the longer host, then block over allow."""
        return len(self.pattern), len(self.host), self.verdict == BLOCK


class RuleTrie:
    """A trie of rules, keyed by host labels in reverse order and then by path segments.

    Nodes are integer ids, so the trie is two flat dictionaries regardless of depth. Exceeding
    ``max_nodes`` raises :class:`ValueError`, which bounds the broadcast size.
    """

    def __init__(self, rules: Iterable[Rule], max_nodes: int = MAX_TRIE_NODES):
        self._children: dict[tuple[int, str], int] = {}
        self._rules: dict[int, Rule] = {}
        last_segment_lengths = set()
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
                raise ValueError(
                    f"a rule needs a host and the verdict allow or block: {rule}"
                )
            node, segments = 0, rule.path.split("/")
            for label in [*reversed(rule.host.split(".")), _PATH_ROOT_LABEL, *segments]:
                node = self._children.setdefault((node, label), len(self._children) + 1)
            if len(self._children) > max_nodes:
                raise ValueError(f"the rules need more than {max_nodes} trie nodes")
            self._rules[node] = max(
                rule, self._rules.get(node, rule), key=lambda r: r.precedence
            )
            last_segment_lengths.add(len(segments[-1]))
        self._ending_lengths = sorted(last_segment_lengths)

    def longest_match(self, host: str, path: str) -> Rule | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        matches, node = [], 0
        for label in reversed(host.split(".")):
            if (node := self._children.get((node, label))) is None:
                break
            if (path_root := self._children.get((node, _PATH_ROOT_LABEL))) is not None:
                matches.extend(self._path_matches(path_root, path))
        return max(matches, key=lambda rule: rule.precedence, default=None)

    def _path_matches(self, node: int, path: str) -> Iterator[Rule]:
        """Yield rules matching ``path``. A rule may end mid-segment, so prefixes are tried too."""
        for segment in path.split("/"):
            for length in self._ending_lengths:
                if length > len(segment):
                    break
                if rule := self._rules.get(
                    self._children.get((node, segment[:length]))
                ):
                    yield rule
            if (node := self._children.get((node, segment))) is None:
                return


def extract_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the host (ASCII-lowercased) and the path that follow the first ``://``.

    The query and fragment are excluded. Both columns are empty if the URL is null or has no
    ``://``.
    """
    url = coalesce(make_valid_utf8(url.cast("string")), lit(""))
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }


def apply_url_rules(
    pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rule`` is the pattern of the best matching rule; see :attr:`Rule.precedence` for tie-breaking.
    If no rule matches, as with a null, empty or malformed URL, ``rule`` is null and the verdict is
    ``default``. Rows are evaluated independently without a shuffle, so duplicates are preserved and
    empty input gives empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be allow or block, not {default}")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def match_rules(hosts: pa.Array, paths: pa.Array) -> Columns:
        matches = list(
            map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        )
        return (
            [rule.pattern if rule else None for rule in matches],
            [rule.verdict if rule else default for rule in matches],
        )

    parsed = pages.withColumns(extract_host_and_path(col(identifier(url))))
    return with_computed_columns(
        parsed, match_rules, "rule string, verdict string", col("host"), col("path")
    )
