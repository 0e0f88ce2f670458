"""All URLs here are synthetic test data."""

import random

import pytest

from homeledger.llm.queries import URL_RULES
from homeledger.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, apply_url_rules
from tests.helpers import rows

CASES = {
    "https://A.Example.ORG/en/123?x#y": (
        "a.example.org",
        "/en/123",
        "example.org/en/1",
        BLOCK,
    ),
    "https://example.org/es/": ("example.org", "/es/", "example.org/es/", BLOCK),
    "https://example.org/es": ("example.org", "/es", "org/", ALLOW),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
    "https://example.org?to=/es/": ("example.org", "", None, ALLOW),
    "https://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
    "x://É.com/de/\n://y.org/": ("É.com", "/de/\n://y.org/", "com/de/", BLOCK),
    "://" + "a." * 10**5 + "com/fr/": ("a." * 10**5 + "com", "/fr/", "com/fr/", ALLOW),
    "example.com/de/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_parses_urls_and_applies_rules(documents):
    pages = documents([*CASES, *CASES], extra=["HOST", "verdict", "computed"])
    result = apply_url_rules(pages, URL_RULES, url="text")
    actual = result.select("host", "path", "rule", "verdict", "computed").collect()
    assert list(map(tuple, actual)) == [(*case, "mine") for case in CASES.values()] * 2


def test_trie_lookup_matches_brute_force():
    rng = random.Random(1)

    def random_host_and_path():
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))
        return ".".join(labels), "".join(
            ["/", *rng.choices("xy/", k=5)][: rng.randint(0, 6)]
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *random_host_and_path()) for _ in range(150)
    ]
    trie = RuleTrie(rules)
    for host, path in (random_host_and_path() for _ in range(3000)):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        assert trie.longest_match(host, path) == max(
            matches, key=lambda r: r.precedence, default=None
        )


def test_ties_prefer_longer_host_then_block_rule():
    rules = [Rule.parse(BLOCK, "org/ab"), Rule.parse(ALLOW, "X.org/")]
    assert RuleTrie(rules).longest_match("x.org", "/abc").verdict == ALLOW
    rules.insert(0, Rule.parse(BLOCK, "x.org/"))
    assert RuleTrie(rules).longest_match("x.org", "/abc").verdict == BLOCK


def test_broadcast_trie_size_is_bounded():
    with pytest.raises(ValueError, match="more than 10 trie nodes"):
        RuleTrie(URL_RULES, max_nodes=10)


def test_handles_empty_rules_and_empty_input(documents):
    result = apply_url_rules(
        documents(["http://a.org/"]), [], url="text", default=BLOCK
    )
    assert rows(result, "rule", "verdict") == [(None, BLOCK)]
    assert apply_url_rules(documents([]), URL_RULES, url="text").collect() == []
