import random
from fractions import Fraction

import numpy as np
import pytest

from homeledger.llm.jaccard import drop_near_duplicates, find_similarity_groups
from homeledger.llm.voronoi import (
    ANY_SIDE,
    LEFT,
    RIGHT,
    JaccardSpace,
    label_connected_components,
)
from tests.helpers import rows
from tests.llm import brute_force

SPACE = JaccardSpace(Fraction(4, 5))


def _make_near_duplicate_groups(
    rng, n_groups: int, group_size: int, drift: bool
) -> list[list[int]]:
    """Generate word lists by mutating each group's base list, or the previous list if ``drift``."""
    word_lists = []
    for _ in range(n_groups):
        base_words = rng.choices(range(10**6), k=60)
        for _ in range(group_size):
            words = list(base_words)
            for _ in range(rng.randint(0, 8)):
                words[rng.randrange(60)] = rng.randrange(10**6)
            word_lists.append(words)
            base_words = words if drift else base_words
    return word_lists


def _to_texts(word_lists) -> list[str]:
    return [" ".join(map(str, words)) for words in word_lists]


@pytest.mark.parametrize("drift", [False, True])
@pytest.mark.parametrize("two_sided", [False, True])
def test_recursive_region_join_matches_brute_force(drift, two_sided):
    rng = random.Random(1)
    sets = [set(words) for words in _make_near_duplicate_groups(rng, 8, 40, drift)]
    sides = np.array(
        [rng.choice([LEFT, RIGHT]) if two_sided else ANY_SIDE for _ in sets]
    )
    expected = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for a in sets] for b in sets]
    )
    expected &= sides[:, None] != sides if two_sided else ~np.eye(len(sets), dtype=bool)
    region = (
        [np.array(sorted(s), np.uint64) for s in sets],
        sides,
        np.arange(320) * 7919 % 320,
    )
    assert (SPACE.join(*region) == expected).all()
    adjacency = JaccardSpace(SPACE.threshold, every_link=False).join(*region)
    assert (
        label_connected_components(adjacency) == label_connected_components(expected)
    ).all()


def test_pivots_prune_candidate_pairs_for_separate_clusters():
    sets = [
        np.unique(words).astype(np.uint64)
        for words in _make_near_duplicate_groups(random.Random(2), 5, 60, 0)
    ]
    pivots = SPACE.pivots(sets[::19])
    partitions = SPACE.split(sets, np.full(300, ANY_SIDE), np.arange(300), pivots)
    assert len(pivots) == 5
    assert sum(partition.n_pairs for partition in partitions) < 5 * (60 * 59 // 2)


@pytest.mark.parametrize("count_links", [True, False])
def test_oversized_regions_do_not_drop_or_duplicate_links(documents, count_links):
    rng = random.Random(3)
    texts = _to_texts(
        _make_near_duplicate_groups(rng, 1, 90, drift=True)
        + _make_near_duplicate_groups(rng, 1, 70, drift=False)
    )
    texts += texts[:5] * 3
    result = find_similarity_groups(
        documents(texts), n_words=1, count_links=count_links, max_region_members=40
    )
    expected = brute_force.similarity_groups(texts, n_words=1)
    assert rows(result) == [row[: 3 + count_links] for row in expected]


def test_edge_case_texts_threshold_ties_and_boilerplate_match_brute_force(documents):
    words = [f"w{n}" for n in range(120_000)]
    texts = [
        None,
        "",
        " \t\n",
        "",
        "Two words",
        "two\x0bWORDS ",
        "two words more",
        "É",
        "é",
    ]
    texts += ["a\xa0b", "a b", "go " * 9, "go " * 5, "go " * 4]
    texts += [" ".join(words[:n]) for n in (8, 9, 103, 128, 120_000, 100_000)]
    texts += [
        f"own{n} words{n} " + "one line that all of them have" for n in range(1100)
    ]
    docs = documents(texts, extra=["node", "first", "component_id", "owner", "region"])
    assert rows(find_similarity_groups(docs)) == brute_force.similarity_groups(texts)


def test_null_and_duplicate_keys(documents):
    docs = documents(
        ["a", "a", "b", "b", "c", "d", None], ids=[None, 7, 3, 3, 3, None, 9]
    )
    assert rows(find_similarity_groups(docs), "doc_id", "component_id", "n_links") == [
        *[(None, None, 0), (None, 7, 1)],
        *[(3, 3, 0), (3, 3, 1), (3, 3, 1)],
        *[(7, 7, 1), (9, 9, 0)],
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    texts = ["copy", "COPY", "twice", "twice", "alone", "no key", "no key", None, None]
    docs = documents(
        texts, ids=[5, 4, 1, 1, 1, None, None, 8, 8], extra=["name", "count"]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (None, "no key"),
        (1, "alone"),
        (1, "twice"),
        (4, "COPY"),
        (8, None),
        (8, None),
    ]
    assert rows(deduplicated) == [(*row, "mine", "mine") for row in expected]


def test_empty_input_returns_no_groups(documents):
    assert find_similarity_groups(documents([])).collect() == []
