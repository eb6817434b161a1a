"""Test chain resolution, connected components and near matching against brute-force implementations."""

import random
from itertools import combinations

import pytest

from civitally.operators.graph import connected_components, resolve_chains
from civitally.operators.near_match import find_one_edit_pairs
from tests.frames import assert_rows, frame


def test_resolve_chains_handles_long_chains_stars_and_cycles(either_spark):
    chain = {node: node - 1 for node in range(1, 150)} | {0: None}
    star = dict.fromkeys(range(200, 400), 149)
    cycles = {500: 500, 501: 502, 502: 503, 503: 504, 504: 501, 505: 501}
    links = chain | star | cycles | {600: -1, 601: 600}

    def follow_chain(node):
        for hops in range(len(links)):
            if links[node] not in links:
                return hops, f"v{node}"
            node = links[node]
        return None, None

    links_df = frame(
        either_spark,
        "node int, next int, value string",
        *((a, b, f"v{a}") for a, b in links.items()),
    )
    assert_rows(
        resolve_chains(links_df), [(node, *follow_chain(node)) for node in links]
    )


def test_connected_components_handles_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(200, 300)),
        (700, 700),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows(connected_components(frame(spark, "a int, b int", *edges)), expected)


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("prefix", ["", "a long shared beginning " * 20])
def test_find_one_edit_pairs_matches_brute_force(spark, prefix):
    rng = random.Random(5)
    texts = {
        (rng.randrange(2), prefix + "".join(rng.choices("abé😀", k=rng.randint(1, 4))))
        for _ in range(150)
    }
    spellings = [(spelling_id, *text) for spelling_id, text in enumerate(sorted(texts))]
    expected = [
        (a[0], b[0])
        for a, b in combinations(spellings, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]
    assert_rows(
        find_one_edit_pairs(
            frame(spark, "spelling_id int, block int, text string", *spellings)
        ),
        expected,
    )
