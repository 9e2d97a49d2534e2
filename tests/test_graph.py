"""Compare components, distances and text similarity with brute force, using limits low enough to be reached."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from ledgerloom.operators import graph, similarity
from ledgerloom.operators.graph import connected_components, find_nearest_sources
from ledgerloom.storage.scratch import materialize
from tests.support import make_df, explain_plan, values


def distances_from(start, edges):
    dist = {start: 0}
    while frontier := {
        b: dist[a] + 1
        for edge in edges
        for a, b in (edge, edge[::-1])
        if a in dist and b not in dist
    }:
        dist.update(frontier)
    return dist


def test_connected_components_handles_graph_above_task_limit(spark):
    rng = random.Random(2)
    chain = list(pairwise(f"chain{i}" for i in range(300)))
    star = [("hub", f"spoke{i}") for i in range(200)]
    edges = (
        chain
        + star
        + [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(90)]
        + [("x", "x")]
    )
    rng.shuffle(edges)
    actual = values(
        connected_components(make_df(spark, "a string, b string", edges), 60),
        "node",
        "component",
    )
    assert {node for node, _ in actual} == {node for edge in edges for node in edge}
    for label in {label for _, label in actual}:
        assert [node for node, component in actual if component == label] == sorted(
            distances_from(label, edges)
        )


def test_in_task_and_join_based_distances_match_brute_force(spark):
    def make_ring_with_tail(prefix, num_chords):
        nodes = [f"{prefix}{i}" for i in range(8)]
        return [
            *pairwise([*nodes, nodes[0]]),
            (nodes[2], f"{prefix}tail"),
            *[(nodes[1], nodes[3])] * num_chords,
        ]

    edges = (
        make_ring_with_tail("small", 1)
        + make_ring_with_tail("large", 20)
        + [("far", "away")]
    )
    sources = ["small0", "small4", "large0", "large4", "alone"]
    nearest_df = find_nearest_sources(
        make_df(spark, "a string, b string", edges),
        make_df(spark, "node string", zip(sources)),
        20,
    )
    candidates = sorted(
        (hops, source, node)
        for source in sources
        for node, hops in distances_from(source, edges).items()
    )
    expected = {
        node: (node, hops, source) for hops, source, node in reversed(candidates)
    }
    assert values(nearest_df, "node", "hops", "source") == sorted(expected.values())


def test_hub_adjacency_list_is_split_without_losing_neighbours(spark):
    spokes = [f"spoke{i:02}" for i in range(60)]
    with patch.object(graph, "_NEIGHBOURS_PER_ROW", 10):
        adjacency_df = graph._build_adjacency_lists(
            make_df(spark, "a string, b string", [("hub", spoke) for spoke in spokes])
        )
    hub_chunks = [
        row.neighbours for row in adjacency_df.filter("node = 'hub'").collect()
    ]
    assert sorted(sum(hub_chunks, [])) == spokes and max(map(len, hub_chunks)) <= 20
    assert values(adjacency_df.filter("neighbours = array('hub')"), "node") == spokes


def test_signature_shuffle_excludes_text_and_ngrams(spark, large_inputs):
    ngrams_df = make_df(
        spark,
        "number long, text string, holders long, grams array<long>",
        [(0, "ABCDEF", 1, [1, 2, 3, 4])],
    )
    plan = explain_plan(
        similarity._find_similar_texts(materialize(ngrams_df, "sets"), Fraction(4, 5))
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(signature", plan
    )
    assert len(shuffle_inputs) == 2 and not re.search(
        "text|grams", " ".join(shuffle_inputs)
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(9, 10)])
def test_similar_pairs_match_brute_force(spark, threshold):
    rng = random.Random(4)
    texts = [
        "AAAA",
        "AAA",
        "ABAB",
        "BABA",
        "AB",
        "AB",
        None,
        *["SAME NAME \U0001d538"] * 12,
        *["SAME NAME \U0001d538S"] * 7,
    ]
    for length in [*range(3, 30), *range(45, 70), 400]:
        original = "".join(rng.choices("ABCDEFGHIJ ", k=length))
        pos = rng.randrange(length)
        texts += [
            original,
            original + "S",
            original[: -length // 6],
            f"{original[:pos]}Z{original[pos + 1 :]}",
        ]
    texts += [
        "\U0001d538 LETTER BEYOND THE BASIC PLANE",
        "\U0001d538\U0001d539 LETTER BEYOND THE BASIC PLANE",
    ]
    ngrams = {
        text_id: {text[i : i + 3] for i in range(len(text) - 2)}
        for text_id, text in enumerate(texts)
        if text
    }
    jaccard_scores = {
        (a, b): Fraction(len(ngrams[a] & ngrams[b]), len(ngrams[a] | ngrams[b]) or 1)
        for a, b in combinations(ngrams, 2)
    }
    with patch.object(similarity, "_BLOCK_SIZE", 5):
        pairs_df = similarity.find_similar_pairs(
            make_df(spark, "id int, text string", enumerate(texts)), threshold
        )
    assert values(pairs_df, "id_a", "id_b", "similarity") == [
        (*pair, float(score))
        for pair, score in jaccard_scores.items()
        if score >= threshold
    ]
