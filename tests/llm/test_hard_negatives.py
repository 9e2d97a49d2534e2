"""Tests for hard negative mining against a full scan, and for early termination of the threshold search."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from ledgerloom.llm.hard_negatives import HardNegativeMiner, SortedLists, ScoreWindows
from tests.support import make_df, values

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"
IS_ANCHOR = "vec_id % 5 = 0"


def brute_force(rows, miner):
    valid = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            row = label, [math.floor(x * miner.scale) for x in embedding]
            valid[vec_id] = min(row, valid.get(vec_id, row))
    for anchor, (anchor_label, anchor_vec) in valid.items():
        scored = [
            (sum(x * y for x, y in zip(anchor_vec, vec)), other, label)
            for other, (label, vec) in valid.items()
        ]
        scored = sorted(
            (row for row in scored if row[1] != anchor and anchor % 5 == 0),
            key=lambda r: (-r[0], r[1]),
        )
        for positive_score, positive, _ in [
            row for row in scored if row[2] == anchor_label
        ][: miner.positives]:
            low, high = (
                miner.low_percent * positive_score,
                miner.high_percent * positive_score,
            )
            hard_negatives = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            for rank, (score, negative, _) in enumerate(
                hard_negatives[: miner.negatives], 1
            ):
                yield anchor, positive, rank, negative, positive_score, score


def mine_triples(spark, rows, miner):
    clashing_cols = (
        "vector",
        "score",
        "rank",
        "shard",
        "block",
        "windows",
        "is_anchor",
    )
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        dict.fromkeys(clashing_cols, lit("mine"))
    )
    triples = miner.mine(embeddings.repartition(3), expr(IS_ANCHOR))
    return values(triples, *triples.columns)


@pytest.mark.parametrize(
    "miner",
    [
        HardNegativeMiner(),
        HardNegativeMiner(scale=2, task_values=150),
        HardNegativeMiner(
            positives=2, negatives=7, low_percent=0, high_percent=100, scale=2**27
        ),
    ],
    ids=["usual", "ties in many tiles", "beyond doubles"],
)
def test_triples_match_brute_force(spark, miner):
    rng = random.Random(3)
    rows = [
        (vec_id, [rng.gauss(0, 1) for _ in range(4)], rng.choice("aabc"))
        for vec_id in range(-20, 200)
    ]
    rows += [(vec_id, rows[20][1], rng.choice("ab")) for vec_id in range(200, 310)]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0],
        [1.0] * 6,
        [1.0, None],
        [math.nan] * 4,
        [math.inf, 1.0],
        [-math.inf],
    ]
    rows += [(400 + 5 * i, embedding, "a") for i, embedding in enumerate(edge_cases)]
    rows += [
        (500, [1.0] * 4, None),
        (None, [1.0] * 4, "a"),
        (505, [1.0] * 4, "alone"),
        rows[25],
        (10, [2.0] * 4, "b"),
    ]
    expected = sorted(brute_force(rows, miner))
    assert len(expected) > 300
    assert mine_triples(spark, rows, miner) == expected


def test_score_window_bounds_are_inclusive(spark):
    negatives = [
        (vec_id, [score], "other")
        for vec_id, score in ((1, 96.0), (2, 95.0), (3, 50.0), (4, 49.0))
    ]
    actual = mine_triples(
        spark,
        [(0, [1.0], "same"), (6, [100.0], "same"), *negatives],
        HardNegativeMiner(scale=1),
    )
    assert actual == [(0, 6, 1, 2, 100, 95), (0, 6, 2, 3, 100, 50)]


def test_empty_input_returns_no_triples(spark):
    assert mine_triples(spark, [], HardNegativeMiner()) == []


def run_search(vectors, anchor, k):
    fetched = []

    def record_and_accept(anchors, rows):
        fetched.extend(rows)
        return np.ones((len(anchors), len(rows)), bool)

    window = ScoreWindows(np.array([0]), np.array([-(10**9)]), np.array([10**9]))
    return (
        SortedLists(vectors)
        .search(np.array([anchor]), window, k, record_and_accept)
        .row.tolist(),
        fetched,
    )


def test_threshold_prunes_most_rows_in_low_dimensions():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).astype(np.int64)
    anchor = [30, -20, 10]
    top_k, fetched = run_search(vectors, anchor, 5)
    assert top_k == np.argsort(-vectors @ anchor, kind="stable")[:5].tolist()
    assert len(set(fetched)) == len(fetched) < len(vectors) / 10


def test_search_continues_when_threshold_equals_kth_score():
    assert run_search(np.full((100, 2), 7), [1, 1], 2)[0] == [0, 1]


def test_raises_when_scores_may_overflow():
    with pytest.raises(OverflowError):
        run_search(np.full((2, 2), 2**40), [2**40, 1], 1)
