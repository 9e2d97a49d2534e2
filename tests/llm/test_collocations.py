"""Tests for collocation mining against a brute-force reference, and for the count transducers."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.collocations import CollocationMiner
from ledgerloom.llm.transducers import CountTransducer, Paths
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import values

phrases = st.lists(
    st.lists(
        st.sampled_from([b"a", b"ab", b"b", b"\x00", b"\xff"]), min_size=1, max_size=3
    ).map(tuple)
)


def brute_force(rows, miner):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(miner.max_words + 1):
                starts = range(min(len(words), len(words) - size + 1))
                counts["und" if lang is None else lang].update(
                    tuple(words[i : i + size]) for i in starts
                )
    for lang, freq in counts.items():
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= miner.min_count
        }
        absorbed = {
            ngram[start:stop]
            for ngram in candidates
            for start in range(len(ngram))
            for stop in range(start, len(ngram) + bool(start))
            if 100 * freq[ngram] >= miner.absorbed_percent * freq[ngram[start:stop]]
        }
        scored = []
        for words in candidates - absorbed:
            splits = [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (2_000_000 * freq[words] // (a + b), k, a, b) for k, a, b in splits
            )
            scored.append(
                (" ".join(words), freq[words], *split_counts, freq[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row)
            for rank, row in enumerate(scored[: miner.per_language], 1)
        )


def mine_collocations(spark, rows, miner):
    result_df = miner.mine(with_clashing_columns(documents(spark, rows)))
    return values(result_df, *result_df.columns)


def build_paths(ngrams):
    return Paths.from_lists(pa.array(ngrams, pa.list_(pa.binary())), 3)


def build_transducer(ngrams):
    return CountTransducer.of(build_paths(ngrams), np.ones(len(ngrams), np.int64))


@pytest.fixture(scope="module")
def rows():
    gen = TextGenerator(11)
    fragments = [
        "New York",
        "new\tyork City hall",
        "ha ha ha ha ha",
        "É é",
        "a\x01 a",
        ".",
        ",x",
        "\r",
        "\x0c",
        "of the",
    ]
    texts = [
        " ".join(gen.choices(fragments + list("abcdefg"), k=60)) for _ in range(150)
    ]
    base_rows = [
        (i, text, gen.choice(["en", "en", "fr", "", "und", None]))
        for i, text in enumerate(texts)
    ]
    return [
        *base_rows,
        *base_rows[:9],
        *((*row, "en") for row in make_edge_case_rows()),
        (1, "too rare", "de"),
    ]


def test_collocations_match_brute_force(spark, rows):
    miner = CollocationMiner(min_count=4, per_language=300)
    assert mine_collocations(spark, rows, miner) == sorted(brute_force(rows, miner))


def test_multi_round_range_partitioning_matches_brute_force(spark, rows, large_inputs):
    miner = CollocationMiner(max_words=5, min_count=3, absorbed_percent=60)
    assert mine_collocations(
        spark, rows, replace(miner, task_bytes=20_000, fan_out=4)
    ) == sorted(brute_force(rows, miner))


def test_count_thresholds_are_inclusive(spark):
    texts = (
        ["A b c"] * 32
        + ["a b"] * 8
        + ["b c"] * 9
        + ["p q"] * 30
        + ["x y"] * 29
        + ["x. y"]
    )
    assert mine_collocations(
        spark, [(1, text, "en") for text in texts], CollocationMiner()
    ) == [
        ("en", 1, "p q", 30, 30, 30, 250, 1_000_000),
        ("en", 2, "b c", 41, 49, 41, 250, 911_111),
        ("en", 3, "a b c", 32, 40, 41, 250, 790_123),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"]])
def test_corpus_without_words_returns_no_rows(spark, texts):
    assert (
        mine_collocations(
            spark, [(1, text, None) for text in texts], CollocationMiner(min_count=1)
        )
        == []
    )


@given(phrases, phrases, phrases)
@settings(deadline=None)
def test_compose_with_union_sums_counts(first, second, queries):
    deserialized = [
        CountTransducer.from_bytes(build_transducer(ngrams).to_bytes())
        for ngrams in (first, second)
    ]
    actual = build_transducer(queries).compose(CountTransducer.union(deserialized))
    assert actual.tolist() == [
        (first + second).count(phrase) for phrase in sorted(set(queries))
    ]


@given(phrases, phrases)
@settings(deadline=None)
def test_split_preserves_frequent_prefix_counts_for_any_bounds(ngrams, bounds):
    actual = Counter()
    for _, partition in build_transducer(ngrams).split(build_paths(sorted(bounds))):
        for paths, counts in partition.heavy_prefixes(3):
            actual.update(dict(zip(map(tuple, paths.to_lists().to_pylist()), counts)))
    expected = Counter(
        phrase[:size] for phrase in ngrams for size in range(1, len(phrase) + 1)
    )
    assert {pair for pair in actual.items() if pair[1] >= 3} == {
        pair for pair in expected.items() if pair[1] >= 3
    }


def test_sorts_paths_over_large_alphabet():
    labels = np.random.default_rng(0).choice([1, 7, 99_999], (6, 500)).astype(np.int32)
    paths = Paths(pa.array([b""] * 100_000), labels)
    assert paths[paths.order()].labels.T.tolist() == sorted(labels.T.tolist())
