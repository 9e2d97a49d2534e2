"""Test substring deduplication against a brute-force index of all token windows."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.arrays import mix64
from ledgerloom.llm.substring_dedup import compute_anchors, remove_repeated_passages
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, values


def brute_force(rows, window):
    def iter_ngrams(tokens):
        return enumerate(zip(*(tokens[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in iter_ngrams(words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            start
            for start, ngram in iter_ngrams(tokens)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduped_text = " ".join(
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_removed": len(removed_positions),
            "text": deduped_text,
        }


def symbol_lists(**size_bounds):
    return st.lists(st.integers(1, 4), **size_bounds)


@given(symbol_lists(min_size=50, max_size=50), symbol_lists(), symbol_lists())
@settings(deadline=None, max_examples=300)
def test_anchor_is_independent_of_surrounding_tokens(window, prefix, suffix):
    def get_anchors(tokens):
        return compute_anchors(mix64(np.array(tokens, np.uint64)), 50)

    assert get_anchors(prefix + window + suffix)[len(prefix)] == get_anchors(window)[0]


def test_overlapping_windows_share_anchors():
    assert (
        len(set(compute_anchors(mix64(np.arange(20_000, dtype=np.uint64)), 50)))
        < 20_000 / 7
    )


@pytest.mark.parametrize("window", [50, 7])
def test_passage_removal_matches_brute_force(spark, large_inputs, window):
    text_gen = TextGenerator(window)
    passages = [text_gen.words(count) for count in (49, 50, 51, 300)]
    passages += [["la"] * 120, ["la", "di"] * 70, text_gen.choices("ab", k=200)]
    passages += [["x" * 70 + "1"] * 60, ["x" * 70 + "2"] * 60]
    rows = []
    for doc_id in text_gen.sample(range(-50, 500), 150):
        parts = [
            text_gen.edited(text_gen.choice(passages), text_gen.choice([0, 0, 1, 4]))
            for _ in range(text_gen.randint(1, 3))
        ]
        tokens = [
            token
            for part in parts
            for token in part + text_gen.words(text_gen.randint(0, 30))
        ]
        rows.append((doc_id, text_gen.choice([" ", "\n", " \t"]).join(tokens)))
    rows += [*make_edge_case_rows(), (9100, rows[0][1]), (9100, rows[1][1])]
    deduped_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), window
    )
    assert_same_rows(deduped_df, brute_force(rows, window))


def test_detects_duplicates_across_chunk_boundaries_in_long_text(spark):
    tokens = [f"w{i}" for i in range(300_000)]
    rows = [
        (9, " ".join(tokens)),
        (1, " ".join(tokens[131_050:131_100])),
        (2, " ".join(tokens[-50:])),
    ]
    assert values(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "n_removed"
    ) == [(1, 0), (2, 0), (9, 100)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
