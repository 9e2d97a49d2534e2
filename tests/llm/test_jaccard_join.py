"""Tests for near-duplicate classes and link counts against a brute-force all-pairs comparison."""

from contextlib import contextmanager
from itertools import combinations

import pytest

from ledgerloom.llm.jaccard_join import JaccardJoin, similarity_posteriors
from ledgerloom.llm.tiles import Tiling
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    shingle_set,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, values


def brute_force(rows, threshold=0.8):
    shingles = {
        i: shingle_set(words(text)) or {tuple(words(text))}
        for i, (doc_id, text) in enumerate(rows)
        if doc_id is not None and words(text)
    }
    link_counts = [0] * len(rows)
    classes = [{i} for i in range(len(rows))]
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = (
                classes[left] | classes[right]
                if classes[left] is not classes[right]
                else ()
            )
            for i in merged:
                classes[i] = merged
    for (doc_id, _), count, members in zip(rows, link_counts, classes):
        yield {
            "doc_id": doc_id,
            "class_id": min(rows[i][0] for i in members),
            "n_links": count,
        }


def make_corpus():
    """Build a large cluster near the threshold, small ones, a long chain, duplicates, short texts and an exact tie."""
    gen = TextGenerator(9)
    large_cluster_base = gen.words(150)
    chain = gen.words(400)
    tie = gen.words(14)
    texts = [gen.edited(large_cluster_base, gen.randint(0, 3)) for _ in range(150)]
    for _ in range(30):
        base = gen.words(gen.choice([20, 100, 5000]))
        texts += [
            gen.edited(base, gen.choice([0, 1, len(base) // 40])) for _ in range(3)
        ]
    texts += [chain[start : start + 100] for start in range(0, 300, 8)] + [
        tie,
        tie[:12],
        tie[:4],
        tie[:4],
        tie[:3],
    ]
    ids = gen.sample(range(-100, 1000), len(texts))
    return [
        (doc_id, gen.choice(" \n").join(tokens)) for doc_id, tokens in zip(ids, texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(block_sets=16, block_shingles=4000), JaccardJoin(0.95)],
)
def test_classes_and_links_match_brute_force(spark, large_inputs, join):
    rows = make_corpus()
    assert_same_rows(
        join.classes(with_clashing_columns(documents(spark, rows))),
        brute_force(rows, join.threshold),
    )


def make_near_duplicates(count, length, max_edits, seed=21):
    """Return a base text and `count` distinct variants, each with up to `max_edits` words replaced."""
    gen = TextGenerator(seed)
    texts = [gen.words(length)]
    for i in range(count):
        edit_positions = gen.sample(range(length), gen.randint(1, max_edits))
        texts.append(
            [
                f"own{i}" if pos in edit_positions else word
                for pos, word in enumerate(texts[0])
            ]
        )
    return [" ".join(text) for text in texts]


@pytest.fixture
def crowded_tile_rows(monkeypatch):
    """Record the tile row count for oversized buckets on each call to `Tiling.crowded_tiles`."""
    counts = []
    original_crowded_tiles = Tiling.crowded_tiles

    @contextmanager
    def record_row_count(*args):
        with original_crowded_tiles(*args) as tiles:
            counts.append(tiles.count())
            yield tiles

    monkeypatch.setattr(Tiling, "crowded_tiles", record_row_count)
    return counts


def test_counts_links_among_near_identical_documents_without_tiling(
    spark, crowded_tile_rows
):
    texts = make_near_duplicates(900, 400, 1)
    rows = list(enumerate(texts + texts[:50]))
    classes = JaccardJoin(block_sets=60).classes(documents(spark, rows))
    assert values(classes, "class_id", "n_links") == [(0, len(rows) - 1)] * len(rows)
    assert crowded_tile_rows == [0]


def test_drops_duplicates_linked_only_via_original_with_few_tiles(
    spark, crowded_tile_rows
):
    rows = list(enumerate(make_near_duplicates(1500, 150, 3)))
    assert values(
        JaccardJoin(block_sets=30).keep_one_per_class(documents(spark, rows)), "doc_id"
    ) == [0]
    bands = 40
    assert crowded_tile_rows[0] <= bands * len(rows)


def test_adjacent_clusters_and_outliers_match_brute_force(spark, large_inputs):
    loose_cluster = make_near_duplicates(150, 120, 6)
    extended = [
        f"{text} {TextGenerator(22).text(14)}"
        for text in make_near_duplicates(60, 120, 1)
    ]
    without_original = make_near_duplicates(60, 70, 2, seed=23)[1:]
    rows = list(
        enumerate(loose_cluster + extended + without_original + loose_cluster[:20])
    )
    join = JaccardJoin(block_sets=20)
    docs = documents(spark, rows)
    expected = list(brute_force(rows))
    assert_same_rows(join.classes(docs), expected)
    assert values(join.keep_one_per_class(docs), "doc_id") == sorted(
        {row["class_id"] for row in expected}
    )


def test_posterior_prunes_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    assert similarity_posteriors(1, 0.8) == pytest.approx([0.2**2, 1 - 0.8**2])
    for n_compared, min_matches in JaccardJoin().least_matches.items():
        assert 0.35 * n_compared < min_matches < 0.66 * n_compared


def test_keeps_first_document_per_class(spark):
    text = TextGenerator(10).text(100)
    rows = [
        (4, text),
        (2, text + " more"),
        (3, text),
        (3, "another text"),
        (None, text),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = JaccardJoin().keep_one_per_class(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text") == [
        rows[4],
        rows[1],
        rows[3],
        *rows[5:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_deduplicates_trimmed_documents_by_original_text_and_keeps_first_remaining(
    spark,
):
    text = TextGenerator(21).text(100)
    other = TextGenerator(22).text(100)
    originals = documents(
        spark,
        [
            (1, text),
            (2, f"{text} a"),
            (3, f"{text} b"),
            (None, text),
            (4, other),
            (5, "x"),
        ],
    )
    trimmed_df = documents(
        spark,
        [(2, "a"), (3, "b"), (3, "b"), (None, "c"), (4, other), (5, other), (6, "new")],
    )
    assert values(
        JaccardJoin().keep_one_per_class(trimmed_df, originals), "doc_id"
    ) == [None, 2, 4, 6]
