"""Tests for per-source targets against iterative budget redistribution, and for sampling threshold accuracy."""

from collections import Counter
from itertools import cycle

import pytest

from ledgerloom.llm.mixing import plan_mix
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, values


def redistribute_budget(sizes, weights, budget):
    targets = {}
    while True:
        uncapped = sizes.keys() - targets.keys()
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


def make_corpus():
    gen = TextGenerator(3)
    sources = (
        ["big"] * 60
        + ["Z", "", "é", "é", "~", "~", "~", None, None, None, "mid"]
        + ["mid"] * 20
    )
    rows = [
        (doc_id, gen.text(gen.randint(0, 30)), "xx", gen.choice(sources))
        for doc_id in range(12_000)
    ]
    return [
        *rows,
        (-1, None, "xx", "wordless"),
        *((*row, "xx", "odd") for row in make_edge_case_rows(20_000)),
    ]


def test_each_source_is_within_half_a_document_of_target(spark, large_inputs):
    rows, sizes = make_corpus(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets = redistribute_budget(sizes, weights, sizes.total())
    assert sum(targets[source] == 3 * sizes[source] for source in sizes) >= 3

    allocation = (
        plan_mix(with_clashing_columns(documents(spark, rows)), (5, 2, 1))
        .allocation()
        .collect()
    )
    assert len(allocation) == len(rows) and all(
        row.taken == row.copies * row.size <= 3 * row.size for row in allocation
    )
    for source, target in targets.items():
        source_rows = [row for row in allocation if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mixes_are_nested_and_independent_of_partitioning(spark):
    rows = make_corpus()[:2000]
    weights = {"big": 1, "mid": 3, None: 0.1}
    docs = with_clashing_columns(documents(spark, rows))
    mix = plan_mix(docs, weights, budgets=[0.1, 1.5])
    small, large = (
        set(values(mix.documents(docs, budget), "doc_id", "copy_no"))
        for budget in mix.budgets
    )
    assert small < large
    assert Counter(doc_id for doc_id, _ in large) == +Counter(
        dict(values(mix.allocation(1.5), "doc_id", "copies"))
    )
    assert set(values(mix.documents(docs, 1.5), "source", "size")) == {
        (source, "mine") for source in weights
    }
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1], 7), weights, [0.1]).allocation(0.1),
        mix.allocation(0.1),
    )
    with pytest.raises(ValueError, match="planned for"):
        mix.allocation(1.0)


def test_overwrites_existing_copy_no_column(spark):
    docs = documents(spark, [(1, "a b"), (2, "c")]).selectExpr("*", "'mine' AS copy_no")
    mix_df = plan_mix(docs, [1], budgets=[2]).documents(docs, 2)
    assert mix_df.columns == docs.columns and values(mix_df, "doc_id", "copy_no") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), (5, 2, 1)).allocation().isEmpty()
