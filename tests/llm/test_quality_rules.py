"""Tests for quality rule evaluation against a pure-Python reference."""

import re
from collections import Counter

from ledgerloom.llm import quality_rules as rules
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, values


def compute_expected_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_metrics_match_python_reference(spark):
    gen = TextGenerator(1)
    fragments = ["a ", "b ", "a\n", "#|\n", " \n", "é\r\n"]
    rows = [
        (doc_id, "".join(gen.choices(fragments, k=doc_id % 80)))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    expected = [compute_expected_metrics(*row) for row in rows]
    assert_same_rows(
        rules.evaluate_rules(with_clashing_columns(documents(spark, rows))).select(
            *expected[0]
        ),
        expected,
    )


def test_policy_reports_failed_rules_per_document(spark):
    gen = TextGenerator(2)
    texts = [
        gen.text(40),
        gen.text(9),
        gen.text(40).upper(),
        " | ".join(gen.words(40)),
        "buy it " * 20,
        None,
    ]
    evaluated_df = rules.evaluate_rules(documents(spark, list(enumerate(texts))))
    assert values(
        rules.apply_policy(evaluated_df), "doc_id", "kept", "failed_rules"
    ) == [
        (0, True, []),
        (1, False, ["too_few_words"]),
        (2, False, ["mostly_capitals"]),
        (3, False, ["many_symbols"]),
        (4, False, ["repeated_phrases"]),
        (5, False, ["too_few_words"]),
    ]
    assert values(
        rules.apply_policy(evaluated_df, rules.BASE_POLICY).filter("kept"), "doc_id"
    ) == [0, 2, 3]


def test_ablation_matches_policy_with_rule_removed(spark):
    evaluated_df = spark.range(200).selectExpr(
        "id % 128 & id * 7 % 128 AS failure_bits", "id AS n_words"
    )
    evaluated_rows = evaluated_df.collect()

    def get_kept_sizes(rule_names):
        return [
            size
            for bits, size in evaluated_rows
            if not bits & rules.rule_bitmask(*rule_names)
        ]

    report = rules.compute_ablations(evaluated_df, [rules.PROSE_POLICY]).collect()
    assert len(report) == len(rules.RULES)
    for row in report:
        with_rule = get_kept_sizes(rules.RULES)
        without_rule = get_kept_sizes(set(rules.RULES) - {row.rule})
        assert (row.kept_docs, row.regained_docs) == (
            len(with_rule),
            len(without_rule) - len(with_rule),
        )
        assert row.regained_words == sum(without_rule) - sum(with_rule)


def test_empty_input_returns_no_rows(spark):
    evaluated_df = rules.evaluate_rules(documents(spark, []))
    assert (
        rules.apply_policy(evaluated_df).isEmpty()
        and rules.compute_ablations(evaluated_df).isEmpty()
    )
