"""Tests for held-out accuracy of the co-trained classifier. All text, including spam and toxic text, is synthetic."""

import numpy as np

from ledgerloom.llm.quality_classifier import cotrain, passes_quality_filter
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, values


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int, toxic int", rows)


def test_classifier_generalizes_to_unlabelled_documents(spark, large_inputs):
    gen = TextGenerator(11)
    rows = []
    ground_truth = {}
    for doc_id in range(1200):
        tokens = gen.words(gen.randint(20, 120))
        is_high_quality, is_toxic = gen.random() > 0.25, gen.random() < 0.15
        tokens = (
            tokens
            if is_high_quality
            else gen.choice([[f"{token}$$$" for token in tokens], tokens[:3] * 20])
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    tokens + [f"Zorgl{suffix}" for suffix in gen.words(3 * is_toxic)]
                ),
            )
        )
        ground_truth[doc_id] = int(is_high_quality), int(is_toxic)
    labels = [(doc_id, *ground_truth[doc_id]) for doc_id in range(400)]
    labels += [
        labels[0],
        (1, 0, None),
        (1, 1, None),
        (None, 1, 1),
        (-5, 0, 0),
        (9000, None, None),
        (9007, 1, 0),
    ]
    docs = with_clashing_columns(
        documents(spark, rows + [(*row, None, None) for row in make_edge_case_rows()])
    )
    scores = cotrain(docs, make_labels_df(spark, labels), max_labelled=350).scores()
    scored = docs.withColumns(
        scores | {"kept": passes_quality_filter(scores)}
    ).collect()
    assert len(scored) == docs.count() and all(
        0 <= row.quality_score <= 1 >= row.toxic_score >= 0 for row in scored
    )
    unlabelled = [row for row in scored if row.doc_id in range(400, 1200)]
    assert (
        np.mean(
            [row.kept == (ground_truth[row.doc_id] == (1, 0)) for row in unlabelled]
        )
        > 0.98
    )


def test_content_view_learns_new_terms_from_metadata_view_pseudo_labels(spark):
    gen = TextGenerator(12)

    def make_spam(word, uppercase):
        text = " ".join(gen.words(40) + [word] * 2)
        return text.upper() if uppercase else text

    rows = [
        (doc_id, make_spam("jackpot", True) if doc_id % 2 else gen.text(42))
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, make_spam("voucher", True) if doc_id % 2 else gen.text(42))
        for doc_id in range(400, 900)
    ]
    labels = make_labels_df(
        spark, [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(400)]
    )
    lowercase_spam_df = documents(
        spark, [(doc_id, make_spam("voucher", False)) for doc_id in range(20)]
    )

    def compute_content_view_score(exchanges):
        model = cotrain(
            documents(spark, rows), labels, targets=["quality"], exchanges=exchanges
        )
        return np.mean(lowercase_spam_df.select(model.probabilities()[0]).collect())

    assert compute_content_view_score(0) > 0.7 and compute_content_view_score(1) < 0.3


def test_learns_rare_predictive_term_despite_many_stronger_terms(spark):
    gen = TextGenerator(14)
    common_text = " ".join(f"{i}zorgl" for i in range(12_000))
    toxic_texts = [common_text] * 24 + [f"{gen.text(30)} wixxuq" for _ in range(16)]
    rows = list(enumerate(toxic_texts + [gen.text(30) for _ in range(300)]))
    labels = make_labels_df(
        spark, [(doc_id, 1, int(doc_id < len(toxic_texts))) for doc_id, _ in rows]
    )
    model = cotrain(documents(spark, rows), labels, targets=["toxic"], exchanges=0)
    held_out_df = documents(
        spark,
        [(doc_id, gen.text(30) + " wixxuq" * (doc_id % 2)) for doc_id in range(20)],
    )
    assert values(held_out_df.filter(model.probabilities()[0] > 0.5), "doc_id") == list(
        range(1, 20, 2)
    )
    assert len(model.terms) > 2**15


def test_all_documents_score_one_half_and_pass_without_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    scores = cotrain(
        documents(spark, []), make_labels_df(spark, []), exchanges=1
    ).scores()
    assert (
        values(
            docs.withColumns(scores).filter(passes_quality_filter(scores)),
            "quality_score",
        )
        == [0.5] * docs.count()
    )
