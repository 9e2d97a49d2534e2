"""Tests for held-out accuracy on synthetic languages, and for codeword decoding."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm.language_id import (
    FEATURE_BITS,
    LanguageModel,
    codewords,
    train_language_model,
)
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import values


def make_corpus(n_langs):
    gen = TextGenerator(n_langs)
    syllables = [consonant + vowel for consonant in "bdgkmnrstж" for vowel in "aeiouä"]
    lang_syllables = [gen.sample(syllables, 15) for _ in range(n_langs)]
    return [
        (n, gen.text(25, syllables=lang_syllables[n % n_langs]), f"l{n % n_langs}")
        for n in range(60 * n_langs)
    ]


@pytest.mark.parametrize("languages", [2, 4, 9])
def test_identifies_language_of_held_out_texts(spark, languages):
    docs = documents(spark, make_corpus(languages))
    is_held_out = col("doc_id") >= 40 * languages
    predictions = (
        train_language_model(docs.filter(~is_held_out))
        .identify(docs.filter(is_held_out))
        .collect()
    )
    assert (
        np.mean(
            [row.lang_pred == row.lang and not row.ambiguous for row in predictions]
        )
        >= 0.97
    )


def test_flags_mixed_language_texts_as_ambiguous(spark):
    rows = make_corpus(4)
    mixed_rows = [(i, f"{rows[i][1]} {rows[i + 1][1]}") for i in range(100)]
    predictions = train_language_model(documents(spark, rows)).identify(
        documents(spark, mixed_rows)
    )
    assert np.mean(values(predictions, "ambiguous")) > 0.7


@pytest.mark.parametrize("languages", [4, 6, 20])
def test_corrects_any_single_bit_error(languages):
    codebook = codewords(languages)
    model = LanguageModel(
        tuple(map(str, range(languages))),
        codebook,
        np.empty(0),
        np.ones(codebook.shape),
    )
    for language, codeword in enumerate(codebook):
        margins = 3.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.decode(margins).argmax(axis=1) == language).all()
    midpoint_scores = model.decode(1.5 * (codebook[:1] + codebook[1:2]))
    assert midpoint_scores[0, 0] == pytest.approx(midpoint_scores[0, 1])


def test_tie_is_broken_alphabetically_and_flagged_as_ambiguous(spark):
    zero_weight_model = LanguageModel(
        ("de", "en"), codewords(2), np.zeros((1 << FEATURE_BITS, 1)), np.ones((2, 1))
    )
    predictions = zero_weight_model.identify(documents(spark, [(1, "some text")]))
    assert values(predictions, "lang_pred", "score", "ambiguous") == [("de", 0.5, True)]


def test_returns_prediction_for_every_edge_case_row(spark):
    rows = (
        make_corpus(3)
        + [(*row, None) for row in make_edge_case_rows()]
        + [(-1, "12 + 34 !", "l0")]
    )
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "score", lit("mine")
    )
    predictions = train_language_model(docs, per_language=30).identify(docs).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for row in predictions:
        assert row.lang_pred in (
            ("l0", "l1", "l2") if any(map(str.isalpha, row.text or "")) else ("und",)
        )


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([(1, "only one", "xx")], ("xx", 1.0))]
)
def test_fewer_than_two_languages(spark, rows, answer):
    model = train_language_model(documents(spark, rows))
    assert values(
        model.identify(documents(spark, [(5, "some text")])), "lang_pred", "score"
    ) == [answer]
    assert not model.identify(documents(spark, [])).collect()
