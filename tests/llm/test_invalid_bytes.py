"""Tests for invalid UTF-8 handling. Spark allows it in string columns, so it must not fail a job."""

import pyarrow as pa

from ledgerloom.llm.language_id import ngram_features
from ledgerloom.llm.quality_views import FeatureViews

# Synthetic text with a deliberately invalid byte, and the same text with the replacement character.
CORRUPTED = pa.array([b"Plain words", b"One BAD\xff byte", None]).view(pa.string())
REPLACED = pa.array(["Plain words", "One BAD\ufffd byte", None])


def test_quality_classifier_treats_invalid_byte_as_replacement_character():
    def extract_features(texts):
        views = FeatureViews(
            pa.record_batch({"text": texts, "tags": [[0]] * len(texts)})
        )
        return [terms.tolist() for _, terms in views.terms()], views.metadata().tolist()

    assert extract_features(CORRUPTED) == extract_features(REPLACED)


def test_language_id_treats_invalid_byte_as_replacement_character():
    assert (ngram_features(CORRUPTED) == ngram_features(REPLACED)).all()
