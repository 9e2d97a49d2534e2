"""Test executor-side word and shingle hashing against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.arrays import Ragged, normalize_texts, shingle_hashes, word_hashes
from ledgerloom.llm.language_id import ngram_features
from tests.llm.corpora import words

PIECES = [
    "a",
    "b",
    "\x00",
    "é",
    "x" * 7,
    "x" * 57,
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=60).map("".join), min_size=1
)


@given(TEXTS, st.sampled_from([1, 2, 5]))
@settings(deadline=None)
def test_hashes_match_iff_shingles_are_equal(texts, width):
    sliced_texts = pa.array(["skipped", *texts], pa.string()).slice(1)
    hashes = shingle_hashes(word_hashes(Ragged.from_arrow(sliced_texts)), width)
    expected = [
        list(zip(*(words(text)[offset:] for offset in range(width)))) for text in texts
    ]
    pairs = {
        pair
        for row, shingles in enumerate(expected)
        for pair in zip(shingles, hashes[row].tolist(), strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


@given(TEXTS)
@settings(deadline=None)
def test_ngram_features_are_independent_of_batching(texts):
    unbatched_features = np.vstack(
        [ngram_features(pa.array([text], pa.string())) for text in texts]
    )
    assert (ngram_features(pa.array(texts, pa.string())) == unbatched_features).all()
    assert np.allclose((unbatched_features**2).sum(axis=1), 1, atol=1e-4)


def test_normalize_texts_replaces_invalid_utf8():
    # Deliberately corrupted text.
    texts = pa.array([b"A\xff, b", None]).view(pa.string())
    assert normalize_texts(texts).values.tobytes().decode() == "a\ufffd  b"
