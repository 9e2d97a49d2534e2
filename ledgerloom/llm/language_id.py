"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and one binary classifier per bit is trained on hashed byte n-grams
(Dietterich and Bakiri, 1995). The predicted language is the one whose codeword has the lowest loss, with each
bit weighted by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2008). The large Hamming
distance between codewords allows a few bit errors to be corrected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from ledgerloom.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    chunks,
    uint64_windows,
    normalize_texts,
    minhash_multipliers,
    iter_text_slices,
)
from ledgerloom.llm.frames import select_sampled_documents, sample_per_group
from ledgerloom.llm.logistic import sigmoid

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 13
_NUM_FEATURES = 1 << FEATURE_BITS
_SPARSE_ENTRY = np.dtype([("feature", np.uint16), ("value", np.float16)])
_MAX_EXHAUSTIVE_CODE_SIZE = 6
_TRAINING_STEPS = 300
_BATCH_ROWS = 64
_STEP_SIZE = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: `languages`, their +1/-1 `codewords`, and per-bit classifier `weights` and `reliability`."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to language probabilities using loss-weighted decoding.

        The bits in which two codewords differ carry redundant evidence, so losses are divided by their count.
        """
        losses = sum(
            np.logaddexp(0, -bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (1, -1)
        )
        likelihoods = np.exp(
            (losses.min(axis=1, keepdims=True) - losses) / (margins.shape[1] // 2 + 1)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def identify(self, docs: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Add `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag to `docs`, based only on `text`.

        A prediction is ambiguous if the top two scores differ by less than `min_score_gap`; ties go to the
        language that sorts first. Null texts and texts without letters are `und` and ambiguous, with score 0,
        as is every text if the model has no languages. Duplicate rows and null ids get no special handling.
        Texts are never truncated, other columns pass through, and empty input produces empty output.
        """

        @arrow_udf("lang string, score double, lead double")
        def predict(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._predict(batch["text"]) for batch in slices])

        prediction = predict("text")
        can_predict = _has_letter() & lit(bool(self.languages))
        return docs.withColumns(
            {
                "lang_pred": when(can_predict, prediction.lang).otherwise(UNDETERMINED),
                "score": when(can_predict, prediction.score).otherwise(0.0),
                "ambiguous": when(
                    can_predict, prediction.lead < min_score_gap
                ).otherwise(True),
            }
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        probs = self.decode(
            (ngram_features(texts) @ self.weights).astype(np.float64)
        ).round(4)
        sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
        columns = [
            pa.array(self.languages).take(probs.argmax(axis=1)),
            sorted_probs[:, -1],
            sorted_probs[:, -1] - sorted_probs[:, -2],
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "lead"])


def train_language_model(
    labelled_docs: DataFrame, per_language: int = 1000, max_examples: int = 20_000
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of a sample of `labelled_docs`.

    The sample takes the `per_language` ids with the lowest hashes in each language, capped at `max_examples` split
    evenly across languages. Rows with a null id or language, or no letters, are excluded; duplicate ids count once.
    """
    valid_docs = (
        labelled_docs.select("doc_id", "text", "lang").dropna().filter(_has_letter())
    )
    with sample_per_group(
        valid_docs.select("doc_id", "lang"), ["lang"], per_language
    ) as sample:
        examples = select_sampled_documents(
            valid_docs, sample.orderBy("rank", "lang").limit(max_examples)
        )
        examples = examples.mapInArrow(
            _sparse_features, "doc_id long, lang string, grams binary"
        )
        examples = examples.toArrow().sort_by("doc_id")
    languages, labels = np.unique(
        np.array(examples["lang"].to_pylist(), object), return_inverse=True
    )
    ngrams = Ragged.from_arrow(examples["grams"], _SPARSE_ENTRY)
    codebook = codewords(len(languages))
    weights = _fit_bit_classifiers(ngrams, labels, codebook)
    num_correct = np.ones(codebook.shape)
    for rows in np.array_split(np.arange(len(labels)), 1 + len(labels) // _BATCH_ROWS):
        np.add.at(
            num_correct,
            labels[rows],
            _to_dense(ngrams, rows) @ weights * codebook[labels[rows]] > 0,
        )
    return LanguageModel(
        tuple(languages),
        codebook,
        weights,
        codebook.shape[1] * num_correct / num_correct.sum(axis=1, keepdims=True),
    )


def codewords(num_languages: int) -> np.ndarray:
    """Return one codeword per language: an exhaustive code for few languages, else the best of 50 random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_CODE_SIZE:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_split = 2 * (np.arange(num_languages) % 2) - 1
    columns = np.tile(balanced_split[:, None], math.ceil(10 * math.log2(num_languages)))
    candidates = (rng.permuted(columns, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of hashed 1- to 4-byte n-grams."""
    normalized = normalize_texts(
        pc.binary_join_element_wise(
            " ", texts.cast(pa.string()).fill_null(""), " " * (MAX_NGRAM_SIZE - 1), ""
        )
    )
    windows64 = uint64_windows(normalized.values)
    counts = np.zeros((len(normalized) + 1) * _NUM_FEATURES, np.int32)
    # The last windows of a text overlap the next text, so count them in an extra row that is discarded.
    bounds = np.append(
        0,
        np.column_stack(
            [normalized.offsets[1:] - MAX_NGRAM_SIZE + 1, normalized.offsets[1:]]
        ),
    )
    rows = np.column_stack(
        [np.arange(len(normalized)), np.full(len(normalized), len(normalized))]
    ).ravel()
    for chunk in chunks(len(normalized.values), 2 * SLICE_BYTES):
        windows32 = windows64[chunk].astype(np.uint32)
        row_offsets = np.repeat(
            rows << FEATURE_BITS, np.diff(bounds.clip(chunk.start, chunk.stop))
        )
        for size, multiplier in enumerate(minhash_multipliers(MAX_NGRAM_SIZE), 1):
            feature_ids = (
                windows32 & np.uint32((1 << 8 * size) - 1)
            ) * multiplier >> np.uint32(32 - FEATURE_BITS)
            np.add.at(counts, row_offsets + feature_ids, np.int32(1))
    frequencies = counts[:-_NUM_FEATURES].reshape(-1, _NUM_FEATURES).astype(np.float32)
    frequencies *= (
        1 / (MAX_NGRAM_SIZE * (normalized.counts - MAX_NGRAM_SIZE + 1))
    ).astype(np.float32)[:, None]
    return np.sqrt(frequencies, out=frequencies)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sparse_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        dense = ngram_features(batch["text"])
        rows, feature_ids = np.nonzero(dense)
        entries = np.rec.fromarrays(
            [feature_ids, dense[rows, feature_ids]], _SPARSE_ENTRY
        )
        ngrams = Ragged.from_counts(entries, np.count_nonzero(dense, axis=1)).to_arrow()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "lang": batch["lang"],
                "grams": ngrams,
            }
        )


def _to_dense(ngrams: Ragged, rows: np.ndarray) -> np.ndarray:
    selected = ngrams.take(rows)
    dense = np.zeros((len(rows), _NUM_FEATURES), np.float32)
    dense[selected.rows, selected.values["feature"]] = selected.values["value"]
    return dense


def _fit_bit_classifiers(
    ngrams: Ragged, labels: np.ndarray, codebook: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per bit using SGD with momentum on language-balanced mini-batches."""
    weights, velocity = np.zeros((2, _NUM_FEATURES, codebook.shape[1]), np.float32)
    rng = np.random.default_rng(0)
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(codebook))
    for _ in range(_TRAINING_STEPS if codebook.size else 0):
        rows = rng.choice(len(labels), _BATCH_ROWS, p=sampling_probs)
        batch = _to_dense(ngrams, rows)
        errors = (sigmoid(batch @ weights) - (codebook[labels[rows]] > 0)).astype(
            np.float32
        )
        velocity = 0.9 * velocity + batch.T @ errors / _BATCH_ROWS
        weights -= _STEP_SIZE * velocity
    return weights
