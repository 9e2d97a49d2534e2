"""The two views of a document that the quality classifier learns from, computed inside a task.

The *content* view knows which stems, words and word endings a text uses. The *metadata* view knows no word:
only where the page comes from, how long it is and how it is laid out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    changes,
    uint64_windows,
    to_lowercase_bytes,
    span_hashes,
    word_spans,
)
from ledgerloom.llm.sparse import SparseRows

TERM_BITS = 20
TAG_BUCKETS = 64
STEM_BYTES = (4, 5, 6, 7)
# A term's feature grows with the root of its share of the words, and is 1 from this share on.
_SATURATION_SHARE = 0.005
_CHARACTER_KINDS = (
    str.isupper,
    str.isdigit,
    "\n".__eq__,
    ".,".__contains__,
    "!?#*$%&|<>=_~^@".__contains__,
)
_KIND_OF_BYTE = bytes(
    next(
        (
            kind
            for kind, test in enumerate(_CHARACTER_KINDS, 1)
            if byte < 128 and test(chr(byte))
        ),
        0,
    )
    for byte in range(256)
)


class FeatureViews:
    """The features of a slice of documents with `text` and `tags`, the hashes of their metadata values."""

    METADATA_WIDTH = len(_CHARACTER_KINDS) + 4 + TAG_BUCKETS

    def __init__(self, docs: pa.RecordBatch):
        self.docs = docs
        self.text = Ragged.from_arrow(docs["text"])
        lower = to_lowercase_bytes(docs["text"])
        self.lower, (self.words, self.lengths) = lower.values, word_spans(lower)
        self.hashes = span_hashes(self.lower, self.words.values, self.lengths)
        self.word_counts = np.maximum(self.words.counts, 1)

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The row and hashed term of every word, of its first bytes, and of its last two."""
        rows = self.words.rows
        eights = uint64_windows(self.lower)
        shift = np.uint64(64 - TERM_BITS)
        yield rows, (self.hashes >> shift).view(np.int64)
        size = np.minimum(self.lengths, 2)
        endings = eights[self.words.values + self.lengths - size] << (
            64 - 8 * size
        ).view(np.uint64)
        yield rows, ((endings >> np.uint64(40)) * HASH_MULTIPLIER >> shift).view(
            np.int64
        )
        heads = eights[self.words.values]
        lengths = self.lengths
        for size in STEM_BYTES:
            long_enough = np.flatnonzero(lengths >= size)
            rows = rows[long_enough]
            heads = heads[long_enough]
            lengths = lengths[long_enough]
            yield rows, (
                (heads & np.uint64((1 << 8 * size) - 1)) * HASH_MULTIPLIER >> shift
            ).view(np.int64)

    def content(self, column_of_term: np.ndarray, columns: int) -> SparseRows:
        """How much each text uses each chosen term. `column_of_term` is -1 for all others."""
        uses = []
        for rows, terms in self.terms():
            found = column_of_term[terms]
            known = np.flatnonzero(found >= 0)
            uses.append(rows[known] << TERM_BITS | found[known])
        cells, counts = np.unique(np.concatenate(uses), return_counts=True)
        rows = cells >> TERM_BITS
        found = cells & (1 << TERM_BITS) - 1
        amounts = np.sqrt(
            np.minimum(counts / (_SATURATION_SHARE * self.word_counts[rows]), 1)
        )
        return SparseRows.from_counts(
            found, amounts, np.bincount(rows, minlength=len(self.words)), columns
        )

    def metadata(self) -> np.ndarray:
        """Length, kinds of character per word, repetitiveness, and one flag per bucket of `tags`."""
        kinds = np.frombuffer(
            self.text.values.tobytes().translate(_KIND_OF_BYTE), np.uint8
        )
        marked = np.flatnonzero(kinds > 0)
        marks = Ragged(kinds[marked], np.searchsorted(marked, self.text.offsets))
        stutters = ~changes(self.hashes) & ~changes(self.words.rows)
        counts = [
            marks.totals(marks.values == kind + 1)
            for kind in range(len(_CHARACTER_KINDS))
        ]
        counts += [
            self.words.totals(stutters),
            Ragged(self.hashes, self.words.offsets).distinct().counts,
        ]
        shares = np.minimum(np.column_stack(counts) / self.word_counts[:, None], 1)
        sizes = np.log1p(
            [self.words.counts, self.words.totals(self.lengths) / self.word_counts]
        ).T
        tags = np.zeros((len(self.words), TAG_BUCKETS))
        np.put_along_axis(
            tags,
            self.docs["tags"].flatten().to_numpy().reshape(len(tags), -1),
            1,
            axis=1,
        )
        # The penalty on weights is the same for all, so these factors say how much evidence each kind needs.
        return np.column_stack([10 * shares, sizes / 4, tags / 4]).astype(np.float32)
