"""Task-side utilities that convert Arrow text batches to NumPy arrays of word and shingle hashes."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this size so temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 512
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Odd 64-bit constants: the golden ratio, and the two multipliers of the SplitMix64 finalizer.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_ALNUM_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_counts(cls, values: np.ndarray, counts: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]))

    @classmethod
    def from_arrow(
        cls, array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Read the bytes of an Arrow string or binary array as `dtype`. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        if len(array) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def joined(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of all `parts` in order."""
        return cls.from_counts(
            *(
                np.concatenate(arrays)
                for arrays in zip(*((part.values, part.counts) for part in parts))
            )
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.tobytes()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.counts)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        counts = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged.from_counts(
            self.values[concat_ranges(self.offsets[rows], counts)], counts
        )

    def expanded(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the contents of the `lookup` row at that index."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def totals(self, weights: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum `weights` by row, given one weight per value."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = changes(values)
        is_first[self.offsets[:-1][self.counts > 0]] = True
        return Ragged.from_counts(values[is_first], self.totals(is_first))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first entry is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that begin at `starts[i]` and have `counts[i]` elements."""
    output_offsets = np.cumsum(counts) - counts
    return (
        np.repeat(starts - output_offsets * step, counts)
        + np.arange(counts.sum()) * step
    )


def chunks(count: int, size: int) -> Iterator[slice]:
    """Split `range(count)` into slices of at most `size` elements."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose `sizes` sum to about `target_size`. Rows are never split."""
    starts = np.flatnonzero(changes(np.cumsum(sizes, dtype=np.int64) // target_size))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def minhash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining one MinHash permutation of 32-bit hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * HASH_MULTIPLIER).astype(
        np.uint32
    ) | np.uint32(1)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `SLICE_BYTES` of `text` each. Texts are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(changes(np.cumsum(sizes) // SLICE_BYTES))
        for start, stop in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def explode_structs(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Explode a list-of-structs column into parent row indices and one array per struct field."""
    rows = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return rows, [field.to_numpy() for field in lists.flatten().flatten()]


def to_lowercase_bytes(texts: pa.Array) -> Ragged:
    """Return lowercased texts as UTF-8 bytes. Spark allows invalid bytes, which are replaced with U+FFFD here."""
    try:
        return Ragged.from_arrow(pc.utf8_lower(texts))
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return Ragged.from_arrow(
            pc.utf8_lower(pa.array([raw.decode(errors="replace") for raw in raw_texts]))
        )


def normalize_texts(texts: pa.Array) -> Ragged:
    """Apply `to_lowercase_bytes` and replace each non-alphanumeric ASCII character with a space."""
    lower = to_lowercase_bytes(texts)
    return Ragged(
        np.frombuffer(lower.values.tobytes().translate(_ALNUM_TRANSLATION), np.uint8),
        lower.offsets,
    )


def word_spans(text: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the byte offsets of the words in `text`, grouped by row, and their byte lengths."""
    in_word = (text.values != 32) & (text.values - np.uint8(9) > 4)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Ragged(starts, np.searchsorted(starts, text.offsets)), ends - starts + 1


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a little-endian uint64."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, eight bytes at a time."""
    windows = uint64_windows(data)
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = int.from_bytes(
            blake2b(data[starts[span] :][: lengths[span]], digest_size=8).digest()
        )
    return hashes


def word_hashes(text: Ragged) -> Ragged:
    """Hash the words in each row, preserving order."""
    starts, lengths = word_spans(text)
    return Ragged(span_hashes(text.values, starts.values, lengths), starts.offsets)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values by repeatedly combining two smaller, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = mix64(values[:-step] * HASH_MULTIPLIER + values[step:])
        current_width = current_width + step
    return values


def shingle_hashes(words: Ragged, width: int, keep_short: bool = False) -> Ragged:
    """Hash each row's shingles of `width` words. With `keep_short`, a shorter non-empty row yields one shingle."""
    counts = np.maximum(words.counts - width + 1, 0)
    hashes = np.concatenate(
        [window_hashes(words.values, width), np.zeros(width, np.uint64)]
    )
    for row in np.flatnonzero((counts == 0) & (words.counts > 0)) if keep_short else ():
        hashes[words.offsets[row]], counts[row] = (
            int.from_bytes(blake2b(words[row], digest_size=8).digest()),
            1,
        )
    return Ragged.from_counts(hashes[concat_ranges(words.offsets[:-1], counts)], counts)
