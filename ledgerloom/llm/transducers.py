"""Weighted acyclic automata over words, used to store phrase counts and exchange them between tasks."""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from ledgerloom.llm.arrays import Ragged, changes, concat_ranges

_BLANK = pa.array([b""], pa.large_binary())


@dataclass(frozen=True)
class Paths:
    """Dictionary-encoded word sequences: `labels[depth, path]` indexes `alphabet`, which is sorted in byte order.

    Index 0 of every alphabet is the empty word, which is used to pad short sequences.
    """

    alphabet: pa.Array
    labels: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.Array, max_length: int) -> "Paths":
        """Build paths from lists of at most `max_length` words."""
        alphabet, codes = dictionary_encode_words(word_lists.flatten())
        labels = np.zeros((len(word_lists), max_length), np.int32)
        labels.ravel()[
            concat_ranges(
                np.arange(len(word_lists)) * max_length,
                pc.list_value_length(word_lists).to_numpy(),
            )
        ] = codes
        return cls(alphabet, labels.T)

    @classmethod
    def joined(cls, parts: Sequence["Paths"]) -> "Paths":
        """Concatenate `parts` in order, re-encoding them with a shared alphabet."""
        alphabet, codes = dictionary_encode_words(
            pa.concat_arrays([part.alphabet for part in parts])
        )
        starts = np.cumsum([0, *(len(part.alphabet) for part in parts)])
        return cls(
            alphabet,
            np.hstack(
                [codes[start:][part.labels] for start, part in zip(starts, parts)]
            ),
        )

    def __len__(self) -> int:
        return self.labels.shape[1]

    def __getitem__(self, index: slice | np.ndarray) -> "Paths":
        return Paths(self.alphabet, self.labels[:, index])

    def to_lists(self) -> pa.Array:
        """Decode each path to a list of words, dropping the padding."""
        is_word = self.labels.T > 0
        codes = Ragged.from_counts(self.labels.T[is_word], is_word.sum(axis=1))
        words = self.alphabet.take(codes.values).cast(pa.binary())
        return pa.ListArray.from_arrays(pa.array(codes.offsets, pa.int32()), words)

    def trimmed(self) -> "Paths":
        """Return the same paths with unused words removed from the alphabet."""
        is_used = np.zeros(len(self.alphabet), bool)
        is_used[0] = is_used[self.labels] = True
        used_indices = np.flatnonzero(is_used)
        codes = np.empty(len(is_used), np.int32)
        codes[used_indices] = np.arange(len(used_indices))
        return Paths(self.alphabet.take(used_indices), codes[self.labels])

    def order(self) -> np.ndarray:
        """Return the indices that sort the paths, packing as many labels as fit into one integer sort key."""
        keys = np.zeros(len(self), np.int64)
        radix = len(self.alphabet)
        for labels in self.labels:
            if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * radix + labels
        return np.argsort(keys)

    def places_among(self, sorted_paths: "Paths", side: str) -> np.ndarray:
        """Return each path's insertion index in `sorted_paths`, to the `left` or `right` of any equal paths."""
        labels = Paths.joined([sorted_paths, self]).labels
        keys = np.ascontiguousarray(labels.T, ">u4").view(f"S{4 * len(labels)}").ravel()
        return np.searchsorted(
            keys[: len(sorted_paths)], keys[len(sorted_paths) :], side
        )


class Arcs(NamedTuple):
    """The arcs at one depth, sorted by source state and label. Arc `i` leads to state `i`."""

    source: np.ndarray
    label: np.ndarray


@dataclass(frozen=True)
class CountTransducer:
    """A deterministic acyclic automaton that maps fixed-length paths to counts, stored as final-state `weights`."""

    alphabet: pa.Array
    layers: list[Arcs]
    weights: np.ndarray

    @classmethod
    def from_sorted(cls, paths: Paths, counts: np.ndarray) -> "CountTransducer":
        """Build a transducer from sorted paths, sharing common prefixes and summing the counts of duplicates."""
        layers = []
        state = np.zeros(len(paths), np.int32)
        has_diverged = np.zeros(len(paths), bool)
        for labels in paths.labels:
            has_diverged |= changes(labels)
            layers.append(Arcs(state[has_diverged], labels[has_diverged]))
            state = np.cumsum(has_diverged, dtype=np.int32) - 1
        return cls(
            paths.alphabet,
            layers,
            np.add.reduceat(counts, np.flatnonzero(has_diverged), dtype=np.int64),
        )

    @classmethod
    def of(cls, paths: Paths, counts: np.ndarray) -> "CountTransducer":
        """Build a transducer from paths in any order."""
        order = paths.order()
        return cls.from_sorted(paths[order], counts[order])

    @classmethod
    def union(cls, parts: Sequence["CountTransducer"]) -> "CountTransducer":
        """Return the union of `parts`, summing the counts of shared paths."""
        return cls.of(
            Paths.joined([part.paths() for part in parts]),
            np.concatenate([part.weights for part in parts]),
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "CountTransducer":
        """Deserialize the output of `to_bytes`."""
        word_bytes, lengths, weights, *arcs = _unpack_arrays(packed)
        alphabet = (
            Ragged.from_counts(word_bytes, lengths).to_arrow().cast(pa.large_binary())
        )
        layers = [
            Arcs(np.cumsum(deltas, dtype=np.int32), label)
            for deltas, label in zip(arcs[::2], arcs[1::2])
        ]
        return cls(alphabet, layers, weights.astype(np.int64))

    def to_bytes(self) -> bytes:
        """Serialize the transducer to compressed bytes."""
        words = Ragged.from_arrow(self.alphabet)
        arcs = (
            column
            for source, label in self.layers
            for column in (np.diff(source, prepend=0), label)
        )
        return _pack_arrays([words.values, words.counts, self.weights, *arcs])

    def paths(
        self, depth: int | None = None, states: np.ndarray | slice = slice(None)
    ) -> Paths:
        """Return all paths in sorted order, or only those that reach `states` after `depth` arcs."""
        labels = []
        for arcs in reversed(self.layers[:depth]):
            labels.insert(0, arcs.label[states])
            states = arcs.source[states]
        padding = [np.zeros_like(labels[0])] * (len(self.layers) - len(labels))
        return Paths(self.alphabet, np.stack(labels + padding))

    def split(self, bounds: Paths) -> Iterator[tuple[int, "CountTransducer"]]:
        """Yield the non-empty range partitions defined by the sorted `bounds`. Partition `i + 1` starts at bound `i`."""
        paths = self.paths()
        for partition_id, (start, stop) in enumerate(
            pairwise([0, *bounds.places_among(paths, "left"), len(paths)])
        ):
            if start < stop:
                yield partition_id, CountTransducer.from_sorted(
                    paths[start:stop].trimmed(), self.weights[start:stop]
                )

    def heavy_prefixes(self, min_count: int) -> Iterator[tuple[Paths, np.ndarray]]:
        """Yield the prefixes with a total count of at least `min_count`, along with their totals.

        Prefixes of the first and last path are always included, since only they can span partitions of a `split`.
        """
        totals = self.weights
        for depth, arcs in reversed(list(enumerate(self.layers, 1))):
            keep_mask = totals >= min_count
            keep_mask[[0, -1]] = True
            states = np.flatnonzero(keep_mask & (arcs.label > 0))
            yield self.paths(depth, states), totals[states]
            totals = np.add.reduceat(totals, np.flatnonzero(changes(arcs.source)))

    def compose(self, counts: "CountTransducer") -> np.ndarray:
        """Look up each final state's path in `counts`, returning 0 if absent. Shared prefixes are traversed once."""
        radix = len(counts.alphabet) + 1
        label_map = (
            pc.index_in(self.alphabet, counts.alphabet).fill_null(radix - 1).to_numpy()
        )
        matched_states = np.zeros(1, np.int64)
        for query_arcs, count_arcs in zip(self.layers, counts.layers, strict=True):
            count_keys = np.append(
                count_arcs.source.astype(np.int64) * radix + count_arcs.label,
                np.iinfo(np.int64).max,
            )
            query_keys = (
                matched_states[query_arcs.source] * radix + label_map[query_arcs.label]
            )
            arc_indices = np.searchsorted(count_keys, query_keys)
            matched_states = np.where(
                count_keys[arc_indices] == query_keys, arc_indices, -1
            )
        return np.append(counts.weights, 0)[matched_states]


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted alphabet of `words` and each word's index in it."""
    encoded = pa.concat_arrays(
        [_BLANK, words.cast(pa.large_binary())]
    ).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()[1:]]


def _pack_arrays(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize and compress non-negative integer arrays, each length-prefixed and in the narrowest dtype that fits."""
    buffer = io.BytesIO()
    for column in columns:
        width = np.min_scalar_type(column.max(initial=0)).itemsize
        buffer.write(
            len(column).to_bytes(7)
            + width.to_bytes()
            + column.astype(f"<u{width}").tobytes()
        )
    return zstandard.compress(buffer.getvalue(), 1)


def _unpack_arrays(packed: bytes) -> Iterator[np.ndarray]:
    buffer = io.BytesIO(zstandard.decompress(packed))
    while header := buffer.read(8):
        yield np.frombuffer(
            buffer.read(int.from_bytes(header[:7]) * header[7]), f"<u{header[7]}"
        )
