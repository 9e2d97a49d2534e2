"""A sparse matrix that stores only non-zero entries, so memory use is independent of its width."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import Ragged, chunks

ENTRY_DTYPE = np.dtype([("column", np.int32), ("value", np.float32)])
# Compute products in blocks of this many rows so that temporary arrays fit in the CPU cache.
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix with `width` columns, storing each row's `entries` as `ENTRY_DTYPE` records."""

    entries: Ragged
    width: int

    @classmethod
    def from_counts(
        cls, columns: np.ndarray, values: np.ndarray, counts: np.ndarray, width: int
    ) -> "SparseRows":
        entries = np.empty(len(columns), ENTRY_DTYPE)
        entries["column"], entries["value"] = columns, values
        return cls(Ragged.from_counts(entries, counts), width)

    def __len__(self) -> int:
        return len(self.entries)

    def __getitem__(self, mask: np.ndarray) -> "SparseRows":
        """Select rows by boolean `mask`. Entries are not copied if the mask selects only the leading rows."""
        counts = self.entries.counts
        n_selected = np.count_nonzero(mask)
        indexer = (
            slice(self.entries.offsets[n_selected])
            if mask[:n_selected].all()
            else np.repeat(mask, counts)
        )
        return SparseRows(
            Ragged.from_counts(self.entries.values[indexer], counts[mask]), self.width
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        for rows, block in self._blocks():
            sums[rows] = block.totals(
                weights.take(block.values["column"]) * block.values["value"], np.float64
            )
        return sums

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the column sums, with each row multiplied by its weight."""
        sums = np.zeros(self.width)
        for rows, block in self._blocks():
            weighted_values = (
                np.repeat(weights[rows], block.counts) * block.values["value"]
            )
            sums += np.bincount(block.values["column"], weighted_values, self.width)
        return sums

    def select(self, columns: np.ndarray) -> "SparseRows":
        """Select the given columns, which must be distinct, and reindex them in that order."""
        column_map = np.full(self.width, -1, np.int32)
        column_map[columns] = np.arange(len(columns))
        new_columns = column_map.take(self.entries.values["column"])
        mask = new_columns >= 0
        return self.from_counts(
            new_columns[mask],
            self.entries.values["value"][mask],
            self.entries.totals(mask),
            len(columns),
        )

    def _blocks(self) -> Iterator[tuple[slice, Ragged]]:
        for rows in chunks(len(self), _BLOCK_ROWS):
            offsets = self.entries.offsets[rows.start : rows.stop + 1]
            yield rows, Ragged(
                self.entries.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
