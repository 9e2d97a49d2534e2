"""Column expressions for byte-pair encoding (BPE) and decoding.

The encoder never replays merges. Two tokens are *compatible* if encoding their concatenation returns the same two
tokens, and a word's encoding is its only tokenization in which all adjacent tokens are compatible (van Antwerpen and
Neubeck, 2024). The encoder therefore takes the longest Aho-Corasick match at each position, falls back to shorter
tokens while the last two are incompatible, and backtracks when no candidate remains. Dead-end positions are never
revisited, so the running time is linear in word length. The search is vectorized across the distinct words of a
batch.

Decoding copies each ID's bytes from a single buffer using an offset table. Neither operation requires a shuffle.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import Ragged, concat_ranges, slices_by_size
from ledgerloom.llm.word_splitter import CODEPOINT_TO_BYTE, WordSplitter

# Base symbols: 256 bytes plus their end-of-word variants. The next value is the word separator.
_SYMBOLS = 512
# Token sentinels: no candidate remains, or the word is fully encoded.
_NONE, _DONE = -1, -2
# Chunk sizes within a task. Larger text chunks have more repeated words to deduplicate.
_TEXT_BYTES_AT_ONCE = 3 << 20
_WORD_BYTES_AT_ONCE = 1 << 18
_IDS_AT_ONCE = 1 << 17
# Below this word count, a vectorized step is slower than the scalar loop.
_WORDS_IN_STEP = 48
_PAIR_CACHE_SIZE = 1 << 16
_LETTER_OF_BYTE = {byte: codepoint for codepoint, byte in CODEPOINT_TO_BYTE.items()}


class MergeTable:
    """The tokens reachable through BPE merges, indexed in merge order."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        end_of_word_suffix: str,
    ):
        alphabet = [chr(byte).translate(_LETTER_OF_BYTE) for byte in range(256)]
        names = alphabet + [char + end_of_word_suffix for char in alphabet]
        if not vocabulary.keys() >= set(names):
            raise ValueError("the vocabulary must have a token for every byte")
        self.marks_word_ends = bool(end_of_word_suffix)
        self.spellings = [chr(symbol) for symbol in range(_SYMBOLS)]
        self.parts: list[tuple[int, int] | None] = [None] * _SYMBOLS
        self.merged: dict[tuple[int, int], int] = {}
        token_ranks = {name: names.index(name) for name in names}
        unresolved_merges = []
        for first, second in merges:
            pair = token_ranks.get(first), token_ranks.get(second)
            if None in pair:
                unresolved_merges.append({first, second})
            elif self.compatible(*pair):
                self.merged[pair] = token_ranks[first + second] = len(names)
                names.append(first + second)
                self.parts.append(pair)
                self.spellings.append(self.spellings[pair[0]] + self.spellings[pair[1]])
        if any(parts <= token_ranks.keys() for parts in unresolved_merges):
            raise ValueError(
                "every merge must come after those that make its two parts"
            )
        self.ids = [vocabulary[name] for name in names]

    def compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing boundary merges in reverse order."""
        no_merge_rank = rank_limit = len(self.parts)
        while self.merged.get((left, right), no_merge_rank) >= rank_limit:
            if max(left, right) < _SYMBOLS:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self.parts[right][0]
        return False


class PairTable:
    """Vectorized version of `MergeTable.compatible`."""

    def __init__(self, table: MergeTable):
        self._never = len(table.parts)
        self._first, self._second = np.array(
            [parts or (0, 0) for parts in table.parts]
        ).T
        keys = np.append(
            (self._first * self._never + self._second)[_SYMBOLS:], self._never**2
        )
        self._keys = np.sort(keys)
        self._merged = np.argsort(keys) + _SYMBOLS

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token in `left` can be followed by the corresponding token in `right`."""
        is_compatible = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = self._never
        while len(pending):
            keys = left * np.int64(self._never) + right
            indices = np.searchsorted(self._keys, keys)
            is_unmerged = (self._keys[indices] != keys) | (
                self._merged[indices] >= rank_limit
            )
            has_parts = np.maximum(left, right) >= _SYMBOLS
            is_compatible[pending[is_unmerged & ~has_parts]] = True
            undecided = np.flatnonzero(is_unmerged & has_parts)
            pending = pending[undecided]
            left = left[undecided]
            right = right[undecided]
            undo_left = left > right
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._second[left], left)
            right = np.where(undo_left, right, self._first[right])
        return is_compatible


class _SearchState(NamedTuple):
    """Per-position state: the `longest` token starting there, the `chosen` token ending there, and a dead-end flag."""

    longest: np.ndarray
    chosen: np.ndarray
    is_dead: np.ndarray


class BacktrackingEncoder:
    """Encodes words with a backtracking search. Each task builds its own instance."""

    def __init__(self, table: MergeTable):
        self._marks_word_ends = table.marks_word_ends
        self._ids = np.array(table.ids, np.int32)
        self._pairs = PairTable(table)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(table.compatible)
        self._lengths = np.array(
            [len(pattern) for pattern in table.spellings], np.int32
        )
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, pattern in enumerate(table.spellings):
            self._matcher.add_word(pattern, token)
        self._matcher.make_automaton()
        self._shorter = np.array(
            [self._longest_proper_prefix(pattern) for pattern in table.spellings],
            np.int32,
        )

    def encode(self, words: Ragged) -> Ragged:
        """Encode each word's bytes as token IDs."""
        ends = words.offsets[1:] + np.arange(len(words))
        search = self._matches(words, ends)
        positions = (ends - words.counts)[words.counts > 0]
        tokens = search.longest[positions]
        while len(positions) >= _WORDS_IN_STEP:
            self._step(search, positions, tokens)
            positions = positions[tokens != _DONE]
            tokens = tokens[tokens != _DONE]
        for position, token in zip(positions.tolist(), tokens.tolist()):
            self._finish(search, position, token)
        token_ends = np.flatnonzero(search.chosen != _NONE)
        return Ragged(
            self._ids[search.chosen[token_ends]],
            np.append(0, np.searchsorted(token_ends, ends, "right")),
        )

    def _matches(self, words: Ragged, ends: np.ndarray) -> _SearchState:
        symbols = np.full(len(words.values) + len(words), _SYMBOLS, "<u2")
        symbols[concat_ranges(ends - words.counts, words.counts)] = words.values
        symbols[ends[words.counts > 0] - 1] += 256 if self._marks_word_ends else 0
        matches = self._matcher.iter(symbols.tobytes().decode("utf-16-le"))
        match_ends, tokens = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        # Matches are ordered by end position, so the longest match for each start is written last.
        longest = np.full(len(symbols), _DONE, np.int32)
        longest[match_ends + 1 - self._lengths[tokens]] = tokens
        return _SearchState(
            longest,
            np.full(len(symbols), _NONE, np.int32),
            np.zeros(len(symbols), bool),
        )

    def _step(
        self, search: _SearchState, positions: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Run one vectorized iteration of the `_finish` loop for all words, in place."""
        exhausted = np.flatnonzero(tokens == _NONE)
        active = np.flatnonzero(tokens != _NONE)
        popped_tokens = search.chosen[positions[exhausted]]
        search.chosen[positions[exhausted]], search.is_dead[positions[exhausted]] = (
            _NONE,
            True,
        )
        positions[exhausted] -= self._lengths[popped_tokens]
        tokens[exhausted] = self._shorter[popped_tokens]

        candidates = tokens[active]
        previous = search.chosen[positions[active]]
        ends = positions[active] + self._lengths[candidates]
        is_valid = ~search.is_dead[ends]
        pair_indices = np.flatnonzero(is_valid & (previous != _NONE))
        is_valid[pair_indices] = self._pairs.compatible(
            previous[pair_indices], candidates[pair_indices]
        )
        search.chosen[ends[is_valid]], positions[active[is_valid]] = (
            candidates[is_valid],
            ends[is_valid],
        )
        tokens[active] = np.where(
            is_valid, search.longest[ends], self._shorter[candidates]
        )

    def _finish(self, search: _SearchState, position: int, token: int) -> None:
        """Finish encoding one word, resuming at `position` with `token` as the next candidate."""
        longest, chosen, is_dead, lengths, shorter = map(
            memoryview, (*search, self._lengths, self._shorter)
        )
        while token != _DONE:
            previous = chosen[position]
            if token == _NONE:
                chosen[position], is_dead[position] = _NONE, True
                position = position - lengths[previous]
                token = shorter[previous]
            elif is_dead[position + lengths[token]] or (
                previous != _NONE and not self._compatible(previous, token)
            ):
                token = shorter[token]
            else:
                position += lengths[token]
                chosen[position], token = token, longest[position]

    def _longest_proper_prefix(self, pattern: str) -> int:
        prefixes = (pattern[:length] for length in range(len(pattern) - 1, 0, -1))
        return next(
            (
                self._matcher.get(prefix)
                for prefix in prefixes
                if prefix in self._matcher
            ),
            _NONE,
        )


@dataclass(frozen=True)
class BpeCodec:
    """A byte-level BPE tokenizer that uses `tokenizers` only for normalization and pre-tokenization.

    Encoding and decoding are row-wise expressions on one column, so duplicate rows, other columns and empty tables
    need no special handling.
    """

    table: MergeTable
    splitter: WordSplitter
    added_ids: tuple[int, ...]
    decoded: Ragged
    separator: bytes

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "BpeCodec":
        """Load a `tokenizers` JSON file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, name
        )
        return cls.from_json(path.read_text(encoding="utf-8"))

    @classmethod
    def from_json(cls, text: str) -> "BpeCodec":
        """Parse a `tokenizers` JSON config. Raise `ValueError` for settings this encoder cannot reproduce exactly."""
        settings = json.loads(text)
        if unsupported := _find_unsupported_settings(settings):
            raise ValueError(f"the tokenizer uses {', '.join(unsupported)}")
        model = settings["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        splitter_settings = settings | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        vocabulary = model["vocab"] | added
        separator = b"" if settings["decoder"] else b" "
        # The last entry stays empty for out-of-vocabulary IDs.
        decoded = [b""] * (max(vocabulary.values()) + 2)
        for name, token_id in vocabulary.items():
            token_bytes = (
                name.encode()
                if separator or name in added
                else name.translate(CODEPOINT_TO_BYTE).encode("latin-1")
            )
            decoded[token_id] = token_bytes + separator
        table = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        splitter = WordSplitter(
            Tokenizer.from_str(json.dumps(splitter_settings)), tuple(added)
        )
        return cls(
            table,
            splitter,
            tuple(added.values()),
            Ragged.from_arrow(pa.array(decoded)),
            separator,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token IDs. Null or empty text yields an empty array.

        Special tokens are not inserted, but any that appear literally in the text map to their IDs. Truncation and
        padding are never applied. Invalid UTF-8 is read as U+FFFD.
        """

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = BacktrackingEncoder(self.table)
            for texts in batches:
                ids = Ragged.joined(
                    [
                        self._ids(chunk, encoder)
                        for chunk in _iter_slices(texts, _TEXT_BYTES_AT_ONCE)
                    ]
                )
                yield pa.ListArray.from_arrays(
                    pa.array(ids.offsets, pa.int32()), ids.values
                )

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, including special tokens. A null array yields an empty string.

        If the tokenizer has no decoder, token strings are joined with spaces. Null and unknown
        IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        @arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            slices = slices_by_size(lengths, _IDS_AT_ONCE)
            return pa.concat_arrays(
                [
                    _decode_token_lists(
                        id_lists[rows], lengths[rows], decoded, separator
                    )
                    for rows in slices
                ]
            )

        decoded, separator = self.decoded, self.separator
        return make_valid_utf8(bpe_decode(ids).cast("string"))

    def _ids(self, texts: pa.Array, encoder: BacktrackingEncoder) -> Ragged:
        word_indices, words = self.splitter.split(texts)
        added = Ragged(
            np.array(self.added_ids, np.int32), np.arange(len(self.added_ids) + 1)
        )
        encoded = (
            encoder.encode(Ragged.from_arrow(chunk))
            for chunk in _iter_slices(words, _WORD_BYTES_AT_ONCE)
        )
        ids_by_word = Ragged.joined([added, *encoded])
        rows = np.arange(len(word_indices))
        parts = (
            word_indices.take(rows[chunk])
            for chunk in slices_by_size(word_indices.counts, _IDS_AT_ONCE)
        )
        return Ragged.joined([part.expanded(ids_by_word) for part in parts])


def _iter_slices(array: pa.Array, size: int) -> Iterator[pa.Array]:
    return (
        array[rows]
        for rows in slices_by_size(
            pc.binary_length(array).fill_null(0).to_numpy(), size
        )
    )


def _decode_token_lists(
    id_lists: pa.Array, lengths: np.ndarray, decoded: Ragged, separator: bytes
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decoded) - 1
    texts = Ragged.from_counts(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id), lengths
    ).expanded(decoded)
    return pa.array(
        [text.removesuffix(separator) for text in texts.to_arrow().to_pylist()],
        pa.binary(),
    )


def _find_unsupported_settings(settings: dict) -> list[str]:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "words that are not byte-level": pre_tokenizer.get(
            "pretokenizers", [pre_tokenizer]
        )[-1].get("type")
        != "ByteLevel",
        "a decoder that is not byte-level": settings["decoder"]
        and settings["decoder"]["type"] != "ByteLevel",
        "an added token with a space": any(
            " " in token["content"] for token in settings["added_tokens"]
        ),
    }
    checks |= {
        option: model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    }
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        checks[f"an added token with {option}"] = any(
            token[option] for token in settings["added_tokens"]
        )
    return [name for name, is_used in checks.items() if is_used]
