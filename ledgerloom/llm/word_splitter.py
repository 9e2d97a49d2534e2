"""Pre-tokenize a batch of texts for a byte-level tokenizer, so that each distinct word is encoded once.

The tokenizer's normalizer and pre-tokenizer are exact but slow. The fast path splits texts into spans at safe word
boundaries, deduplicates the spans, and treats any span of only Latin letters as a single word. Only the remaining
spans go through the tokenizer. The fast path is disabled if it changes the words produced for a probe text.
"""

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import Ragged

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
)

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WORD_TERMINATORS = '.,;:!?)"\n'
_PROBE_TEXT = f"It's  a camelCase test, isn't it ?\n 12 345 é \t. .\n\nA {_LATIN_LETTERS} {'é'.join(_WORD_TERMINATORS)}x.y...z\n"
# This byte never occurs in valid UTF-8, so it distinguishes added tokens from regular words.
_ADDED_TOKEN_MARKER = b"\xff"


@dataclass(frozen=True)
class WordSplitter:
    """Splits text using the normalizer and pre-tokenizer of `rules`. An `added` token is always a separate word."""

    rules: Tokenizer
    added: tuple[str, ...]

    def split(self, texts: pa.Array) -> tuple[Ragged, pa.Array]:
        """Return the word IDs of each text and the distinct words as bytes. Added tokens take the lowest IDs."""
        return self._split(texts, self._allows_shortcuts)

    def _split(self, texts: pa.Array, shortcuts: bool) -> tuple[Ragged, pa.Array]:
        text_bytes = Ragged.from_arrow(texts)
        is_start = (
            self._cuts(text_bytes)
            if shortcuts
            else np.zeros(len(text_bytes.values), bool)
        )
        is_start[text_bytes.offsets[:-1][text_bytes.counts > 0]] = True
        starts = np.flatnonzero(is_start)
        encoded_spans = (
            Ragged(text_bytes.values, np.append(starts, len(text_bytes.values)))
            .to_arrow()
            .dictionary_encode()
        )
        is_latin = pc.match_substring_regex(
            encoded_spans.dictionary.view(pa.string()), rf"^ ?[{_LATIN_LETTERS}]+\z"
        )
        is_latin = is_latin.to_numpy(zero_copy_only=False) & shortcuts

        latin_words = self._as_words(
            encoded_spans.dictionary.filter(is_latin).view(pa.string())
        )
        fallback_words = pa.array(
            map(self._words, encoded_spans.dictionary.filter(~is_latin).to_pylist()),
            pa.list_(pa.binary()),
        )
        added_tokens = pa.array(
            [_ADDED_TOKEN_MARKER + token.encode() for token in self.added], pa.binary()
        )
        words = pa.concat_arrays(
            [added_tokens, latin_words, fallback_words.flatten()]
        ).dictionary_encode()
        counts = np.concatenate(
            [
                np.ones(len(latin_words), np.int32),
                pc.list_value_length(fallback_words).to_numpy(),
            ]
        )
        span_id_map = (
            np.where(
                is_latin, np.cumsum(is_latin), len(latin_words) + np.cumsum(~is_latin)
            )
            - 1
        )
        span_ids = Ragged(
            span_id_map[encoded_spans.indices.to_numpy()],
            np.searchsorted(starts, text_bytes.offsets),
        )
        word_ids = span_ids.expanded(
            Ragged.from_counts(words.indices.to_numpy()[len(added_tokens) :], counts)
        )
        return word_ids, words.dictionary[len(added_tokens) :]

    def _cuts(self, text_bytes: Ragged) -> np.ndarray:
        """Return a boolean mask of the bytes that start a span.

        A span starts at a space after a known non-space character, or at a word terminator after a Latin letter.
        If the tokenizer drops spaces, every space and every line start is a boundary.
        """
        data = text_bytes.values
        padded = np.concatenate([np.zeros(2, np.uint8), text_bytes.values])
        # Prevent a text's last byte from being read as part of the next text's first character.
        padded[text_bytes.offsets + 1] = 0
        preceding_pairs = padded[:-2].astype(np.uint16) << 8 | padded[1:-1]
        is_start = data == ord(" ")
        if self._drops_spaces:
            is_start |= padded[1:-1] == ord("\n")
        else:
            is_start[is_start] = _ends_with(
                preceding_pairs[is_start],
                map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x800)]),
            )
        terminator_indices = np.flatnonzero(
            np.isin(np.arange(256), list(_WORD_TERMINATORS.encode()))[data]
        )
        is_start[terminator_indices] |= _ends_with(
            preceding_pairs[terminator_indices], _LATIN_LETTERS
        )
        return is_start

    def _as_words(self, latin_spans: pa.Array) -> pa.Array:
        latin_spans = (
            pc.utf8_lower(latin_spans) if self._words(b"A") == [b"a"] else latin_spans
        )
        return (
            pc.ascii_ltrim(latin_spans, " ") if self._drops_spaces else latin_spans
        ).view(pa.binary())

    def _words(self, span: bytes) -> list[bytes]:
        normalizer = self.rules.normalizer
        pre_tokenizer = self.rules.pre_tokenizer
        words = []
        for index, part in enumerate(
            self._added_pattern.split(span.decode(errors="replace"))
        ):
            if index % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            else:
                pre_tokens = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                )
                words += [
                    word.translate(CODEPOINT_TO_BYTE).encode("latin-1")
                    for word, _ in pre_tokens
                ]
        return words

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _drops_spaces(self) -> bool:
        return self._words(b" a") == [b"a"]

    @cached_property
    def _allows_shortcuts(self) -> bool:
        probe = "a".join([_PROBE_TEXT, *self.added]).encode()
        word_ids, words = self._split(pa.array([probe]), shortcuts=True)
        vocabulary = [
            *(_ADDED_TOKEN_MARKER + token.encode() for token in self.added),
            *words.to_pylist(),
        ]
        return [vocabulary[word_id] for word_id in word_ids[0]] == self._words(probe)


def _ends_with(byte_pairs: np.ndarray, characters: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that end with one of `characters`, which must be one or two bytes in UTF-8."""
    lookup = np.zeros((256, 256), bool)
    for *lead, last in map(str.encode, characters):
        lookup[lead or slice(None), last] = True
    return lookup.ravel()[byte_pairs]
