"""Removing passages that an earlier document already holds, found by recompression.

Recompression (Jeż, 2015) rewrites a text in passes that replace runs of one symbol, and pairs of a "left"
and a "right" symbol, by new symbols. Here a symbol's name is a hash of its parts and its side is a bit of
its name, so all tasks agree on both without exchanging a dictionary. Equal passages then get equal symbols
except near their ends. The longest symbol that a window's own words determine is its *anchor*: equal
windows have equal anchors, and neighbouring windows mostly share theirs.

Only one row per *stretch* of windows with one anchor is shuffled. A stretch whose anchor no other document
has is new. One that equals the stretch of the anchor's first document is a repeat. The few others lie at
the ends of repeats and are verified window by window.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, min_by, struct

from ledgerloom.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    changes,
    chunks,
    mix64,
    concat_ranges,
    iter_text_slices,
    explode_structs,
    window_hashes,
    word_hashes,
    word_spans,
)
from ledgerloom.llm.frames import (
    DOC_KEY,
    join_results,
    doc_key,
    with_shuffle_hash_hint,
    keyed_texts,
    with_group_summary,
)
from ledgerloom.storage.scratch import materialize, staged

_SEGMENTS_SCHEMA = (
    "doc_id long, version int, anchor long, content long, start int, stop int"
)
_PAIR_PASSES_PER_RUN_PASS = 6
_LENGTH_BITS = 8
_WINDOW_BATCH_SIZE = 1 << 17


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the word spans `[start, stop)` covered by windows that also appear under a smaller `doc_id`.

    Spans are keyed by `doc_id` and `version`, and may overlap. There are no false negatives. Two windows of
    `window` words are considered equal if their anchors and 64-bit hashes match.
    """
    texts = keyed_texts(docs).dropna()
    doc_id = col("doc_id")
    content = col("content")
    doc_aggs = {"first_doc": F.min(doc_id), "last_doc": F.max(doc_id)}
    content_aggs = {
        "first_content": min_by(content, doc_id),
        "varies": F.min(content) != F.max(content),
    }
    is_shared = col("first_doc") < col("last_doc")
    is_later = doc_id > col("first_doc")
    is_duplicate = is_later & (content == col("first_content"))
    span_cols = [*DOC_KEY, "start", "stop"]
    with ExitStack() as stack:
        with (
            staged(
                texts.mapInArrow(
                    partial(_iter_segments, window=window), _SEGMENTS_SCHEMA
                ),
                "stretches",
            ) as segments,
            with_group_summary(
                segments, ["anchor"], doc_aggs | content_aggs, is_shared
            ) as shared,
        ):
            classified = shared.filter(is_duplicate | col("varies")).select(
                *span_cols, "anchor", is_duplicate.alias("is_copy")
            )
            candidates = stack.enter_context(staged(classified, "suspects"))
        unverified = candidates.filter(~col("is_copy")).groupBy(*DOC_KEY)
        unverified = unverified.agg(
            collect_set(struct("anchor", "start", "stop")).alias("stretches")
        )
        windows = texts.join(
            with_shuffle_hash_hint(unverified), list(DOC_KEY)
        ).mapInArrow(partial(_iter_windows, window=window), _SEGMENTS_SCHEMA)
        windows = stack.enter_context(staged(windows, "windows"))
        verified = stack.enter_context(
            with_group_summary(windows, ["anchor", "content"], doc_aggs, is_shared)
        )
        return materialize(
            candidates.filter("is_copy")
            .select(span_cols)
            .union(verified.filter(is_later).select(span_cols)),
            "spans",
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate passages and return `doc_id`, `n_words`, `n_removed` and `text` for each input row.

    A word is removed if it is part of `window` consecutive words that also appear in a document with a smaller
    id. The remaining words are joined with single spaces. Windows are compared on the original input, so the
    first document containing a passage keeps it, and repeats within a document or across rows with the same id
    are kept. Rows with a null id neither lose words nor cause removals elsewhere. Null text becomes empty.
    Texts are never truncated, other columns are dropped, and empty input returns no rows.
    """
    spans = (
        find_repeated_spans(docs, window)
        .groupBy(*DOC_KEY)
        .agg(collect_set(struct("start", "stop")).alias("spans"))
    )
    docs_with_spans = join_results(
        docs.select("doc_id", "text"),
        with_shuffle_hash_hint(spans),
        doc_key(),
        _spans_to_remove,
    )
    return docs_with_spans.mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string"
    )


def compute_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window starting at each word, packed as symbol length followed by truncated hash.

    A symbol is a candidate for every window that contains the words it depends on. Each candidate is recorded on
    two power-of-two ranges of windows in a sparse table, then the maxima are propagated down to single windows.
    """
    sparse_table = np.zeros((window.bit_length(), len(words)), np.uint64)
    for hashes, lengths, low, high in _iter_symbols(words, window):
        eligible = np.flatnonzero(high - low <= window)
        first = np.maximum(high[eligible] - window, 0)
        stop = low[eligible] + 1
        rank = np.minimum(lengths[eligible], (1 << _LENGTH_BITS) - 1).astype(np.uint64)
        candidates = rank << np.uint64(64 - _LENGTH_BITS) | hashes[
            eligible
        ] >> np.uint64(_LENGTH_BITS)
        level = np.frexp(stop - first)[1].astype(np.int64) - 1
        np.maximum.at(sparse_table.ravel(), level * len(words) + first, candidates)
        np.maximum.at(
            sparse_table.ravel(), level * len(words) + stop - (1 << level), candidates
        )
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << level - 1
        lower_level = sparse_table[level - 1]
        np.maximum(lower_level, sparse_table[level], out=lower_level)
        np.maximum(
            lower_level[half:], sparse_table[level, :-half], out=lower_level[half:]
        )
    return sparse_table[0]


def _iter_symbols(hashes: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each pass's new symbols: hashes, lengths in words, and the word range `low:high` each depends on.

    A symbol depends on its parts and on every neighbour inspected to build it. Sentinel neighbours at both
    ends of the input are placed too far away to fit in any window.
    """
    lengths = np.ones(len(hashes), np.int32)
    low = np.arange(len(hashes), dtype=np.int32)
    high = low + 1
    left_sentinel = np.int32([-window - 1])
    right_sentinel = np.int32([len(hashes) + window + 1])
    yield hashes, lengths, low, high
    for pass_no in range(64):
        if not (high - low <= window).any():
            return
        if pass_no % (_PAIR_PASSES_PER_RUN_PASS + 1) == 0:
            first = np.flatnonzero(changes(hashes))
            last = np.append(first[1:], len(hashes)) - 1
            merged = np.flatnonzero(last > first)
            second_part = (last - first)[merged].astype(np.uint64)
            depends_on_left = 1
            depends_on_right = 1
        else:
            is_left = (hashes >> np.uint64(pass_no) & np.uint64(1)).astype(bool)
            first = np.flatnonzero(np.append(True, ~is_left[:-1] | is_left[1:]))
            last = np.append(first[1:], len(hashes)) - 1
            merged = np.flatnonzero(last > first)
            second_part = hashes[last[merged]]
            depends_on_left = ~is_left[first]
            depends_on_right = is_left[last]
        low = np.concatenate([left_sentinel, low])[first + 1 - depends_on_left]
        high = np.concatenate([high, right_sentinel])[last + depends_on_right]
        hashes = hashes[first]
        lengths = np.diff(np.cumsum(lengths, dtype=np.int32)[last], prepend=np.int32(0))
        hashes[merged] = mix64(hashes[merged] * HASH_MULTIPLIER + second_part)
        yield hashes[merged], lengths[merged], low[merged], high[merged]


def _iter_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per segment.

    An anchor depends only on its window, so short texts are recompressed together and long ones in chunks.
    """
    for batch in iter_text_slices(batches):
        words = word_hashes(Ragged.from_arrow(batch["text"]))
        counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        rows = np.repeat(np.arange(len(words)), counts)
        if len(starts):
            anchor = np.empty_like(words.values)
            for chunk in chunks(len(anchor), _WINDOW_BATCH_SIZE):
                extended_chunk = slice(chunk.start, chunk.stop + window)
                anchor[extended_chunk] = compute_anchors(
                    words.values[extended_chunk], window
                )
            anchor = anchor[starts]
            first = np.flatnonzero(changes(anchor) | changes(rows))
            content_hash = np.add.reduceat(
                window_hashes(words.values, window)[starts], first
            )
            yield _build_segment_batch(
                batch,
                rows,
                starts - words.offsets[rows],
                first,
                anchor[first],
                content_hash,
                window,
            )


def _iter_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Expand the segments in `stretches` into windows. Identical adjacent windows (a repeated word) share a row."""
    for batch in iter_text_slices(batches):
        words = word_hashes(Ragged.from_arrow(batch["text"]))
        rows, (anchor, start, stop) = explode_structs(batch["stretches"])
        counts = stop - start - window + 1
        rows = np.repeat(rows, counts)
        anchor = np.repeat(anchor, counts)
        starts = concat_ranges(start, counts)
        content_hash = window_hashes(words.values, window)[starts + words.offsets[rows]]
        first = np.flatnonzero(
            changes(content_hash) | changes(np.repeat(np.arange(len(counts)), counts))
        )
        yield _build_segment_batch(
            batch, rows, starts, first, anchor[first], content_hash[first], window
        )


def _build_segment_batch(
    batch, rows, starts, first, anchor, content_hash, window
) -> pa.RecordBatch:
    """Build a batch with one row per run of windows, where `first` holds the start index of each run."""
    last = np.append(first[1:], len(starts)) - 1
    return pa.record_batch(
        {
            **{name: batch[name].take(rows[first]) for name in DOC_KEY},
            "anchor": anchor.view(np.int64),
            "content": content_hash.view(np.int64),
            "start": starts[first].astype(np.int32),
            "stop": (starts[last] + window).astype(np.int32),
        }
    )


def _spans_to_remove(row: Column, found: Column) -> dict[str, Column]:
    return {"doc_id": row.doc_id.cast("long"), "spans": found.spans}


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        text = Ragged.from_arrow(batch["text"])
        words, lengths = word_spans(text)
        rows, bounds = explode_structs(batch["spans"])
        start_counts, stop_counts = (
            np.bincount(words.offsets[rows] + bound, minlength=len(lengths) + 1)
            for bound in bounds
        )
        keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
        # Splitting at word boundaries gives alternating words and separators, with words at even indices.
        offsets = np.append(
            np.column_stack([words.values, words.values + lengths]), len(text.values)
        ).astype(np.int32)
        tokens = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text.values)
        )
        retained = Ragged.from_counts(
            2 * np.flatnonzero(keep_mask), words.totals(keep_mask)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                retained.offsets.astype(np.int32), tokens.take(retained.values)
            ),
            " ",
        )
        counts = {"n_words": words.counts, "n_removed": words.counts - retained.counts}
        yield pa.record_batch({"doc_id": batch["doc_id"], **counts, "text": joined})
