"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item and a long document that contains it have a Jaccard similarity near zero, so plain MinHash misses
the pair. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, which bounds the gap between
containment and similarity. For each partition, documents are sketched in blocks the size of its smallest
possible item. An item and a document form a candidate pair when any block shares a MinHash value with the
item, and candidates are verified against all shingles of the document.

Many benchmark items may share a prefix. Common shingles are therefore excluded from item sketches, so that a
document containing only the prefix does not become a candidate for those items.

The search does not shuffle documents. The benchmark is indexed in size-bounded chunks, with one scan per chunk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    Ragged,
    changes,
    normalize_texts,
    minhash_multipliers,
    concat_ranges,
    shingle_hashes,
    iter_text_slices,
    word_hashes,
)
from ledgerloom.llm.frames import join_results
from ledgerloom.operators.frames import union_all
from ledgerloom.storage.scratch import materialize

# Maximum bytes of benchmark text per index. Bounds memory use on the driver and in each task.
INDEX_TEXT_BYTES = 16 << 20
MISS_PROBABILITY = 1e-6
_MATCHES_SCHEMA = "doc_id long, item_id long, shared_shingles long, item_shingles long"
# Shingles that appear in more than this many items are excluded from the sketches.
_COMMON_SHINGLE_THRESHOLD = 16

# Unicode blocks of scripts written without spaces (Thai, Lao, Myanmar, Khmer, kana, Han), and their punctuation.
_UNSPACED_SCRIPT_PATTERN = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
_WIDE_PUNCTUATION = "[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]"


@dataclass(frozen=True)
class SizePartition:
    """MinHash index of sets with `block` to `2 * block - 1` shingles, stored as sorted `keys` and their `items`."""

    block: int
    permutations: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    may_match: np.ndarray

    @classmethod
    def of(
        cls,
        shingle_sets: Ragged,
        items: np.ndarray,
        block_size: int,
        min_containment: float,
    ) -> "SizePartition":
        """Build a partition with enough permutations to keep the false negative rate within `MISS_PROBABILITY`.

        A permutation collides if the set's minimum shingle is in the document and is also its block's minimum.
        If a document contains `min_containment` of the set, at any positions, the collision probability is at
        least `min_containment / 2`. A singleton set always collides.
        """
        num_permutations = (
            1
            if block_size == 1
            else math.ceil(
                math.log(MISS_PROBABILITY) / math.log(1 - min_containment / 2)
            )
        )
        permutations = minhash_multipliers(num_permutations)
        hashes = shingle_sets.values.astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, shingle_sets.offsets[:-1])
                for multiplier in permutations
            ]
        )
        keys = (np.arange(len(permutations))[:, None] << 32 | minhashes).ravel()
        may_match = np.zeros(1 << min(keys.size.bit_length() + 7, 25), bool)
        may_match[minhashes % len(may_match)] = True
        order = np.argsort(keys)
        return cls(
            block_size,
            permutations,
            keys[order],
            items[order % len(items)].astype(np.int32),
            may_match,
        )

    def hits(self, doc_shingles: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the document row index and key of every block MinHash found in this partition."""
        block_counts = -(-doc_shingles.counts // self.block)
        starts = concat_ranges(doc_shingles.offsets[:-1], block_counts, self.block)
        rows = np.repeat(np.arange(len(doc_shingles)), block_counts)
        shingle_indices = np.minimum(
            starts + np.arange(self.block)[:, None], doc_shingles.offsets[rows + 1] - 1
        )
        hashes = doc_shingles.values.astype(np.uint32)[shingle_indices]
        minhashes = np.stack(
            [(hashes * multiplier).min(axis=0) for multiplier in self.permutations]
        )
        permutation_indices, block_indices = np.nonzero(
            self.may_match.take(minhashes & np.uint32(len(self.may_match) - 1))
        )
        keys = permutation_indices << 32 | minhashes[permutation_indices, block_indices]
        is_match = self.keys.take(np.searchsorted(self.keys, keys), mode="clip") == keys
        return rows[block_indices[is_match]], keys[is_match]

    def candidates(self, doc_shingles: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and candidate items of each document with a MinHash collision."""
        rows, keys = self.hits(doc_shingles)
        order = np.argsort(rows)
        row_starts = np.flatnonzero(changes(rows[order]))
        for row, row_keys in zip(
            rows[order][row_starts],
            map(np.unique, np.split(keys[order], row_starts[1:])),
        ):
            start = np.searchsorted(self.keys, row_keys)
            stop = np.searchsorted(self.keys, row_keys, "right")
            yield row, np.unique(self.items[concat_ranges(start, stop - start)])


@dataclass(frozen=True)
class WidthGroup:
    """The `items` whose shingles have `width` words, with their shingle sets and size partitions."""

    width: int
    items: np.ndarray
    sets: Ragged
    partitions: tuple[SizePartition, ...]

    @classmethod
    def of(
        cls, words: Ragged, items: np.ndarray, width: int, threshold: float
    ) -> "WidthGroup":
        shingle_sets = shingle_hashes(words.take(items), width).distinct()
        sketch_sets, item_indices, min_containments = _discriminative_sets(
            shingle_sets, threshold
        )
        block_sizes = 1 << np.frexp(sketch_sets.counts)[1] - 1
        partitions = []
        for block_size in np.unique(block_sizes).tolist():
            set_indices = np.flatnonzero(block_sizes == block_size)
            partitions.append(
                SizePartition.of(
                    sketch_sets.take(set_indices),
                    item_indices[set_indices],
                    block_size,
                    min_containments[set_indices].min(),
                )
            )
        return cls(width, items, shingle_sets, tuple(partitions))

    def overlaps(self, words: Ragged) -> Iterator[np.ndarray]:
        """Yield arrays with one row per candidate pair: document index, item index, shared and item shingle counts."""
        doc_shingles = shingle_hashes(words, self.width)
        for partition in self.partitions:
            for row, item_indices in partition.candidates(doc_shingles):
                sorted_shingles = np.sort(doc_shingles[row])
                item_sets = self.sets.take(item_indices)
                shared_counts = item_sets.totals(
                    sorted_shingles.take(
                        np.searchsorted(sorted_shingles, item_sets.values), mode="clip"
                    )
                    == item_sets.values
                )
                yield np.column_stack(
                    [
                        np.full(len(item_indices), row),
                        self.items[item_indices],
                        shared_counts,
                        item_sets.counts,
                    ]
                )


@dataclass(frozen=True)
class ItemIndex:
    """Search index for one chunk of a benchmark. An item shorter than the shingle width becomes a single shingle."""

    item_ids: pa.Array
    groups: tuple[WidthGroup, ...]
    threshold: float

    @classmethod
    def of(cls, items: pa.Table, width: int, threshold: float) -> "ItemIndex":
        words = _words(items["text"])
        widths = np.minimum(words.counts, width)
        groups = (
            WidthGroup.of(
                words, np.flatnonzero(widths == group_width), group_width, threshold
            )
            for group_width in np.unique(widths[widths > 0]).tolist()
        )
        return cls(items["item_id"].combine_chunks(), tuple(groups), threshold)

    def overlaps(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the `WidthGroup.overlaps` results of every group."""
        words = _words(texts)
        return (rows for group in self.groups for rows in group.overlaps(words))

    def matches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the `overlaps` whose containment meets the threshold."""
        return (
            rows[rows[:, 2] / rows[:, 3] >= self.threshold]
            for rows in self.overlaps(texts)
        )


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    index_text_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Return the document-item pairs where the document contains at least `threshold` of the item's distinct shingles.

    `benchmark_df` has `item_id` and `text`. The result has `doc_id`, `item_id`, `shared_shingles`,
    `item_shingles` and `containment`. A shingle is `width` lowercased words, with ASCII punctuation treated as
    whitespace; in scripts without spaces, such as Chinese, each character is a word. A shorter item matches when
    all its words appear consecutively. The false negative probability is below `MISS_PROBABILITY`.

    Null texts and texts without words match nothing. Items are deduplicated, each duplicate document row produces
    its own matches, and null ids are passed through. Texts are never truncated, other columns are dropped, and
    empty input produces no rows.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    match_dfs = [
        materialize(
            texts_df.mapInArrow(partial(_match_batches, index=index), _MATCHES_SCHEMA),
            "benchmark-matches",
        )
        for index in _build_indexes(benchmark_df, threshold, width, index_text_bytes)
    ]
    return union_all(match_dfs).withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    index_text_bytes: int = INDEX_TEXT_BYTES,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `docs_df` that have no `find_benchmark_items` match, unchanged and regardless of their ids.

    If texts were trimmed upstream, too little of an item may remain to be detected. Pass the untrimmed texts as
    `originals` to also drop every row that shares a `doc_id` with a contaminated original.
    """

    def anti_join(df: DataFrame, keys_df: DataFrame, join_key: Column) -> DataFrame:
        keys_df = materialize(keys_df.toDF("key").distinct(), "contaminated")
        return join_results(
            df, keys_df, {"key": join_key}, keep=lambda row, result: result.isNull()
        )

    # A task holds one index at a time, so matches from the remaining indexes are materialized and dropped together.
    indexes = _build_indexes(benchmark_df, threshold, width, index_text_bytes)
    clean_df = docs_df.filter(_is_uncontaminated(next(indexes)))
    row_hash = sha2(to_json(struct("doc_id", "text")), 256)
    if contaminated_key_dfs := [
        materialize(
            docs_df.filter(~_is_uncontaminated(index)).select(row_hash.alias("key")),
            "hits",
        )
        for index in indexes
    ]:
        clean_df = anti_join(clean_df, union_all(contaminated_key_dfs), row_hash)
    if originals is not None:
        original_matches_df = find_benchmark_items(
            originals, benchmark_df, threshold, width, index_text_bytes
        )
        clean_df = anti_join(
            clean_df, original_matches_df.select("doc_id"), col("doc_id").cast("long")
        )
    return clean_df


def _words(texts: pa.Array) -> Ragged:
    normalized = normalize_texts(texts)
    if normalized.values.max(initial=0) >= "\u0e00".encode()[0]:
        without_punctuation = pc.replace_substring_regex(
            normalized.to_arrow().view(pa.string()), _WIDE_PUNCTUATION, " "
        )
        normalized = Ragged.from_arrow(
            pc.replace_substring_regex(
                without_punctuation, _UNSPACED_SCRIPT_PATTERN, r" \0 "
            )
        )
    return word_hashes(normalized)


def _discriminative_sets(
    shingle_sets: Ragged, threshold: float
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the sets to sketch, the item index of each, and each set's minimum containment in a matching document.

    An item normally has one set: its rare shingles. If a match could be missing more than half of those, the item
    instead gets a singleton set for each of its `max_missing + 1` rarest shingles, so every match contains at least one.
    """
    _, inverse_indices, frequencies = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    rarest_first = shingle_sets.values[
        np.lexsort((frequencies[inverse_indices], shingle_sets.rows))
    ]
    rare_counts = shingle_sets.totals(
        frequencies[inverse_indices] <= _COMMON_SHINGLE_THRESHOLD
    )
    max_missing = np.minimum(
        ((1 - threshold) * shingle_sets.counts + 1e-6).astype(np.int64),
        shingle_sets.counts - 1,
    )
    is_single_set = (rare_counts == shingle_sets.counts) | (
        rare_counts >= np.maximum(2 * max_missing, 1)
    )
    selected_counts = np.where(is_single_set, rare_counts, max_missing + 1)
    item_indices = np.repeat(
        np.arange(len(shingle_sets)), np.where(is_single_set, 1, selected_counts)
    )
    sketch_sets = Ragged.from_counts(
        rarest_first[concat_ranges(shingle_sets.offsets[:-1], selected_counts)],
        np.where(is_single_set, selected_counts, 1)[item_indices],
    )
    return (
        sketch_sets,
        item_indices,
        np.where(is_single_set, 1 - max_missing / selected_counts, 1)[item_indices],
    )


def _is_uncontaminated(index: ItemIndex) -> Column:
    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_masks = []
        for batch in iter_text_slices([pa.record_batch({"text": texts})]):
            clean_masks.append(np.ones(batch.num_rows, bool))
            for matches in index.matches(batch["text"]):
                clean_masks[-1][matches[:, 0]] = False
        return pa.array(np.concatenate(clean_masks))

    return is_clean("text")


def _build_indexes(
    benchmark_df: DataFrame, threshold: float, width: int, max_bytes: int
) -> Iterator[ItemIndex]:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    items_df = (
        benchmark_df.select(col("item_id").cast("long"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    return (
        ItemIndex.of(chunk_df.toArrow(), width, threshold)
        for chunk_df in _partition_by_size(items_df, max_bytes)
    )


def _partition_by_size(
    items_df: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition `items_df` until each chunk fits in `max_bytes` or is a single item."""
    num_items, total_bytes = items_df.agg(
        count("*"), F.sum(octet_length("text") + 16)
    ).first()
    if num_items <= 1 or total_bytes <= max_bytes:
        yield items_df
        return
    num_buckets = math.ceil(1.1 * total_bytes / max_bytes)
    for bucket in range(num_buckets):
        in_bucket = (
            pmod(xxhash64("item_id", "text", lit(depth)), lit(num_buckets)) == bucket
        )
        if not items_df.filter(in_bucket).isEmpty():
            yield from _partition_by_size(
                items_df.filter(in_bucket), max_bytes, depth + 1
            )


def _match_batches(
    batches: Iterator[pa.RecordBatch], index: ItemIndex
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        if matches := list(index.matches(batch["text"])):
            rows, item_indices, shared_counts, item_sizes = np.concatenate(matches).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "item_id": index.item_ids.take(item_indices),
                    "shared_shingles": shared_counts,
                    "item_shingles": item_sizes,
                }
            )
