"""Exact hard negative mining for contrastive training, using the threshold algorithm (Fagin, Lotem and Naor).

Each shard of rows is sorted once per dimension. An anchor scans each sorted list from the end determined by the
sign of its component, and every row encountered is fetched and fully scored. The last values read give a
*threshold*, an upper bound on the score of any unseen row. A top-k search within a score *window* stops once the
threshold is strictly below the kth score, since an equal score could still win the tie-break on id.

Rows are partitioned into shards and anchors into blocks, both of bounded size. A task searches one shard for one
block and emits only each window's top rows. Nothing is broadcast or collected. The first pass finds the
positives, whose scores define the windows that the second pass searches for negatives.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import chunks, concat_ranges, explode_structs
from ledgerloom.operators.ranking import keep_first, top_k
from ledgerloom.storage.scratch import materialize, staged

_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 64, 1024
_SCORE_LIMIT = 2**62
# Below this limit, floating-point sums of integers are exact and much faster than integer arithmetic.
_EXACT_DOUBLE_LIMIT = 2**52


class ScoreWindows(NamedTuple):
    """Inclusive score ranges, each associated with one anchor."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Hits(NamedTuple):
    """Rows that fall within score windows, with their scores."""

    window: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def best(self, other: "Hits", k: int) -> tuple["Hits", "Hits"]:
        """Merge with `other` and return each window's top `k` hits and `k`th hit, by descending score, then row."""
        merged = np.concatenate([self, other], axis=1)
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        rank = np.arange(1, merged.shape[1] + 1) - np.searchsorted(merged[0], merged[0])
        return Hits(*merged[:, rank <= k]), Hits(*merged[:, rank == k])


class SortedLists:
    """Integer vectors with one list of row indices per dimension, sorted ascending by that component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.argsort(vectors, axis=0).astype(np.int32)
        self._extremes = np.abs(vectors.astype(float)).max(axis=0)

    def search(
        self,
        anchors: np.ndarray,
        windows: ScoreWindows,
        k: int,
        is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Hits:
        """Return each window's top `k` rows among those that pass `is_eligible(anchors, rows)` for its anchor.

        Anchors scan their lists in lockstep, doubling the depth each round, and share the fetched rows.
        """
        hits = Hits(*np.empty((3, 0), np.int64))
        min_scores = windows.low.copy()
        unseen = np.ones(len(self.vectors), bool)
        active_windows = np.flatnonzero(windows.low <= windows.high)
        dtype, depth = self._number_type(anchors), 0
        while len(active_windows) and unseen.any():
            active_anchors, window_to_anchor = np.unique(
                windows.anchor[active_windows], return_inverse=True
            )
            depths = slice(depth, depth := min(2 * depth + 1, len(unseen)))
            rows = self._sorted_access(anchors[active_anchors], depths)
            rows = rows[unseen[rows]]
            unseen[rows] = False
            for batch_rows in (
                rows[batch] for batch in chunks(len(rows), _ROWS_AT_ONCE)
            ):
                scores = (
                    anchors[active_anchors].astype(dtype)
                    @ self.vectors[batch_rows].astype(dtype).T
                )
                scores = scores.astype(np.int64)[window_to_anchor]
                in_window = (scores >= min_scores[active_windows, None]) & (
                    scores <= windows.high[active_windows, None]
                )
                window, row = np.nonzero(
                    in_window
                    & is_eligible(active_anchors[:, None], batch_rows)[window_to_anchor]
                )
                hits, kth_hits = hits.best(
                    Hits(active_windows[window], batch_rows[row], scores[window, row]),
                    k,
                )
                min_scores[kth_hits.window] = kth_hits.score
            active_windows = active_windows[
                self._thresholds(anchors[active_anchors], depth)[window_to_anchor]
                >= min_scores[active_windows]
            ]
        return hits

    def _sorted_access(self, anchors: np.ndarray, depths: slice) -> np.ndarray:
        top_rows = self.lists[::-1][depths, (anchors >= 0).any(axis=0)]
        return np.union1d(top_rows, self.lists[depths, (anchors < 0).any(axis=0)])

    def _thresholds(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        top, bottom = np.take_along_axis(
            self.vectors, self.lists[[-depth, depth - 1]], axis=0
        )
        return (anchors * np.where(anchors >= 0, top, bottom)).sum(axis=1)

    def _number_type(self, anchors: np.ndarray) -> type:
        score_bound = (np.abs(anchors.astype(float)) @ self._extremes).max()
        if score_bound >= _SCORE_LIMIT:
            raise OverflowError(
                "the scores may not fit in 64 bits; use a smaller scale"
            )
        return np.float64 if score_bound < _EXACT_DOUBLE_LIMIT else np.int64


@dataclass(frozen=True)
class HardNegativeMiner:
    """Pairs each anchor with its nearest rows of the same label, and each pair with nearby rows of other labels.

    Each component `x` is quantized to `floor(scale * x)`, and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, with ties broken by the smaller `vec_id`. A negative must score between
    `low_percent` and `high_percent` of its positive's score: lower scores give little training signal, and higher
    ones are often mislabeled positives.
    Each shard or block holds about `task_values` components, which bounds task memory without affecting the result.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    task_values: int = 1 << 21

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "ask for at least one positive and one negative, in a window within 0 to 100 percent"
            )

    def mine(self, embeddings_df: DataFrame, is_anchor: Column) -> DataFrame:
        """Return `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score` per triplet.

        `embeddings_df` has `vec_id`, `embedding` and `label`; only `is_anchor` may reference other columns. A row is
        dropped if any of the three is null, or if any component is null or non-finite. Rows are deduplicated by id,
        keeping the smallest label and vector. Short vectors are zero-padded. Positives without a negative are
        omitted, and empty input produces no rows. The job fails if scores could reach 2^62.
        """
        with staged(self._quantized(embeddings_df, is_anchor), "vectors") as vectors_df:
            row_size = size("vector") + 1
            total_values, anchor_values = vectors_df.agg(
                F.sum(row_size), F.sum(when(col("is_anchor"), row_size))
            ).first()
            num_blocks = math.ceil((anchor_values or 1) / self.task_values)
            parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
            grid_shape = (
                math.ceil(
                    max(
                        (total_values or 1) / self.task_values, parallelism / num_blocks
                    )
                ),
                num_blocks,
            )

            anchors_df = vectors_df.filter("is_anchor")
            unbounded_window = _score_window(
                col("vec_id"), lit(0), lit(-_SCORE_LIMIT), lit(_SCORE_LIMIT)
            )
            positives_df = _top_k_in_windows(
                vectors_df,
                anchors_df.withColumn("windows", array(unbounded_window)),
                self.positives,
                True,
                *grid_shape,
            )
            windows_df = positives_df.groupBy(col("anchor_id").alias("vec_id")).agg(
                collect_list(self._negative_window()).alias("windows")
            )
            with staged(
                anchors_df.join(windows_df, "vec_id"), "anchors"
            ) as anchor_windows_df:
                triplets_df = _top_k_in_windows(
                    vectors_df, anchor_windows_df, self.negatives, False, *grid_shape
                ).selectExpr(
                    "anchor_id",
                    "window_id AS positive_id",
                    "rank",
                    "vec_id AS negative_id",
                    "window_score AS positive_score",
                    "score AS negative_score",
                )
                return materialize(triplets_df, "hard-negatives")

    def _quantized(self, embeddings_df: DataFrame, is_anchor: Column) -> DataFrame:
        components = col("embedding").cast("array<double>")
        is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        quantized_df = embeddings_df.filter(is_finite).select(
            col("vec_id").cast("long"),
            "label",
            transform(components, lambda x: floor(x * self.scale)).alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        return keep_first(
            quantized_df.dropna(subset=["vec_id", "label"]),
            ["vec_id"],
            ["label", "vector", desc("is_anchor")],
        )

    def _negative_window(self) -> Column:
        one_percent = col("score").cast("decimal(19)") * lit("0.01").cast(
            "decimal(2, 2)"
        )
        low = ceil(one_percent * self.low_percent)
        high = floor(one_percent * self.high_percent)
        return _score_window(col("vec_id"), col("score"), low, high)


def _score_window(*fields: Column) -> Column:
    return struct(*fields).cast("struct<id: long, score: long, low: long, high: long>")


def _top_k_in_windows(
    vectors_df: DataFrame,
    anchors_df: DataFrame,
    k: int,
    same_label: bool,
    num_shards: int,
    num_blocks: int,
) -> DataFrame:
    """Return the top `k` rows in each of the anchors' `windows`, excluding the anchor itself.

    `same_label` selects whether a row's label must match or differ from the anchor's.
    """

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.table(
            list(_search_shard(shard.sort_by("vec_id"), block, k, same_label)),
            output_columns,
        )

    output_columns = ["anchor_id", "window_id", "window_score", "vec_id", "score"]
    vectors_df = vectors_df.select(
        "vec_id",
        "label",
        "vector",
        hash_bucket(num_shards).alias("shard"),
        explode_buckets(num_blocks).alias("block"),
    )
    anchors_df = anchors_df.select(
        *(
            col(name).alias(f"anchor_{name}")
            for name in ("vec_id", "label", "vector", "windows")
        ),
        explode_buckets(num_shards).alias("shard"),
        hash_bucket(num_blocks).alias("block"),
    )
    cogrouped = vectors_df.groupBy("shard", "block").cogroup(
        anchors_df.groupBy("shard", "block")
    )
    hits_df = cogrouped.applyInArrow(
        search, ", ".join(f"{name} long" for name in output_columns)
    )
    return top_k(
        hits_df, ["anchor_id", "window_id"], [desc("score"), "vec_id"], k, "rank"
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, same_label: bool
) -> np.ndarray:
    results = [np.empty((5, 0), np.int64)]
    if not shard.num_rows or not block.num_rows:
        return results[0]
    vectors, anchors = np.split(
        _to_matrix(_concat_chunked_arrays(shard["vector"], block["anchor_vector"])),
        [shard.num_rows],
    )
    label_codes = (
        _concat_chunked_arrays(shard["label"], block["anchor_label"])
        .dictionary_encode()
        .indices.to_numpy()
    )
    labels, anchor_labels = np.split(label_codes, [shard.num_rows])
    vec_ids = shard["vec_id"].to_numpy()
    anchor_ids = block["anchor_vec_id"].to_numpy()
    sorted_lists = SortedLists(vectors)
    for batch in chunks(len(anchors), _ANCHORS_AT_ONCE):

        def is_eligible(
            anchor: np.ndarray, row: np.ndarray, batch: slice = batch
        ) -> np.ndarray:
            return ((anchor_labels[batch][anchor] == labels[row]) == same_label) & (
                anchor_ids[batch][anchor] != vec_ids[row]
            )

        anchor_indices, (window_ids, window_scores, low, high) = explode_structs(
            block["anchor_windows"][batch].combine_chunks()
        )
        window, row, score = sorted_lists.search(
            anchors[batch], ScoreWindows(anchor_indices, low, high), k, is_eligible
        )
        results.append(
            [
                anchor_ids[batch][anchor_indices[window]],
                window_ids[window],
                window_scores[window],
                vec_ids[row],
                score,
            ]
        )
    return np.concatenate(results, axis=1)


def _concat_chunked_arrays(first: pa.ChunkedArray, second: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([*first.chunks, *second.chunks])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix
