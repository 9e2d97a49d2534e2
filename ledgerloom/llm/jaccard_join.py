"""Jaccard similarity self-join on word shingles, using MinHash LSH with Bayesian candidate pruning.

Documents with identical shingles are first deduplicated into one shingle *set*. Sets that match in an LSH band
are candidate pairs. As in BayesLSH-Lite (Satuluri and Parthasarathy, 2012), their MinHash values are compared
in rounds, a pair is pruned as soon as the posterior probability of reaching the threshold falls below a
tolerance, and the remaining pairs are verified by exact Jaccard similarity.

Pairs are never materialized as rows. Each LSH bucket is split into blocks of bounded size, and each pair of
blocks forms a *tile* processed by one task. A pair is evaluated only in its first matching band. A tile emits
one row per set: its link count, and a leader that represents its local component in the global clustering.

A large group of near-duplicates would still need a quadratic number of tiles. To avoid this, each block of an
oversized bucket first computes a *centroid*, the shingles found in most of its sets; blocks of the same
near-duplicates get the same centroid. By the triangle inequality, two sets are guaranteed to link if their
Jaccard distances to a centroid sum to at most 1 - threshold. Such sets form a *family* and are never compared.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    Ragged,
    changes,
    chunks,
    mix64,
    minhash_multipliers,
    shingle_hashes,
    iter_text_slices,
    word_hashes,
)
from ledgerloom.llm.frames import (
    DOC_KEY,
    join_results,
    doc_key,
    with_shuffle_hash_hint,
    keyed_texts,
    with_group_summary,
)
from ledgerloom.llm.tiles import (
    BUCKET_KEY,
    TILE_KEY,
    Tiling,
    partition_by_tile,
    assign_single_tiles,
    iter_tile_batches,
)
from ledgerloom.operators.graph import (
    MAX_EDGES_IN_MEMORY,
    connected_components,
    union_find,
)
from ledgerloom.storage.scratch import materialize, staged

NUM_HASHES = 160
HASHES_PER_ROUND = 32
_BAND_MISS_PROBABILITY = 1e-5
_ROUNDING_MARGIN = 1e-9
_BITSET_COLUMNS = _PAIRS_AT_ONCE = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    There are no false positives, barring 64-bit shingle hash collisions. The false negative rate is about
    1e-5 at the threshold and drops steeply above it. A block holds about `block_sets` sets or
    `block_shingles` shingles, whichever is reached first; these limits bound task memory and do not
    affect the result.

    A text shorter than `width` words is a single shingle. Texts without words and rows with a null id
    are never linked. Duplicate rows count as copies of each other.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """

    threshold: float = 0.8
    width: int = 5
    tolerance: float = 1e-6
    block_sets: int = 1000
    block_shingles: int = 500_000

    def __post_init__(self):
        if not 0.1 <= self.threshold <= 1:
            raise ValueError("the threshold must be between 0.1 and 1")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_links` to other rows, and `class_id`, the smallest id in its cluster."""
        class_id = coalesce("class_first.doc_id", "doc_id").alias("class_id")
        clustered = self._classified(docs, count_links=True)
        return clustered.select(
            "doc_id", class_id, coalesce("n_links", lit(0)).alias("n_links")
        )

    def keep_one_per_class(
        self, docs: DataFrame, originals: DataFrame | None = None
    ) -> DataFrame:
        """Keep each cluster's first document, unchanged. Rows with the same id and text are kept or dropped together.

        Removing repeated passages can hide near-duplicates, so the unmodified texts can be passed as `originals`.
        For each cluster of those, only the smallest `doc_id` present in `docs` is then kept.
        """
        clustered = self._classified(docs, count_links=False)
        duplicates = clustered.filter(struct(*DOC_KEY) != col("class_first"))
        if originals is not None:
            duplicate_ids = _find_duplicate_ids(
                self._classified(originals, count_links=False), clustered
            )
            duplicates = duplicates.unionByName(
                clustered.join(
                    with_shuffle_hash_hint(duplicate_ids), "doc_id", "left_semi"
                )
            )
        duplicates = with_shuffle_hash_hint(
            materialize(duplicates.select(*DOC_KEY).distinct(), "near-copies")
        )
        return join_results(
            docs, duplicates, doc_key(), keep=lambda row, result: result.isNull()
        )

    @cached_property
    def band_hashes(self) -> int:
        """The largest band size that keeps the miss probability at the threshold within `_BAND_MISS_PROBABILITY`."""
        miss_probs = {
            size: (1 - self.threshold**size) ** (NUM_HASHES // size)
            for size in range(1, 17)
        }
        return max(
            size
            for size, miss_prob in miss_probs.items()
            if miss_prob <= _BAND_MISS_PROBABILITY
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches a pair needs to remain a candidate, keyed by the number of hashes compared."""
        hash_counts = range(HASHES_PER_ROUND, NUM_HASHES + 1, HASHES_PER_ROUND)
        return {
            n: min(
                bisect_left(similarity_posteriors(n, self.threshold), self.tolerance), n
            )
            for n in hash_counts
        }

    @property
    def _tiling(self) -> Tiling:
        return Tiling(self.block_sets, self.block_shingles)

    @property
    def _sure_distance(self) -> float:
        return 1 - self.threshold - _ROUNDING_MARGIN

    def _classified(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return each row's key and `class_first` (null if unlinked), plus `n_links` if `count_links` is set.

        Counting links requires every pair in a family to link. Clustering only requires each set to link to
        the one closest to the centroid, so the family radius can be doubled.
        """
        radius = self._sure_distance / 2 if count_links else self._sure_distance
        result_cols = ["class_first", "n_links"] if count_links else ["class_first"]
        texts = keyed_texts(docs).withColumn(
            "text", when(col("doc_id").isNotNull(), col("text"))
        )
        schema = "doc_id long, version int, set_id binary, size long, signature binary"
        with (
            staged(texts.mapInArrow(self._sign, schema), "signatures") as signatures,
            staged(_distinct_sets(signatures), "sets") as sets,
            self._links(texts, sets, radius) as links,
            _cluster_sets(sets, links) as clusters,
        ):
            clustered = signatures.join(
                with_shuffle_hash_hint(clusters), "set_id", "left"
            )
            return materialize(clustered.select(*DOC_KEY, *result_cols), "classes")

    @contextmanager
    def _links(
        self, texts: DataFrame, sets: DataFrame, radius: float
    ) -> Iterator[DataFrame]:
        """Yield one row per set and tile or family, with its `links` to other sets' documents and its `leader`.

        Single-block buckets are pruned first so that all required texts can be fetched in one join.
        """
        with ExitStack() as stack:

            def stage(df: DataFrame, label: str) -> DataFrame:
                return stack.enter_context(staged(df, label))

            with self._shared_buckets(sets) as shared_buckets:
                members = stage(shared_buckets, "bucket-members")
            single_block = members.filter(col("blocks") == 1)
            multi_block = members.filter(col("blocks") > 1)
            candidates = stage(
                self._survivors(assign_single_tiles(single_block), sets), "survivors"
            )
            required_sets = sets.join(
                candidates.select("set_id").union(multi_block.select("set_id")),
                "set_id",
                "left_semi",
            )
            set_texts = texts.join(
                with_shuffle_hash_hint(
                    required_sets.select("first.*", "set_id", "copies")
                ),
                list(DOC_KEY),
            )
            set_texts = stage(set_texts.select("set_id", "copies", "text"), "contents")
            with self._families(multi_block, set_texts, radius) as family_members:
                families = stage(family_members, "families")
            with self._tiling.crowded_tiles(multi_block, families) as tiles:
                candidates = candidates.union(
                    stage(self._survivors(tiles, sets), "survivors")
                )
            verified = self._verified(candidates, set_texts, families)
            yield stage(verified.unionByName(families.drop("family")), "links")

    def _shared_buckets(self, sets: DataFrame) -> AbstractContextManager[DataFrame]:
        """Find the members of LSH buckets that contain more than one set."""
        band_bytes = 2 * self.band_hashes
        bands = transform(
            sequence(lit(0), lit(NUM_HASHES // self.band_hashes - 1)),
            lambda band: xxhash64(
                substring("signature", band * band_bytes + 1, band_bytes)
            ),
        )
        banded = sets.select(
            "set_id", "size", posexplode(bands).alias("band", "bucket")
        )
        return with_group_summary(
            banded, BUCKET_KEY, self._tiling.summary(), col("members") > 1
        )

    def _survivors(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        tile_signatures = partition_by_tile(
            tiles.join(
                with_shuffle_hash_hint(sets.select("set_id", "signature")), "set_id"
            )
        )
        schema = "bucket long, band int, tile long, set_id binary, slot long, partners binary"
        return tile_signatures.mapInArrow(self._prune, schema)

    @contextmanager
    def _families(
        self, multi_block: DataFrame, set_texts: DataFrame, radius: float
    ) -> Iterator[DataFrame]:
        """Yield the sets within `radius` of a centroid that are guaranteed to link to its closest set, the `leader`."""
        assign_families = partial(self._elect, radius=radius)
        schema = "set_id binary, copies long, family long, distance double"
        aggregates = {
            "documents": F.sum("copies"),
            "closest": F.min(struct("distance", "set_id")),
        }
        links = col("documents") - col("copies")
        leader = col("closest.set_id")
        with (
            self._tiling.home_blocks(multi_block) as blocks,
            staged(
                partition_by_tile(
                    set_texts.join(with_shuffle_hash_hint(blocks), "set_id")
                ).mapInArrow(assign_families, schema),
                "centred",
            ) as assignments,
            with_group_summary(assignments, ["family"], aggregates) as grouped,
        ):
            linked = grouped.filter(
                col("distance") + col("closest.distance") <= self._sure_distance
            )
            yield linked.select(
                "set_id", "family", links.alias("links"), leader.alias("leader")
            )

    def _verified(
        self, candidates: DataFrame, set_texts: DataFrame, families: DataFrame
    ) -> DataFrame:
        shingles = set_texts.mapInArrow(
            self._list_shingles, "set_id binary, copies long, shingles binary"
        )
        # Force a sort-merge join: near-duplicates compress so well that the size of `set_texts` can't predict shingle size.
        joined = candidates.join(shingles.hint("merge"), "set_id")
        joined = joined.join(
            with_shuffle_hash_hint(families.select("set_id", "family")),
            "set_id",
            "left",
        )
        return partition_by_tile(joined, "slot").mapInArrow(
            self._verify, "set_id binary, links long, leader binary"
        )

    def _shingle_sets(self, texts: pa.Array) -> Ragged:
        return shingle_hashes(
            word_hashes(Ragged.from_arrow(texts)), self.width, keep_short=True
        ).distinct()

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's 128-bit set id and its signature, the low 16 bits of each MinHash value."""
        for batch in iter_text_slices(batches):
            sets = self._shingle_sets(batch["text"])
            values, non_empty = sets.values.astype(np.uint32), sets.counts > 0
            starts, signatures = sets.offsets[:-1][non_empty], np.zeros(
                (len(sets), NUM_HASHES), np.uint16
            )
            minhashes = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in minhash_multipliers(NUM_HASHES)
            ]
            signatures[non_empty] = np.column_stack(minhashes)
            set_ids = np.column_stack(
                [
                    sets.totals(sets.values, np.uint64),
                    sets.totals(mix64(sets.values), np.uint64),
                ]
            )
            columns = {
                "set_id": _to_binary_array(set_ids),
                "size": sets.counts,
                "signature": _to_binary_array(signatures),
            }
            yield pa.record_batch({name: batch[name] for name in DOC_KEY} | columns)

    def _prune(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prune candidate pairs and yield each remaining set's `slot` in the tile and the slots of its `partners`."""
        num_bands = NUM_HASHES // self.band_hashes
        band_size = self.band_hashes
        for batch, tiles in iter_tile_batches(batches):
            signatures = Ragged.from_arrow(
                batch["signature"], np.uint16
            ).values.reshape(-1, NUM_HASHES)
            band_keys = signatures[:, : num_bands * band_size].reshape(
                -1, num_bands, band_size
            ) @ mix64(np.arange(1, band_size + 1, dtype=np.uint64))
            band = batch["band"].to_numpy()
            side = batch["side"].to_numpy()
            slots = np.full(len(band), -1)
            counts = np.zeros(len(band), np.int64)
            partners = [np.empty(0, np.int32)]
            for start, stop in tiles:
                left, right = _new_candidate_pairs(
                    band_keys[start:stop, : band[start] + 1], side[start:stop]
                )
                if len(left):
                    left, right = self._promising(signatures[start:stop], left, right)
                    slots[start + left], slots[start + right] = left, right
                    counts[start:stop] = np.bincount(left, minlength=stop - start)
                    partners.append(right.astype(np.int32))
            columns = {
                "slot": slots,
                "partners": Ragged.from_counts(
                    np.concatenate(partners), counts
                ).to_arrow(),
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*TILE_KEY, "set_id")} | columns
            ).filter(slots >= 0)

    def _promising(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(left), np.uint8)
        for num_compared, min_matches in self.least_matches.items():
            round_hashes = np.ascontiguousarray(
                signatures[:, num_compared - HASHES_PER_ROUND : num_compared]
            )
            for chunk in chunks(len(left), _PAIRS_AT_ONCE):
                matches[chunk] += (
                    round_hashes[left[chunk]] == round_hashes[right[chunk]]
                ).sum(axis=1, dtype=np.uint8)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def _list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", self._shingle_sets(batch["text"]).to_arrow()
            )

    def _elect(
        self, batches: Iterator[pa.RecordBatch], radius: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield the sets within `radius` of their block's centroid, with the centroid's hash as their `family`."""
        for batch, blocks in iter_tile_batches(self._list_shingles(batches)):
            sets = Ragged.from_arrow(batch["shingles"], np.uint64)
            families = np.zeros(len(sets), np.int64)
            distances = np.zeros(len(sets))
            for start, stop in blocks:
                centroid, distances[start:stop] = _majority_centroid(
                    sets.take(np.arange(start, stop))
                )
                families[start:stop] = int.from_bytes(
                    blake2b(centroid, digest_size=8).digest(), signed=True
                )
            columns = {
                "set_id": batch["set_id"],
                "copies": batch["copies"],
                "family": families,
                "distance": distances,
            }
            yield pa.record_batch(columns).filter(distances <= radius)

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates and yield, per tile and set, its leader and count of linked documents outside its family."""
        for batch, tiles in iter_tile_batches(batches):
            sets = Ragged.from_arrow(batch["shingles"], np.uint64)
            partners = Ragged.from_arrow(batch["partners"], np.int32)
            slots = batch["slot"].to_numpy()
            copies = batch["copies"].to_numpy()
            families = batch["family"].fill_null(0).to_numpy()
            has_no_family = np.asarray(batch["family"].is_null())
            links = np.zeros(len(slots), np.int64)
            leaders = np.arange(len(slots))
            for start, stop in tiles:
                tile_sets = sets.take(np.arange(start, stop))
                pairs = partners.take(np.arange(start, stop))
                left = pairs.rows
                right = np.searchsorted(slots[start:stop], pairs.values)
                needs_check = has_no_family[start + left] | (
                    families[start + left] != families[start + right]
                )
                left = left[needs_check]
                right = right[needs_check]
                overlaps = _intersection_sizes(tile_sets, left, right)
                is_linked = (
                    overlaps
                    / (tile_sets.counts[left] + tile_sets.counts[right] - overlaps)
                    >= self.threshold
                )
                left, right = left[is_linked], right[is_linked]
                np.add.at(links, start + left, copies[start + right])
                np.add.at(links, start + right, copies[start + left])
                leaders[start:stop] = start + union_find(left, right, stop - start)
            columns = {
                "set_id": batch["set_id"],
                "links": links,
                "leader": batch["set_id"].take(leaders),
            }
            yield pa.record_batch(columns).filter(links > 0)


def similarity_posteriors(num_compared: int, threshold: float) -> list[float]:
    """Return P(similarity >= `threshold`) for each match count from 0 to `num_compared`.

    Under a uniform prior the posterior is a beta distribution, whose tail is a sum of binomial terms.
    """
    trials = num_compared + 1
    terms = (
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(trials)
    )
    return list(accumulate(terms))


def _find_duplicate_ids(clustered: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each `doc_id` in `docs` that shares a cluster in `clustered` with a smaller id from `docs`."""
    linked = clustered.filter(col("class_first").isNotNull())
    members = linked.join(
        with_shuffle_hash_hint(docs.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    with with_group_summary(
        members, ["class_first"], {"least": F.min("doc_id")}
    ) as grouped:
        return materialize(
            grouped.filter(col("doc_id") > col("least")).select("doc_id").distinct(),
            "later-ids",
        )


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    return (
        signatures.filter(col("size") > 0)
        .groupBy("set_id")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*DOC_KEY)).alias("first"),
            *(first(name).alias(name) for name in ("size", "signature")),
        )
    )


@contextmanager
def _cluster_sets(sets: DataFrame, links: DataFrame) -> Iterator[DataFrame]:
    """Yield the cluster's first document and the per-document `n_links` for each set with a duplicate or a link."""
    edges = links.filter(col("set_id") != col("leader"))
    edges = edges.select(F.hex("set_id").alias("a"), F.hex("leader").alias("b"))
    # Coalesce to the largest partitions that fit in memory, which leaves the fewest edges for the next pass.
    components = connected_components(
        edges.coalesce(1 + edges.count() // MAX_EDGES_IN_MEMORY)
    )
    set_components = (
        sets.select("set_id", "copies", "first")
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter(col("n_links") > 0)
        .join(
            components.select(unhex("node").alias("set_id"), "component"),
            "set_id",
            "left",
        )
        .select(
            "set_id",
            "first",
            "n_links",
            coalesce("component", F.hex("set_id")).alias("component"),
        )
    )
    with (
        staged(set_components, "linked-sets") as linked,
        with_group_summary(
            linked, ["component"], {"class_first": F.min("first")}
        ) as clustered,
    ):
        yield clustered.select("set_id", "class_first", "n_links")


def _majority_centroid(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles found in more than half of `sets`, and each set's Jaccard distance to them."""
    values, inverse, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_majority = 2 * frequencies > len(sets)
    overlaps = sets.totals(is_majority[inverse])
    return values[is_majority], 1 - overlaps / (
        sets.counts + is_majority.sum() - overlaps
    )


def _new_candidate_pairs(
    band_keys: np.ndarray, side: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's pairs that match in the last band of `band_keys` but no earlier one, sorted by left index."""
    if (band_keys[1:, :-1] == band_keys[0, :-1]).all(axis=0).any():
        return side[:0], side[:0]
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    band_matches = band_keys[left].T[:, :, None] == band_keys[right].T[:, None, :]
    is_new = band_matches[-1] & ~band_matches[:-1].any(axis=0)
    left_idx, right_idx = np.nonzero(
        is_new & (left[:, None] < right) if side[0] == 0 else is_new
    )
    return left[left_idx], right[right_idx]


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size using bitsets of the shingles that occur in more than one set."""
    order = np.argsort(sets.values)
    is_first = changes(sets.values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = sets.rows[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros(len(left), np.int64)
    for col_chunk in chunks(columns[-1] + 1 if len(columns) else 0, _BITSET_COLUMNS):
        cells = slice(*np.searchsorted(columns, [col_chunk.start, col_chunk.stop]))
        membership = np.zeros(
            (len(sets), 64 * math.ceil((col_chunk.stop - col_chunk.start) / 64)), bool
        )
        membership[rows[cells], columns[cells] - col_chunk.start] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for pair_chunk in chunks(len(left), _PAIRS_AT_ONCE):
            overlaps[pair_chunk] += np.bitwise_count(
                bitsets[left[pair_chunk]] & bitsets[right[pair_chunk]]
            ).sum(axis=1, dtype=np.int64)
    return overlaps


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()
