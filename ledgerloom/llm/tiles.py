"""Partition an LSH bucket's candidate pairs into task-sized *tiles* without enumerating the pairs.

A bucket's sets are hash-partitioned into blocks of bounded size, and a tile consists of one or two blocks. Each
row represents one set in one tile. Its `side` is 0 in a single-block tile and otherwise identifies its block.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import changes, chunks
from ledgerloom.llm.frames import with_shuffle_hash_hint, with_group_summary
from ledgerloom.storage.scratch import staged

BUCKET_KEY = ("bucket", "band")
TILE_KEY = (*BUCKET_KEY, "tile")
_ROWS_PER_BATCH = 2000


@dataclass(frozen=True)
class Tiling:
    """Splits buckets into blocks of about `block_sets` sets or `block_shingles` shingles, whichever is reached first.

    A membership table has one row per set and bucket: `set_id`, `size`, the bucket key, and the bucket's
    `members` and `blocks` counts. A bucket is *oversized* if it needs more than one block.
    """

    block_sets: int
    block_shingles: int

    def summary(self) -> dict[str, Column]:
        """Return the aggregate expressions for a bucket's `members` and `blocks` counts."""
        return {
            "members": count("*"),
            "blocks": self._blocks(count("*"), F.sum("size")),
        }

    @contextmanager
    def home_blocks(self, oversized_buckets: DataFrame) -> Iterator[DataFrame]:
        """Assign each set to a single block of its largest bucket, with the block id in `tile`."""
        largest_buckets = oversized_buckets.groupBy("set_id").agg(
            F.max(struct("members", *BUCKET_KEY, "size")).alias("home")
        )
        assignments = largest_buckets.select("set_id", "home.*").drop("members")
        with with_group_summary(assignments, BUCKET_KEY, self.summary()) as with_counts:
            yield with_counts.select(
                *BUCKET_KEY, _block_id("blocks").alias("tile"), "set_id"
            )

    @contextmanager
    def crowded_tiles(
        self, oversized_buckets: DataFrame, clusters: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield tiles covering each pair in a bucket once, except pairs within its *core* (largest `family` cluster).

        Core blocks get the highest ids and are paired only with non-core blocks. A core-only bucket has no tiles.
        """
        members = oversized_buckets.select(*BUCKET_KEY, "set_id", "size")
        members = members.join(
            with_shuffle_hash_hint(clusters.select("set_id", "family")),
            "set_id",
            "left",
        )
        outer_blocks, core_blocks, own_block, other_block = map(
            col, ("outer_blocks", "core_blocks", "own", "other")
        )
        in_core = col("family") == col("core")
        block = when(in_core, outer_blocks + _block_id("core_blocks")).otherwise(
            _block_id("outer_blocks")
        )
        num_paired_blocks = when(in_core, outer_blocks).otherwise(
            outer_blocks + core_blocks
        )
        with staged(self._layouts(members), "layouts") as layouts:
            yield (
                members.join(with_shuffle_hash_hint(layouts), list(BUCKET_KEY))
                .withColumn("own", block)
                .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
                .withColumn(
                    "tile",
                    least(own_block, other_block) * (outer_blocks + core_blocks)
                    + greatest(own_block, other_block),
                )
                .select(
                    *TILE_KEY,
                    "set_id",
                    signum(own_block - other_block).cast("byte").alias("side")
                )
            )

    def _layouts(self, members: DataFrame) -> DataFrame:
        """Compute the core and non-core block counts for each bucket that has a set outside its `core`."""
        cluster_sizes = members.groupBy(*BUCKET_KEY, "family").agg(
            count("*").alias("sets"), F.sum("size").alias("size")
        )
        core = F.max(when(col("family").isNotNull(), struct("sets", "size", "family")))
        core_sets, core_size = (
            coalesce(core[name], lit(0)) for name in ("sets", "size")
        )
        layouts = cluster_sizes.groupBy(*BUCKET_KEY).agg(
            core["family"].alias("core"),
            self._blocks(core_sets, core_size).alias("core_blocks"),
            self._blocks(F.sum("sets") - core_sets, F.sum("size") - core_size).alias(
                "outer_blocks"
            ),
        )
        return layouts.filter(col("outer_blocks") > 0)

    def _blocks(self, num_sets: Column, num_shingles: Column) -> Column:
        return least(
            ceil(
                greatest(num_sets / self.block_sets, num_shingles / self.block_shingles)
            ),
            num_sets,
        )


def assign_single_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per bucket. Every bucket must fit in a single block."""
    return members.select(
        *BUCKET_KEY,
        lit(0).cast("long").alias("tile"),
        "set_id",
        lit(0).cast("byte").alias("side")
    )


def partition_by_tile(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition and sort so that each tile's rows are contiguous, as `iter_tile_batches` requires."""
    return df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, *sort_cols)


def iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int]]]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with the row ranges of its tiles."""
    remainder = None
    for batch in batches:
        for chunk in chunks(batch.num_rows, _ROWS_PER_BATCH):
            rows = pa.concat_batches(
                [batch[chunk]] if remainder is None else [remainder, batch[chunk]]
            )
            starts = np.flatnonzero(
                np.any([changes(rows[name].to_numpy()) for name in TILE_KEY], axis=0)
            ).tolist()
            remainder = rows.slice(starts[-1])
            if len(starts) > 1:
                yield rows.slice(0, starts[-1]), list(pairwise(starts))
    if remainder is not None:
        yield remainder, [(0, remainder.num_rows)]


def _block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("set_id"), num_blocks_col)
