"""Test that tiles cover each pair in a bucket exactly once, excluding pairs within its largest family."""

from collections import Counter, defaultdict
from itertools import combinations

from ledgerloom.llm.tiles import Tiling
from tests.support import make_df


def test_tiles_cover_each_pair_once_except_within_largest_family(spark):
    family_by_set = {
        bytes([i]): 1 if i < 40 else 2 if i < 55 else None for i in range(80)
    }
    set_ids = list(family_by_set)
    buckets = {0: set_ids, 1: set_ids[:40], 2: set_ids[35:70], 3: set_ids[55:]}
    largest_family_by_bucket = {0: 1, 1: 1, 2: 2, 3: "none"}
    bucket_rows = [
        (bucket, 0, set_id, 10)
        for bucket, members in buckets.items()
        for set_id in members
    ]
    skewed_buckets_df = make_df(
        spark, "bucket long, band int, set_id binary, size long", bucket_rows
    )
    families_df = make_df(
        spark,
        "set_id binary, family long",
        [pair for pair in family_by_set.items() if pair[1]],
    )

    tiles = defaultdict(list)
    with Tiling(block_sets=8, block_shingles=1000).crowded_tiles(
        skewed_buckets_df, families_df
    ) as tiles_df:
        for row in tiles_df.collect():
            tiles[row.bucket, row.tile].append((bytes(row.set_id), row.side))

    pair_counts = Counter(
        (bucket, left, right)
        for (bucket, _), members in tiles.items()
        for (left, left_side), (right, right_side) in combinations(sorted(members), 2)
        if left_side == -right_side
    )
    expected = Counter(
        (bucket, left, right)
        for bucket, members in buckets.items()
        for left, right in combinations(members, 2)
        if not family_by_set[left]
        == family_by_set[right]
        == largest_family_by_bucket[bucket]
    )
    assert pair_counts == expected
    assert all(bucket != 1 for bucket, _ in tiles)
