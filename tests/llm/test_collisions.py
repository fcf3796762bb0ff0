from itertools import combinations

import numpy as np

from seasonstats.llm.arrays import generate_seeds
from seasonstats.llm.collisions import HOT_BUCKET_SIZE, shared_buckets
from tests.llm.support import table


def test_lines_in_same_bucket_collide_unless_filtered_by_length(spark):
    # (bucket, length) pairs. The last line is the only hot-bucket member in its partition.
    hot_lines = [(1, 50)] * 2 * HOT_BUCKET_SIZE
    other_lines = [(2, 90), (2, 100), (2, 112), (3, 65_000), (3, 70_000)]
    lines = [
        *hot_lines,
        *other_lines,
        *((bucket, 50) for bucket in range(4, 60)),
        (1, 50),
    ]
    hashes = generate_seeds(len(lines))

    def assign_buckets(texts, bands):
        indices = np.array(texts, int)
        buckets, lengths = np.array(lines)[indices].T
        return hashes[indices], lengths, hashes[buckets, None]

    texts_df = table(
        spark,
        [(str(n),) for n in [*range(len(lines)), len(hot_lines) + 2]],
        "text string",
    )
    buckets_by_hash = dict(shared_buckets(texts_df, assign_buckets, 1, 0.9).collect())
    bucket_sets = [
        set(buckets_by_hash.get(line_hash, []))
        for line_hash in hashes.view(np.int64).tolist()
    ]
    assert len(buckets_by_hash) == len(hot_lines) + 5
    for (left, left_buckets), (right, right_buckets) in combinations(
        zip(lines, bucket_sets), 2
    ):
        min_len, max_len = sorted([left[1], right[1]])
        assert bool(left_buckets & right_buckets) == (
            left[0] == right[0] and 10 * min_len >= 9 * max_len
        )
