import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np

from seasonstats.llm import linking
from seasonstats.llm.tiles import TILE_KEY, assign_tiles, candidate_pairs
from tests.llm.support import min_component_ids, table
from tests.support.compare import collect_dicts
from tests.support.sessions import LARGE_DATA_SETTINGS, configured

MEMBER_SCHEMA = "bucket long, item long, label long, load decimal(8, 4)"


def collect_tiles(spark, members: list[tuple]) -> list[dict]:
    rows_by_tile = defaultdict(list)
    for row in collect_dicts(assign_tiles(table(spark, members, MEMBER_SCHEMA))):
        rows_by_tile[tuple(row[name] for name in TILE_KEY)].append(row)
    return [
        {name: np.array([row[name] for row in rows]) for name in rows[0]}
        for rows in rows_by_tile.values()
    ]


def test_pairs_with_different_labels_appear_in_exactly_one_bounded_tile(spark):
    skewed_bucket = [
        (0, item, 0 if item < 300 else item // 2, Decimal("0.05"))
        for item in range(350)
    ]
    members = skewed_bucket + [
        (1, item, item // 2, Decimal("0.05")) for item in range(5)
    ]
    members += [(2, item, 7, Decimal("0.05")) for item in range(90)]
    tiles = collect_tiles(spark, members)
    pair_counts = Counter()
    for tile in tiles:
        left, right, pair_mask = candidate_pairs(tile)
        for row, column in np.argwhere(pair_mask):
            pair_counts[
                tile["bucket"][0], *sorted(tile["item"][[left[row], right[column]]])
            ] += 1
    expected_pairs = [
        (a[0], a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(len(tile["item"]) for tile in tiles) < 70
    assert sum(len(tile["item"]) for tile in tiles) < 6 * len(skewed_bucket)


def test_group_similar_matches_brute_force_within_buckets(spark, monkeypatch):
    class AdjacentNumberComparer:
        """Match numbers that differ by at most one, producing long transitive chains."""

        def prepare(self, texts):
            return list(map(int, texts))

        def may_match(self, numbers, left, right):
            return np.abs(np.subtract.outer(numbers[left], numbers[right])) <= 3

        def matches(self, left, right):
            return abs(left - right) <= 1

    rng = random.Random(1)
    numbers = rng.sample(range(400), 300)
    buckets = [
        sorted({rng.choice([0, 0, 1, 2]), 10 + number // 4}) for number in numbers
    ]
    rows = [(item, 1, buckets[item], str(numbers[item])) for item in range(300)]
    items = table(
        spark, rows, "item long, n_words int, buckets array<long>, text string"
    )
    monkeypatch.setattr(linking, "BLOCK_TEXTS", 20)
    with configured(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"},
    ):
        labels = linking.group_similar(
            items, lambda df: df.join(items, "item"), AdjacentNumberComparer()
        ).collect()

    component_ids = min_component_ids(
        300,
        lambda a, b: abs(numbers[a] - numbers[b]) <= 1
        and set(buckets[a]) & set(buckets[b]),
    )
    assert sorted(item for item, _ in labels) == [
        i for i in range(300) if component_ids.count(component_ids[i]) > 1
    ]
    pairs = {(label, component_ids[item]) for item, label in labels}
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({component_id for _, component_id in pairs})
        > 30
    )
