"""Synthetic test data and reference implementations of the operators."""

import gc
import random
import re
import string
import tracemalloc
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seasonstats.llm import linking
from tests.support.plans import final_plan

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "item",
    "label",
    "salt",
    "first",
    "bucket",
    "words",
    "found",
    "row",
    "a.`b",
)
EDGE_CASE_TEXTS = [None, "", " \n\n ", "?!", "12 34"]


class TextGenerator:
    """Generates random words to avoid accidental similarity between texts."""

    def __init__(self, seed: int, alphabet: str = string.ascii_lowercase):
        self.random = random.Random(seed)
        self._letters = alphabet

    def word(self) -> str:
        return "".join(self.random.choices(self._letters, k=self.random.randint(3, 9)))

    def words(self, count: int) -> str:
        return " ".join(self.word() for _ in range(count))

    def altered(self, text: str, num_changes: int = 1) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_changes):
            words[index] = self.word()
        return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_survive(rows: Iterable[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)


def capture_bucket_join_plans(monkeypatch) -> list[str]:
    """Return a list that records the plan of each join of text buckets with shared buckets."""
    plans = []
    original_join = linking._in_shared_buckets

    def join_spy(items_df: DataFrame) -> DataFrame:
        plans.append(final_plan(original_join(items_df)))
        return original_join(items_df)

    monkeypatch.setattr(linking, "_in_shared_buckets", join_spy)
    return plans


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles_of(text: str | None, width: int = 5) -> list[tuple]:
    words = words_of(text)
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def min_component_ids(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest ID in its connected component."""
    labels = list(range(num_nodes))
    for left, right in combinations(range(num_nodes), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def levenshtein(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def measure_retained_bytes(task: Callable[[], object], iterations: int = 20) -> int:
    """Return the bytes retained after repeatedly unpickling and running a task, as a worker does."""
    serialized_task = cloudpickle.dumps(task)
    cloudpickle.loads(serialized_task)()
    tracemalloc.start()
    try:
        for _ in range(iterations):
            cloudpickle.loads(serialized_task)()
        gc.collect()
        return tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
