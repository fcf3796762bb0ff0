import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from seasonstats.sinks.merging import (
    merge_increments,
    read_matching_rows,
    build_replacement_rows,
)
from seasonstats.sinks.table import TOMBSTONE, Progress, VersionedTable
from seasonstats.workspace import materialize
from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import final_plan
from tests.support.tables import get_file_mtimes

KEY = ("player_id", "season")
FIRST = Progress("feed", 0)
SECOND = Progress("feed", 1)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "hits [all]", KEY, by_season=True)


@pytest.fixture
def hits(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "player_id bigint, season int, h bigint"
    )


def test_reading_unwritten_table_raises(table):
    assert table.head() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_upserts_by_key(table, hits):
    table.append(hits((1, 2024, 5), (2, None, 6)))
    snapshot_df = table.read()
    table.append(hits((1, 2024, 7), (1, 2025, 8)))
    assert_same_rows(rows_of(table.read()), [(1, 2024, 7), (1, 2025, 8), (2, None, 6)])
    assert_same_rows(rows_of(table.read([2025, None])), [(1, 2025, 8), (2, None, 6)])
    assert_same_rows(rows_of(snapshot_df), [(1, 2024, 5), (2, None, 6)])


def test_tombstone_deletes_key_until_reinserted(table, hits):
    table.append(hits((1, 2024, 5), (2, 2024, 6)))
    table.append(hits((1, 2024, None)).withColumn(TOMBSTONE, lit(True)))
    assert rows_of(table.read()) == [(2, 2024, 6)]
    table.append(hits((1, 2024, 9)))
    assert_same_rows(rows_of(table.read()), [(1, 2024, 9), (2, 2024, 6)])


def test_failed_or_uncommitted_write_is_not_visible(table, hits):
    head = table.append(hits((1, 2024, 5)))
    table.prepare(hits((1, 2024, 6)), head)
    with pytest.raises(PySparkException, match="disk full"):
        table.append(
            hits((1, 2024, 7)).withColumn("h", raise_error("disk full").cast("bigint"))
        )
    table.append(hits((2, 2024, 8)))
    assert_same_rows(rows_of(table.read()), [(1, 2024, 5), (2, 2024, 8)])


def test_conflicting_commit_is_rejected(table, hits):
    head = table.append(hits((1, 2024, 5)))
    stale_commit = table.prepare(hits((1, 2024, 6)), head)
    table.append(hits((1, 2024, 7)))
    with pytest.raises(FileExistsError):
        table.commit(stale_commit)
    assert rows_of(table.read()) == [(1, 2024, 7)]


def test_column_type_change_is_rejected(table, hits):
    table.append(hits((1, 2024, 5)))
    with pytest.raises(TypeError, match="holds h as bigint, not string"):
        table.append(hits((1, 2024, 5)).withColumn("h", lit("five")))


def test_compaction_preserves_rows_progress_and_files(table, hits):
    table.append(hits((1, 2024, 5), (2, 2025, 6)), FIRST)
    head = table.append(hits((1, 2024, 7)), SECOND)
    assert table.compact(beyond=2) == head
    before = get_file_mtimes(table.path)
    compacted = table.compact()
    assert (len(compacted.parts), compacted.progress) == (2, SECOND)
    after = get_file_mtimes(table.path)
    assert before.items() <= after.items()
    rewritten = {
        path.parent.name for path in after.keys() - before if path.suffix == ".parquet"
    }
    assert rewritten == {"season=2024"}
    assert_same_rows(rows_of(table.read()), [(1, 2024, 7), (2, 2025, 6)])
    assert "Exchange" not in final_plan(table.read())


def test_merge_increments_is_idempotent(table, hits):
    merge_increments(table, hits((1, 2024, 5), (2, 2025, None)), FIRST)
    for _ in range(2):
        merge_increments(table, hits((1, 2024, 1), (3, 2024, 2)), SECOND)
    merge_increments(table, hits((1, 2024, 5)), FIRST)
    assert_same_rows(
        rows_of(table.read()), [(1, 2024, 6), (2, 2025, None), (3, 2024, 2)]
    )


def test_merge_filters_table_before_shuffle(table, hits):
    table.append(hits((1, 2024, 5), (1, 2025, 6), (2, 2025, 7)))
    updates_df = table.read(at=table.append(hits((2, 2025, 8)))).where("player_id = 2")
    matched_df = read_matching_rows(table, materialize(updates_df), KEY)
    plan = final_plan(matched_df)
    assert rows_of(matched_df) == [(2, 2025, 8)]
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert [path for path in matched_df.inputFiles() if "season=2024" in path] == []


def test_replacement_rows_contain_only_changes(hits):
    old_df = hits((1, 2024, None), (2, 2024, 6), (3, 2024, 7))
    new_df = hits((1, 2024, None), (2, 2024, None), (4, 2024, 8))
    expected = [(2, 2024, None, False), (3, 2024, None, True), (4, 2024, 8, False)]
    assert_same_rows(rows_of(build_replacement_rows(old_df, new_df, KEY)), expected)


def test_increment_from_different_source_is_rejected(table, hits):
    merge_increments(table, hits((1, 2024, 5)), SECOND)
    with pytest.raises(ValueError, match="filled by feed, not by other"):
        merge_increments(table, hits((1, 2024, 1)), Progress("other", 0))


def test_merge_on_read_avoids_base_shuffle_and_preserves_partition_pruning(table, hits):
    table.append(hits((1, 2023, 4), (1, 2024, 5), (2, 2025, 6)))
    table.append(hits((1, 2024, 7)))
    table.append(hits((3, 2025, 8)))
    assert final_plan(table.read()).count("Exchange hashpartitioning") == 1
    season_df = table.read().where("season = 2025")
    _, *filters = final_plan(season_df).split("PartitionFilters: ")
    assert filters and all(
        "= 2025)" in text.split("PushedFilters")[0] for text in filters
    )
    assert_same_rows(rows_of(season_df), [(2, 2025, 6), (3, 2025, 8)])
    assert all("season=2025" in path for path in table.read([2025]).inputFiles())
