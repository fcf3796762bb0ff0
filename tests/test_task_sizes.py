"""Task counts must scale with input size so that per-task sorts and hash tables stay bounded."""

import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from seasonstats.jobs.export import reader_documents_export
from seasonstats.jobs.publishing import publish_in_order
from seasonstats.operators import sizing
from seasonstats.plans.batter import daily_documents
from seasonstats.plans.games import LINE_KEY, day_totals
from seasonstats.plans.result_sets import BATTER_DAYS, FIELDER_SEASONS
from seasonstats.reports.form import batter_rolling_form
from seasonstats.reports.streaks import hitting_streaks
from seasonstats.sinks.store import DocumentStore
from seasonstats.sinks.table import VersionedTable
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import BATTER_DAILY, FIELDING
from seasonstats.streaming.ledger import LedgerEntry
from seasonstats.streaming.workload import workload_alerts
from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import final_plan

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def tasks(spark):
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def root(make_root, monkeypatch, tasks):
    """Create a data root with one player per task, each with ten consecutive days loaded twice."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(sizing, "SAMPLED_PER_TASK", 20)
    base_row = {"ab": 2, "h": 1, "loaded_at": datetime(2025, 6, 1)}
    days = [date(2025, 5, 1) + timedelta(n) for n in range(10)] * 2
    rows = [
        base_row | {"player_id": n, "game_date": day}
        for n in range(tasks)
        for day in days
    ]
    return make_root(batter_daily=rows)


@pytest.fixture
def games(spark, root):
    return RawTableReader(spark, root).read(BATTER_DAILY)


def shuffle_partition_counts(df) -> list[int]:
    counts = re.findall(
        r"Exchange \w+partitioning\(.*, (\d+)\), [A-Z_]+,", final_plan(df)
    )
    return list(map(int, counts))


@pytest.fixture
def writes(monkeypatch):
    """Capture the DataFrame and maxPartitionBytes for each initial write of batter daily documents."""
    calls = []
    original_prepare_bases = VersionedTable._prepare_bases

    def spy_prepare_bases(table, df, head):
        if table.path.endswith("batter/data_type=daily"):
            calls.append((df, table.spark.conf.get(MAX_PARTITION_BYTES_SETTING, None)))
        return original_prepare_bases(table, df, head)

    monkeypatch.setattr(VersionedTable, "_prepare_bases", spy_prepare_bases)
    return calls


def test_publish_shuffles_versions_once_before_computing_ids(
    spark, games, tasks, writes
):
    published = DocumentStore(spark).publish(BATTER_DAYS, daily_documents(games))
    ((df, scan_bytes),) = writes
    assert (shuffle_partition_counts(df), scan_bytes) == ([tasks], "16m")
    map_side_plan = final_plan(df).partition("Exchange")[2]
    assert "Sort" not in map_side_plan and " AS id#" not in map_side_plan
    assert published.documents().count() == 10 * tasks
    assert spark.conf.get(MAX_PARTITION_BYTES_SETTING, None) is None


def test_skewed_key_is_partially_deduplicated_before_shuffle(games):
    documents_df = daily_documents(games.withColumn("player_id", games.player_id * 0))
    assert (
        "row_number(), 1, Partial" in final_plan(documents_df).partition("Exchange")[2]
    )
    assert documents_df.count() == 10


def test_rerun_builds_and_compares_documents_with_same_partition_count(
    spark, games, tasks, monkeypatch
):
    store = DocumentStore(spark)
    calls = []
    original_prepare = VersionedTable.prepare
    publish_in_order(store, [BATTER_DAYS], {BATTER_DAILY: games.where("player_id > 0")})

    def spy_prepare(table, df, head):
        calls.append(
            (
                set(shuffle_partition_counts(df)),
                spark.conf.get(MAX_PARTITION_BYTES_SETTING, None),
            )
        )
        return original_prepare(table, df, head)

    monkeypatch.setattr(VersionedTable, "prepare", spy_prepare)
    (rerun,) = publish_in_order(store, [BATTER_DAYS], {BATTER_DAILY: games})
    assert calls == [({tasks}, "16m")]
    assert rerun.written().count() == 10


def test_undeclared_columns_are_preserved_with_bounded_task_size(games, tasks):
    documents_df = daily_documents(games.withColumn("added", games.player_id + 1))
    assert shuffle_partition_counts(documents_df) == [tasks]
    assert documents_df.where("added = player_id + 1").count() == 10 * tasks


def test_export_task_size_is_bounded(spark, root, tasks, writes):
    reader_documents_export(spark, root)
    ((df, scan_bytes),) = writes
    assert (shuffle_partition_counts(df), scan_bytes, df.count()) == (
        [tasks],
        "16m",
        10 * tasks,
    )


def test_alert_partition_count_accounts_for_sliding_window_fan_out(
    games, tasks, tmp_path
):
    outs_df = games.selectExpr(*LINE_KEY, "h AS outs")
    daily_df = day_totals(
        LedgerEntry(str(tmp_path), LINE_KEY, outs_df, 0).first_deliveries(), "outs"
    )
    assert shuffle_partition_counts(daily_df) == [tasks]
    alerts_df = workload_alerts(daily_df)
    assert shuffle_partition_counts(alerts_df) == [-(-7 * tasks // 2), tasks]
    assert len(alerts_df.collect()) == 10 * tasks


def test_rolling_form_task_size_is_bounded(spark, root, tasks):
    form_df = batter_rolling_form(spark, root)
    assert shuffle_partition_counts(form_df) == [tasks, tasks]
    expected = [(n, g, 2 * g) for n in range(tasks) for g in range(1, 11)]
    assert_same_rows(rows_of(form_df.select("player_id", "g", "ab")), expected)


def test_streaks_task_size_is_bounded(spark, root, tasks):
    streaks_df = hitting_streaks(spark, root).select(
        "player_id", "longest", "streaks", "closing"
    )
    assert set(shuffle_partition_counts(streaks_df)) == {tasks}
    assert_same_rows(rows_of(streaks_df), [(n, 10, 1, 10) for n in range(tasks)])


def test_document_ids_are_not_dictionary_encoded(spark, make_root, tmp_path):
    base_row = {
        "player_id": 1,
        "season": 2025,
        "team": "Owls",
        "loaded_at": datetime(2025, 6, 1),
    }
    root = make_root(fielding=[base_row | {"pos": str(n)} for n in range(400)])
    inputs = {FIELDING: RawTableReader(spark, root).read(FIELDING)}
    publish_in_order(DocumentStore(spark, str(tmp_path)), [FIELDER_SEASONS], inputs)
    (file,) = tmp_path.rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_encoded = {
        col["path_in_schema"] for col in columns if col["has_dictionary_page"]
    }
    assert "team" in dictionary_encoded and "id" not in dictionary_encoded
