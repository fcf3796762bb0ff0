"""Streaming results must match the batch SQL, regardless of micro-batch boundaries or restarts."""

from datetime import date, datetime
from itertools import count
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from seasonstats.catalog import STREAMS
from seasonstats.jobs.documents import batter_daily_documents
from seasonstats.plans.games import LINE_KEY
from seasonstats.sinks.table import VersionedTable
from seasonstats.sources.schemas import (
    BATTER_DAILY,
    PITCHER_DAILY,
    RAW_TABLES,
    VERSUS,
    RawTable,
)
from seasonstats.streaming import runner
from seasonstats.streaming.ledger import LedgerEntry
from seasonstats.streaming.periods import stream_weekly_batting
from seasonstats.streaming.runner import Pace
from seasonstats.streaming.spells import stream_batter_active_spells
from seasonstats.streaming.versions import (
    stream_daily_publish,
    stream_versus_career_totals,
)
from seasonstats.streaming.workload import stream_pitcher_workload_alerts
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql_file, assert_same_rows, rows_of
from tests.support.tables import make_dataframe, write_table

STREAMED_TABLES = (BATTER_DAILY, PITCHER_DAILY, VERSUS)


class FileFeed:
    """Simulates a file stream by writing sequentially numbered Parquet files to a data root."""

    def __init__(self, root: Path):
        self.root = str(root)
        self._numbers = count()

    def land(self, table: RawTable, *rows: dict) -> None:
        relative_path = f"{table.name}.parquet/{next(self._numbers)}.parquet"
        write_table(Path(self.root, relative_path), table, list(rows))


@pytest.fixture
def feed(tmp_path):
    return FileFeed(tmp_path / "records")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


def make_game(day: int, **overrides) -> dict:
    defaults = {
        "player_id": 7,
        "game_date": date(2025, 5, day),
        "loaded_at": datetime(2025, 5, day),
    }
    return defaults | overrides


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_sql_after_crash_and_replay(
    spark, feed, folder, monkeypatch, job
):
    rows = generate_edge_case_tables(seed=11)
    for table in RAW_TABLES:
        feed.land(
            table,
            *(rows[table.name][0::3] if table in STREAMED_TABLES else rows[table.name]),
        )
    job(spark, feed.root, folder)
    for offset in (1, 2):
        for table in STREAMED_TABLES:
            feed.land(table, *rows[table.name][offset::3])

    original_commit = VersionedTable.commit

    def commit_and_crash(table, prepared):
        original_commit(table, prepared)
        raise InterruptedError("stopped before Spark noted the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "commit", commit_and_crash)
        job(spark, feed.root, folder, Pace(files_per_batch=1))
    assert_matches_sql_file(
        job(spark, feed.root, folder, Pace(files_per_batch=1)), job, feed.root
    )


def test_late_game_merges_two_spells_and_table_is_compacted(
    spark, feed, folder, monkeypatch
):
    def run_and_collect_spells() -> list[tuple]:
        result_df = stream_batter_active_spells(spark, feed.root, folder)
        return rows_of(result_df.selectExpr("day(first_game)", "day(last_game)", "g"))

    monkeypatch.setattr(runner, "MAX_REVISIONS", 1)
    feed.land(BATTER_DAILY, make_game(1), make_game(21))
    assert_same_rows(run_and_collect_spells(), [(1, 1, 1), (21, 21, 1)])
    feed.land(BATTER_DAILY, make_game(11), make_game(21))
    assert run_and_collect_spells() == [(1, 21, 3)]
    assert len(VersionedTable(spark, f"{folder}/active_spells").head().parts) == 1


def test_correction_retracts_alert(spark, feed, folder):
    def run_and_collect_alerts() -> list[tuple]:
        result_df = stream_pitcher_workload_alerts(spark, feed.root, folder)
        return rows_of(result_df.selectExpr("day(period_end)", "outs", "reason"))

    feed.land(PITCHER_DAILY, make_game(1, ip=9.0), make_game(6, ip=6.0))
    assert_same_rows(run_and_collect_alerts(), [(6, 45, "outs"), (7, 45, "outs")])
    feed.land(PITCHER_DAILY, make_game(7, ip=-1.0))
    assert run_and_collect_alerts() == [(6, 45, "outs")]


def test_undated_and_overdue_records_are_quarantined_once(spark, feed, folder):
    on_time = make_game(1, h=1, loaded_at=datetime(2025, 5, 15, 23, 59))
    overdue = make_game(1, h=2, loaded_at=datetime(2025, 5, 16))
    feed.land(BATTER_DAILY, on_time, overdue)
    stream_weekly_batting(spark, feed.root, folder)
    feed.land(BATTER_DAILY, make_game(1, h=3, game_date=None))
    weekly_df = stream_weekly_batting(spark, feed.root, folder)
    assert rows_of(weekly_df.select("week_start", "g", "h")) == [
        (date(2025, 4, 28), 1, 1)
    ]
    quarantined_df = spark.read.parquet(f"{folder}/set_aside").select("h", "reason")
    assert_same_rows(rows_of(quarantined_df), [(2, "overdue"), (3, "undated")])


def test_out_of_order_record_does_not_overwrite_newer_document(spark, feed, folder):
    feed.land(BATTER_DAILY, make_game(1, h=2, loaded_at=datetime(2025, 5, 2)))
    stream_daily_publish(spark, feed.root, folder)
    feed.land(BATTER_DAILY, make_game(1, h=1))
    assert rows_of(stream_daily_publish(spark, feed.root, folder).select("h")) == [(2,)]


def test_stale_streamed_record_does_not_overwrite_batch_publish(
    spark, feed, folder, make_root
):
    feed.land(BATTER_DAILY, make_game(1, h=1))
    stream_daily_publish(spark, feed.root, folder)
    newer_root = make_root(
        batter_daily=[make_game(1, h=9, loaded_at=datetime(2025, 5, 9))]
    )
    batter_daily_documents(spark, newer_root, folder)
    feed.land(BATTER_DAILY, make_game(1, h=2, loaded_at=datetime(2025, 5, 2)))
    assert rows_of(stream_daily_publish(spark, feed.root, folder).select("h")) == [(9,)]


def test_existing_table_with_new_checkpoint_raises(spark, feed, folder, tmp_path):
    feed.land(BATTER_DAILY, make_game(1))
    stream_batter_active_spells(spark, feed.root, folder)
    copytree(folder, tmp_path / "restored", ignore=ignore_patterns("_checkpoints"))
    with pytest.raises(StreamingQueryException, match="restore its checkpoint"):
        stream_batter_active_spells(spark, feed.root, str(tmp_path / "restored"))


def test_spell_spans_year_boundary(spark, feed, folder):
    days = date(2024, 12, 28), date(2025, 1, 7)
    feed.land(BATTER_DAILY, *(make_game(1, game_date=day) for day in days))
    assert rows_of(stream_batter_active_spells(spark, feed.root, folder)) == [
        (7, *days, 2, 0, 0)
    ]


def test_batch_reads_only_ledger_partitions_for_its_load_dates(spark, folder):
    def make_entry(batch_id: int, *load_times: datetime) -> LedgerEntry:
        batch_df = make_dataframe(
            spark, BATTER_DAILY, *(make_game(1, loaded_at=ts) for ts in load_times)
        )
        return LedgerEntry(folder, LINE_KEY, batch_df, batch_id)

    backfill = [
        datetime(year, month, 1)
        for year in (2018, 2019, 2020)
        for month in range(1, 13)
    ]
    make_entry(0, *backfill).record()
    make_entry(1, *(datetime(2025, 5, day) for day in (1, 2, 3))).record()
    new_df = make_entry(
        2, backfill[0], datetime(2025, 5, 3), datetime(2025, 5, 4)
    ).first_deliveries()
    assert rows_of(new_df.select("loaded_at")) == [(datetime(2025, 5, 4),)]
    scanned_partitions = {Path(path).parent.name for path in new_df.inputFiles()}
    assert scanned_partitions == {"period=2018", "period=2025-05-03"}


@pytest.mark.parametrize(
    "job",
    [
        stream_batter_active_spells,
        stream_pitcher_workload_alerts,
        stream_versus_career_totals,
    ],
)
def test_small_batch_reads_only_affected_season_partitions(spark, feed, folder, job):
    def land_seasons(*years: int) -> None:
        games = [
            make_game(1, game_date=date(year, 5, len(years)), ip=15.0) for year in years
        ]
        feed.land(BATTER_DAILY, *games)
        feed.land(PITCHER_DAILY, *games)
        feed.land(
            VERSUS,
            *({"pitcher_id": 1, "batter_id": 2, "season": year} for year in years),
        )

    for table in RAW_TABLES:
        feed.land(table)
    land_seasons(2018, 2024, 2025)
    job(spark, feed.root, folder)
    data_files = Path(folder).glob("*/revision=*/**/*.parquet")
    backups = {
        path: path.read_bytes()
        for path in data_files
        if path.parent.name != "season=2025"
    }
    for path in backups:
        # Deliberately corrupt the other seasons' files so that any attempt to read them fails.
        path.write_text("not Parquet")
    land_seasons(2025)
    job(spark, feed.root, folder)
    for path, content in backups.items():
        path.write_bytes(content)
    assert backups
    assert_matches_sql_file(job(spark, feed.root, folder), job, feed.root)
