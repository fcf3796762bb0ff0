from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from seasonstats.audits.leftovers import stale_documents
from seasonstats.jobs import versus
from seasonstats.jobs.batters import run_batter_job
from seasonstats.jobs.documents import (
    batter_player_index,
    pitcher_season,
    runner_season,
)
from seasonstats.jobs.export import reader_documents_export
from seasonstats.jobs.game_log import (
    game_log_compaction,
    game_log_validation,
    pitching_log_validation,
)
from seasonstats.jobs.totals import refresh_batter_totals, refresh_totals, totals_table
from seasonstats.plans.recipes import build
from seasonstats.plans.result_sets import BATTER_SEASONS
from seasonstats.sinks.store import DocumentStore
from seasonstats.sinks.table import VersionedTable
from seasonstats.sources.records import RawTableReader, loaded_before
from seasonstats.sources.schemas import BATTER_DAILY
from tests.support.compare import assert_same_rows, collect_dicts, rows_of
from tests.support.tables import read_rows, write_table

MIDSEASON = datetime(2025, 7, 1)


def test_interrupted_versus_job_completes_on_restart(spark, awkward_root):
    def interrupt(_publication):
        raise InterruptedError

    store = DocumentStore(spark)
    initial_run = versus.run_versus_job(awkward_root, store, MIDSEASON)
    with pytest.raises(InterruptedError):
        versus.run_versus_job(awkward_root, store, on_published=interrupt)
    assert [result.table.head() == result.after for result in initial_run] == [
        False,
        True,
        True,
    ]

    restarted_run = versus.run_versus_job(awkward_root, store)
    assert [result.alters_store for result in restarted_run] == [False, True, True]
    for uninterrupted in versus.run_versus_job(awkward_root, DocumentStore(spark)):
        stored = store.read(uninterrupted.result_set)
        assert_same_rows(rows_of(stored), rows_of(uninterrupted.documents()))


def test_missing_result_set_is_backfilled_from_full_history(spark, awkward_root):
    store = DocumentStore(spark)
    versus.run_versus_job(awkward_root, store, since=MIDSEASON)
    assert not any(
        result.alters_store for result in versus.run_versus_job(awkward_root, store)
    )


class TestBatterJob:
    def test_rejects_unknown_mode(self, spark, empty_root):
        with pytest.raises(ValueError, match="entire, current, not 'latest'"):
            run_batter_job(empty_root, DocumentStore(spark), mode="latest")

    @pytest.mark.parametrize(
        ("sheets_by_path", "games_of_2023"), [(True, None), (False, 1)]
    )
    def test_current_mode_with_refetched_season(
        self, spark, make_root, sheets_by_path, games_of_2023
    ):
        sheet = {"player_id": 7, "sheet": "basic_1"}
        root = make_root(
            batter_yearly=[
                sheet | {"season": 2023, "source_file": "2023_refetched_2024.parquet"},
                sheet | {"season": 2024, "source_file": "2024.parquet"},
            ],
            batter_daily=[
                {"player_id": 7, "game_date": date(year, 5, 1)} for year in (2023, 2024)
            ],
            batter_roster=[{"line_no": 2, "line_text": "7"}],
        )
        store = DocumentStore(spark)
        run_batter_job(root, store)
        run_batter_job(
            root, store, mode="current", season=2024, sheets_by_path=sheets_by_path
        )
        seasons = store.read(BATTER_SEASONS).select("season", "g")
        assert_same_rows(rows_of(seasons), [(2023, games_of_2023), (2024, 1)])


def test_incremental_totals_match_full_rebuild(spark, awkward_root, tmp_path):
    games = RawTableReader(spark, awkward_root).read(BATTER_DAILY)
    refreshed, rebuilt = (
        totals_table(spark, tmp_path / name) for name in ("refreshed", "rebuilt")
    )
    refresh_totals(rebuilt, games, "all")
    refresh_totals(refreshed, games.limit(0), "none")
    for bucket in range(2):
        batch = games.where(loaded_before(MIDSEASON)).where(
            f"pmod(hash(loaded_at), 2) = {bucket}"
        )
        refresh_totals(refreshed, batch, f"part {bucket}")
    increment = games.where(~loaded_before(MIDSEASON))
    updated_totals = collect_dicts(refresh_totals(refreshed, increment, "later"))

    new_games = sum(total["g"] - total["g_before"] for total in updated_totals)
    assert new_games == increment.where("game_date IS NOT NULL").count() > 0
    assert rows_of(refresh_totals(refreshed, increment, "later")) == []
    assert_same_rows(
        *(rows_of(table.read().drop("g_before")) for table in (refreshed, rebuilt))
    )


def test_validation_routes_each_row_to_exactly_one_table(spark, awkward_root, tmp_path):
    for _ in range(2):
        game_log_validation(spark, awkward_root, tmp_path)
    pitching_log_validation(spark, awkward_root, tmp_path)
    out_dir = tmp_path / "batter_daily"
    tables = [
        VersionedTable(spark, out_dir / name).read()
        for name in ("accepted", "quarantine")
    ]
    accepted, quarantined = (rows_of(table.drop("reason")) for table in tables)
    input_rows = [row.values() for row in read_rows(awkward_root, BATTER_DAILY)]
    assert accepted and quarantined
    assert_same_rows(accepted + quarantined, input_rows)


def test_compaction_deduplicates_rows_and_is_idempotent(spark, awkward_root, tmp_path):
    for _ in range(2):
        game_log_compaction(spark, awkward_root, tmp_path / "batter_daily.parquet")
    compacted = RawTableReader(spark, tmp_path).read(BATTER_DAILY)
    distinct_rows = {
        tuple(row.values()) for row in read_rows(awkward_root, BATTER_DAILY)
    }
    assert_same_rows(rows_of(compacted), distinct_rows)
    rerun_summary = collect_dicts(
        game_log_compaction(spark, tmp_path, tmp_path / "batter_daily.parquet")
    )
    assert all(season["rows_in"] == season["rows_out"] for season in rerun_summary)
    assert spark.read.parquet(f"{tmp_path}/batter_daily.parquet").count() == len(
        distinct_rows
    )


def test_index_entry_becomes_stale_once_position_is_known(spark, make_root, tmp_path):
    sheets = [
        {"player_id": player, "season": 2024, "sheet": "basic_1"} for player in (7, 8)
    ]
    initial_root = make_root(batter_yearly=sheets)
    updated_root = make_root(
        batter_yearly=sheets, fielding=[sheets[0] | {"pos": "포수"}]
    )
    batter_player_index(spark, initial_root, tmp_path)
    assert rows_of(stale_documents(spark, initial_root, tmp_path)) == []
    batter_player_index(spark, updated_root, tmp_path)
    expected = [("consolidated", "batter", 2024, "7_batter", 1)]
    assert rows_of(stale_documents(spark, updated_root, tmp_path)) == expected


@pytest.mark.parametrize(
    "log", ["batter_daily.parquet", "batter_datasets/batter_daily"]
)
def test_totals_track_file_changes_regardless_of_load_timestamps(spark, tmp_path, log):
    def write_and_refresh(file_name: str, *load_days: int) -> list[tuple]:
        game = {"player_id": 7, "game_date": date(2025, 5, 1)}
        rows = [game | {"loaded_at": datetime(2025, 5, day)} for day in load_days]
        path = tmp_path / "records" / log / file_name
        if rows:
            write_table(path, BATTER_DAILY, rows)
            if "datasets" in log:
                pq.write_table(
                    pq.read_table(path).drop_columns(["source_file", "loaded_at"]), path
                )
        refresh_batter_totals(spark, tmp_path / "records", tmp_path / "totals")
        return rows_of(totals_table(spark, tmp_path / "totals").read().select("g"))

    assert write_and_refresh("first.parquet", 5) == [(1,)]
    assert write_and_refresh("equal and earlier [1].parquet", 5, 2) == [(3,)]
    assert write_and_refresh("nothing") == [(3,)]
    assert write_and_refresh("first.parquet", 5, 6) == [(4,)]


def test_undeclared_columns_are_published_and_compared(spark, make_root, tmp_path):
    def publish(speeds: list[int | None]) -> list[tuple]:
        sheets = [
            {"player_id": player, "season": 2025, "sheet": "basic_2"}
            for player in (7, 8, 8)
        ]
        root = make_root(pitcher_yearly=sheets)
        path = f"{root}/pitcher_yearly.parquet"
        with_speed = pq.read_table(path).append_column("speed", pa.array(speeds))
        pq.write_table(with_speed.append_column("retired", pa.array([True] * 3)), path)
        documents = pitcher_season(spark, root, tmp_path)
        return sorted(rows_of(documents.select("player_id", "speed", "source_retired")))

    assert publish([140, 150, None]) == [(7, 140, True), (8, None, True)]
    assert publish([141, 150, None]) == [(7, 141, True), (8, None, True)]


def test_export_uses_reader_field_names_and_is_idempotent(spark, make_root, tmp_path):
    season = {"player_id": 7, "season": 2022}
    root = make_root(
        pitcher_daily=[
            {"player_id": 7, "game_date": date(2022, 1, 8), "ip": 6.0, "so": 4}
        ],
        batter_daily=[{"player_id": 7, "doubles": -2}],
        pitcher_yearly=[season | {"sheet": "basic_2", "player_name": ""}],
        fielding=[season | {"pos": pos, "errors": 2} for pos in ("투수", "포수")],
        team_yearly=[
            {"team_name": "Owls", "season": 2022, "side": "pitcher", "wins": 3}
        ],
    )
    for _ in range(2):
        fields = rows_of(reader_documents_export(spark, root, tmp_path))
    assert set(fields) >= {
        ("pitcher", "daily", 2022, "date", 1, 19000.0),
        ("pitcher", "yearly", 2022, "K/9", 1, 6.0),
        ("pitcher", "yearly", 2022, "name", 1, None),
        ("pitcher", "yearly", 2022, "player_id", 1, 7.0),
        ("batter", "daily", None, "2B", 1, 2.0),
        ("fielder", "yearly", 2022, "E", 2, 4.0),
        ("fielder", "yearly", 2022, "POS", 2, None),
        ("consolidated", "pitcher", 2022, "position", 2, None),
        ("consolidated", "pitcher", 2022, "year", 2, 4044.0),
        ("team", "pitcher", 2022, "wins", 1, 3.0),
        ("team", "pitcher", 2022, "data_type", 1, None),
    }
    assert spark.read.parquet(f"{tmp_path}/fielder").where("year = 2022").count() == 2
