from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from seasonstats.audits.deliveries import double_delivery_audit
from seasonstats.jobs.batters import batter_current_season_job
from seasonstats.jobs.documents import (
    batter_daily_documents,
    batter_season,
    runner_season,
)
from seasonstats.jobs.game_log import game_log_compaction
from seasonstats.reports.streaks import hitting_streaks
from seasonstats.sources import schemas
from seasonstats.sources.folders import (
    MissingColumnsError,
    read_declared,
    read_matching_folders,
    read_lines,
    read_merged,
    read_widened,
)
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.roster import roster_csv_read
from seasonstats.sources.scraped import LOCATIONS, normalize_header
from tests.support.compare import (
    assert_matches_sql_file,
    assert_same_rows,
    collect_dicts,
    rows_of,
)
from tests.support.sessions import configured
from tests.support.tables import FIRST_LOADED_AT, write_columns

HITS_SCHEMA = StructType().add("player_id", "long").add("h", "long")


class TestFolders:
    def test_schemas_are_merged_by_column_name(self, spark, tmp_path):
        write_columns(tmp_path / "a.parquet", player_id=[1], h=[2])
        write_columns(tmp_path / "b.parquet", gdp=[3], player_id=[4])
        merged_df = read_merged(spark, tmp_path).select("player_id", "h", "gdp")
        assert_same_rows(rows_of(merged_df), [(1, 2, None), (4, None, 3)])

    def test_declared_column_missing_from_older_files_is_null(self, spark, tmp_path):
        write_columns(tmp_path / "a.parquet", player_id=[1])
        write_columns(tmp_path / "b.parquet", h=[3], player_id=[2], undeclared=[0])
        assert_same_rows(
            rows_of(read_declared(spark, tmp_path, HITS_SCHEMA)), [(1, None), (2, 3)]
        )
        assert_same_rows(
            rows_of(read_widened(spark, tmp_path, HITS_SCHEMA)),
            [(1, None, None), (2, 3, 0)],
        )

    def test_declared_column_missing_from_all_files_raises(self, spark, tmp_path):
        write_columns(tmp_path / "a.parquet", player_id=[1])
        with pytest.raises(MissingColumnsError, match="missing required columns: h$"):
            read_declared(spark, tmp_path, HITS_SCHEMA)

    def test_path_filter_matches_only_folder_names_below_root(self, spark, tmp_path):
        root = tmp_path / "archive [2025]"
        write_columns(root / "2025" / "deeper" / "a.parquet", player_id=[1], h=[1])
        write_columns(root / "late 2025+" / "b.parquet", player_id=[2], h=[2])
        (root / "2024").mkdir()
        # Deliberately invalid Parquet, so any attempt to read this file fails.
        (root / "2024" / "2025.parquet").write_text("not Parquet")
        matched_df = read_matching_folders(spark, str(root), "2025", HITS_SCHEMA)
        assert_same_rows(rows_of(matched_df), [("2025", 1, 1), ("late 2025+", 2, 2)])
        assert (
            rows_of(read_matching_folders(spark, str(root), "1999", HITS_SCHEMA)) == []
        )

    def test_line_numbers_continue_across_file_splits(self, spark, tmp_path):
        (tmp_path / "lists").mkdir()
        expected = [
            (f"lists/{name}", n, f"{name}{n * 7}")
            for name in "ab"
            for n in range(1, 200)
        ]
        for path, _, text in expected:
            with (tmp_path / path).open("a") as handle:
                print(text, file=handle)
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
            assert_same_rows(
                rows_of(read_lines(spark, str(tmp_path), "lists")), expected
            )


class TestRecords:
    def test_missing_table_error_lists_searched_paths(self, spark, tmp_path):
        with pytest.raises(
            FileNotFoundError, match="fielding.parquet nor .*fielding_datasets"
        ):
            RawTableReader(spark, tmp_path).read(schemas.FIELDING)

    def test_scraped_folders_cannot_be_streamed(self, spark, scraped_root):
        with pytest.raises(
            FileNotFoundError, match="a stream needs plain Parquet files"
        ):
            RawTableReader(spark, scraped_root).stream(schemas.BATTER_DAILY)

    def test_as_of_reads_point_in_time_snapshot(self, spark, make_root):
        versions = [{"player_id": 1, "season": 2025, "sb": sb} for sb in (3, 4, 5)]
        reader = RawTableReader(
            spark, make_root(base_running=versions), FIRST_LOADED_AT + timedelta(0, 2)
        )
        assert rows_of(reader.read_latest(schemas.BASE_RUNNING).select("sb")) == [(4,)]


@pytest.fixture
def scraped_root(tmp_path) -> str:
    """Write records for two batters in the scraper's layout, with only one on the roster."""
    root = tmp_path / "scraped in 2025"
    batter_dir = root / "batter_datasets"
    for year in (2024, 2025):
        key_cols = {"id": ["12", "6123"], "year": [year, year]}
        tables = {
            "basic_1": {
                "name": ["Solmoe", "Vor"],
                "team": ["Owls", "Owls"],
                "AVG": [0.1, 0.1],
            },
            "basic_2": {"SF": [0, 0], "PH-BA": [0.5, None]},
            "detail": {"GO": [3, 1], "AO": [2, 1]},
        }
        for table, columns in tables.items():
            write_columns(
                batter_dir / "yearly" / table / f"{year}.parquet", **key_cols, **columns
            )
    for player in ("12", "6123"):
        dates = [date(2024, 5, 1), date(2025, 5, 1), date(2025, 5, 1)]
        unused_cols = dict.fromkeys(
            ["R", "2B", "3B", "HR", "RBI", "BB", "HBP", "SO", "GDP"], [0] * 3
        )
        write_columns(
            batter_dir / "batter_daily" / f"{player}.parquet",
            **{
                "id": [player] * 3,
                "date": dates,
                "PA": [4] * 3,
                "AB": [4] * 3,
                "H": [0, 3, 1],
            },
            **{
                "seasonAVG": [0, 0.75, 0.5],
                "throwing": ["우투"] * 3,
                "hitting": ["우타"] * 3,
            },
            **unused_cols,
        )
        splits = {"id": [player] * 2, "year": [2024, 2025], "category": ["0-0"] * 2}
        write_columns(batter_dir / "batter_situation" / f"{player}.parquet", **splits)
    for side in schemas.CLUB_SIDES:
        team = {"team_name": ["Owls"], "year": [2025], "team_G": [2]}
        write_columns(root / "team_datasets" / side / "all.parquet", **team)
    fielding = dict.fromkeys(["IP", "PO", "A", "E", "SB", "CS"], [1]) | {
        "POS": ["포수"]
    }
    write_columns(
        root / "fielding_datasets" / "all.parquet", id=[12], year=[2025], **fielding
    )
    (root / "Entire_Batter_Number.csv").write_text(
        '6123,header\n"12",Solmoe\n\nx\n12\n'
    )
    return str(root)


class TestScrapedFolders:
    @pytest.mark.parametrize(
        ("heading", "name"),
        [
            ("2B", "doubles"),
            ("HBP", "hbp"),
            ("seasonERA", "season_era"),
            ("team_G", "team_g"),
        ],
    )
    def test_header_is_normalized_to_column_name(self, heading, name):
        assert normalize_header(heading) == name

    def test_extra_columns_pass_through_unless_recomputed(self, spark, scraped_root):
        seasons_df = batter_season(spark, scraped_root).where("season = 2025")
        expected = [(12, 2, 0.75, 1.5, "Y", 0.5), (6123, 2, 0.75, 1.0, "Y", None)]
        actual = seasons_df.select(
            "player_id", "g", "avg", "go_ao", "is_regulated", "ph_ba"
        )
        assert_same_rows(rows_of(actual), expected)

    def test_doubleheader_deduplicates_to_last_row_in_file(self, spark, scraped_root):
        daily_df = batter_daily_documents(spark, scraped_root).where(
            "id = '12_2025-05-01_daily'"
        )
        assert [row["h"] for row in collect_dicts(daily_df)] == [1]

    def test_roster_reader_skips_header(self, spark, scraped_root):
        roster_df = roster_csv_read(spark, scraped_root).drop("source_file")
        expected = [
            (2, 12, "ok"),
            (3, None, "blank"),
            (4, None, "invalid"),
            (5, 12, "repeat"),
        ]
        assert_same_rows(rows_of(roster_df), expected)

    def test_current_season_ignores_root_folder_name(self, spark, scraped_root):
        overview_df = batter_current_season_job(spark, scraped_root)
        actual = overview_df.select(
            "player_id", "season", "g", "daily_docs", "situation_docs"
        )
        assert_same_rows(
            rows_of(actual), [(12, 2025, 2, 1, 1), (6123, 2025, None, 0, 0)]
        )

    def test_missing_required_column_raises(self, spark, tmp_path):
        write_columns(
            tmp_path / "runner_datasets" / "all.parquet", id=[1], year=[2025], SB=[1]
        )
        with pytest.raises(
            MissingColumnsError, match="runner_datasets is missing .*: cs$"
        ):
            runner_season(spark, str(tmp_path))

    @pytest.mark.parametrize("odd", [{"id": ["x7"]}, {"SB": [1.5]}])
    def test_invalid_cast_raises(self, spark, tmp_path, odd):
        valid_cols = {"id": ["7"], "year": [2025], "SB": [1.0], "CS": [0]}
        write_columns(tmp_path / "runner_datasets" / "all.parquet", **valid_cols | odd)
        with pytest.raises(
            PySparkException, match="all.parquet: (player_id is 'x7'|sb is '1.5')"
        ):
            RawTableReader(spark, tmp_path).read(schemas.BASE_RUNNING).collect()

    @pytest.mark.parametrize(
        "query", [game_log_compaction, hitting_streaks, double_delivery_audit]
    )
    def test_duplicate_handling_matches_plain_tables(
        self, spark, make_root, tmp_path, query
    ):
        rows = [
            {"player_id": 7, "game_date": date(2025, 5, day), "pa": 4, "ab": 4, "h": h}
            | {"loaded_at": FIRST_LOADED_AT + timedelta(index)}
            for index, (day, h) in enumerate([(1, 1), (2, 2), (2, 0), (3, 1)])
        ]
        root = Path(make_root(batter_daily=[*rows, rows[1], rows[0]]))
        game_log = pq.read_table(root / "batter_daily.parquet").drop_columns(
            ["source_file", "loaded_at"]
        )
        scraped_path = tmp_path / LOCATIONS[schemas.BATTER_DAILY].path / "7.parquet"
        write_columns(
            scraped_path, **dict(zip(game_log.column_names, game_log.columns))
        )
        for name in ("batter_yearly.parquet", "team_yearly.parquet"):
            (tmp_path / name).write_bytes((root / name).read_bytes())
        assert_matches_sql_file(query(spark, str(tmp_path)), query, str(root))
