import re
from datetime import date
from pathlib import Path

import pytest

from seasonstats.catalog import CATALOG
from seasonstats.cli import PUBLISHERS, build_parser, main
from seasonstats.plans.result_sets import MATCHUPS
from seasonstats.sinks.store import DocumentStore
from tests.support.compare import rows_of

COMMANDS = [*PUBLISHERS, "compact_store", *(function.__name__ for function in CATALOG)]


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "text",
    [
        build_parser().format_help(),
        (Path(__file__).parents[1] / "README.md").read_text("utf-8"),
    ],
    ids=["help", "readme"],
)
def test_every_command_is_documented(text):
    assert set(COMMANDS) - set(re.findall(r"\w+", text)) == set()


def test_publish_mirror_and_compact(spark, make_root, tmp_path, capsys):
    matchup = {"pitcher_id": 1, "batter_id": 2, "season": 2025}
    root = make_root(versus=[matchup | {"pa": 3}, matchup | {"pa": 4}])
    store = tmp_path / "store"
    assert run("publish_versus", root, store, "--as-of", "2025-11-01T00:00:01") == 0
    capsys.readouterr()

    mirror_args = [
        "--mirror",
        "json",
        "--mirror-option",
        f"path={tmp_path}/{{container}}",
    ]
    assert run("publish_versus", root, store, *mirror_args, "--reader-names") == 0
    assert "|versus|versus|0|1|0|1|" in capsys.readouterr().out.replace(" ", "")
    mirrored = spark.read.json(f"{tmp_path}/versus").select("data_type", "PA")
    assert dict(rows_of(mirrored)) == {
        "versus": 4,
        "player_pitcher": None,
        "player_batter": None,
    }

    assert run("compact_store", store) == 0
    assert len(DocumentStore(spark, store).table(MATCHUPS).head().parts) == 1


def test_query_accepts_season_and_save_options(spark, make_root, tmp_path):
    game = {"player_id": 7, "game_date": date(2019, 5, 1), "ab": 4, "h": 1}
    root = make_root(batter_daily=[game])
    assert (
        run(
            "batter_average_projection",
            root,
            "--season",
            2020,
            "--save",
            tmp_path / "out",
        )
        == 0
    )
    saved = spark.read.parquet(str(tmp_path / "out"))
    assert rows_of(saved.select("player_id", "last_avg")) == [(7, 0.25)]


def test_stream_writes_table_to_given_directory(spark, empty_root, tmp_path):
    assert (
        run("stream_versus_career_totals", empty_root, tmp_path, "--files-per-batch", 1)
        == 0
    )
    assert (tmp_path / "career_totals").is_dir()


def test_missing_input_is_reported_in_one_line(spark, tmp_path, capsys):
    assert run("batting_leaders", tmp_path) == 1
    assert capsys.readouterr().err.startswith("seasonstats: found neither")


def test_unknown_mode_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        run("publish_batters", "records", "store", "--mode", "latest")
    assert "invalid choice" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["publish_batters", "batter_current_season_job"])
def test_sheets_by_path_is_opt_in(command):
    parse = build_parser().parse_args
    assert not parse([command, "records", "store"]).sheets_by_path
    assert parse([command, "records", "store", "--sheets-by-path"]).sheets_by_path
