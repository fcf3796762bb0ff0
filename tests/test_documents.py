"""Test the document builders against hand-calculated results for small inputs."""

import random
from datetime import date

import pytest
from pyspark.sql import DataFrame

from seasonstats.functions.aggregates import row_count
from seasonstats.plans import batter, fielder, pitcher, runner, versus
from seasonstats.plans.games import aggregate_player_seasons
from seasonstats.plans.documents import player_index
from seasonstats.plans.result_sets import BATTER_INDEX, MATCHUP_PITCHERS
from seasonstats.sources.schemas import (
    BASE_RUNNING,
    BATTERS,
    FIELDING,
    PITCHERS,
    TEAM_YEARLY,
    VERSUS,
)
from tests.support.compare import assert_same_rows, collect_dicts, rows_of
from tests.support.tables import make_dataframe

SEASON = {"player_id": 7, "season": 2024}


def make_game(day: int, **stats) -> dict:
    return {"player_id": 7, "game_date": date(2024, 5, day), **stats}


def make_club(side: str, team_g: int) -> dict:
    return {"team_name": "Owls", "season": 2024, "side": side, "team_g": team_g}


def assert_single_document(documents: DataFrame, **expected) -> None:
    (document,) = collect_dicts(documents)
    assert {name: document[name] for name in expected} == expected


def test_batter_season(spark):
    sheets = make_dataframe(
        spark,
        BATTERS.sheets,
        SEASON | {"sheet": "basic_1", "team": "Otters"},
        SEASON | {"sheet": "basic_1", "team": "Owls"},
        SEASON | {"sheet": "basic_2", "sf": 1},
        SEASON | {"sheet": "detail", "ground_outs": 2, "air_outs": 3},
    )
    games = make_dataframe(
        spark,
        BATTERS.games,
        make_game(
            2,
            pa=5,
            ab=3,
            h=1,
            doubles=0,
            triples=0,
            hr=1,
            bb=1,
            hbp=0,
            so=1,
            season_avg=0.429,
        ),
        make_game(
            1,
            pa=4,
            ab=4,
            h=2,
            doubles=1,
            triples=0,
            hr=0,
            bb=0,
            hbp=0,
            so=2,
            season_avg=0.5,
        ),
    )
    documents = batter.season_documents(
        sheets, games, make_dataframe(spark, TEAM_YEARLY, make_club("batter", 3))
    )
    assert_single_document(
        documents,
        **{
            "id": "7_2024_yearly",
            "team": "Owls",
            "g": 2,
            "tb": 7,
            "xbh": 2,
            "gdp": None,
        },
        **{
            "avg": 0.429,
            "slg": 1.0,
            "obp": 0.444,
            "ops": 1.444,
            "isop": 0.571,
            "gpa": 0.45,
        },
        **{"go_ao": 0.67, "bb_k": 0.33, "is_regulated": "Y"},
    )


def test_pitcher_season(spark):
    sheets = make_dataframe(
        spark,
        PITCHERS.sheets,
        SEASON
        | {"sheet": "basic_2", "team": "Owls", "tbf": 30, "np": 100, "sac": 1, "sf": 1},
        SEASON | {"sheet": "detail_1", "doubles": 2, "triples": 0},
    )
    games = make_dataframe(
        spark,
        PITCHERS.games,
        make_game(1, res="승", ip=5 + 1 / 3, h=4, hr=1, bb=2, so=5, season_era=3.38),
        make_game(2, res="패", ip=1 + 1 / 3, h=2, hr=0, bb=1, so=1, season_era=5.4),
        make_game(3, res=" 승", ip=1 / 3, h=0, hr=0, bb=0, so=1, season_era=5.14),
    )
    teams = make_dataframe(
        spark, TEAM_YEARLY, make_club("pitcher", 7), make_club("batter", 100)
    )
    assert_single_document(
        pitcher.season_documents(sheets, games, teams),
        **{
            "g": 3,
            "w": 1,
            "l": 1,
            "hbp": 0,
            "ip": 7.0,
            "era": 5.14,
            "wpct": 0.5,
            "whip": 1.29,
        },
        **{
            "avg": 0.24,
            "babip": 0.278,
            "p_g": 33.3,
            "p_ip": 14.3,
            "k_9": 9.0,
            "bb_9": 3.86,
        },
        **{"k_bb": 2.33, "obp": 0.31, "slg": 0.44, "ops": 0.75, "is_regulated": "Y"},
    )


def test_stats_without_games_are_null_for_batters_and_zero_for_pitchers(spark):
    teams = make_dataframe(spark, TEAM_YEARLY)
    for side, plan_module, default in [(BATTERS, batter, None), (PITCHERS, pitcher, 0)]:
        sheets = make_dataframe(spark, side.sheets, SEASON | {"sheet": side.main_sheet})
        documents = plan_module.season_documents(
            sheets, make_dataframe(spark, side.games), teams
        )
        assert_single_document(
            documents, g=default, h=default, ops=default, team=None, is_regulated="N"
        )


@pytest.mark.parametrize(
    ("printed_by_day", "closing"),
    [
        ([(1, 0.9), (2, 0.25), (2, 0.3)], 0.3),
        ([(1, 0.9), (2, None)], None),
        ([(2, None), (2, -2_000_000.0)], -2_000_000.0),
        ([(2, 0.3), (2, 0.30001), (2, 0.30002), (1, 0.30003)], 0.30002),
        ([(1, 1e300), (1, 2_000_000.0), (2, -1e300)], -1e300),
        ([(2, 1e300), (2, 0.5), (2, 2e300)], 2e300),
    ],
)
def test_season_aggregation_takes_max_value_on_latest_date(
    spark, printed_by_day, closing
):
    rows = [
        make_game(day, season_avg=reported_avg) for day, reported_avg in printed_by_day
    ]
    aggregated = aggregate_player_seasons(
        make_dataframe(spark, BATTERS.games, *rows), "season_avg", row_count("g")
    )
    assert_single_document(
        aggregated, g=len(rows), last_game=date(2024, 5, 2), season_avg=closing
    )


def test_season_aggregation_orders_random_values_exactly(spark):
    rng = random.Random(0)

    def random_stat() -> float:
        return round(
            rng.uniform(-1, 1) * rng.choice([0.002, 1, 3e6]), rng.randint(2, 5)
        )

    days = [date(year, 5, day) for year in (1969, 2024) for day in (1, 2)]
    rows = [(rng.randrange(300), rng.choice(days), random_stat()) for _ in range(5000)]
    games = spark.createDataFrame(
        rows, "player_id bigint, game_date date, printed double"
    )
    expected = {(player_id, day.year): value for player_id, day, value in sorted(rows)}
    aggregated = collect_dicts(
        aggregate_player_seasons(games, "printed", row_count("g"))
    )
    assert {
        (row["player_id"], row["season"]): row["printed"] for row in aggregated
    } == expected


def test_daily_documents_keep_latest_row_without_merging_columns(spark):
    games = make_dataframe(
        spark,
        BATTERS.games,
        make_game(1, ab=4, h=4, note="first game"),
        make_game(1, ab=3, h=1),
        {"player_id": 7, "ab": 0, "h": 0},
    )
    documents = batter.daily_documents(games).select("id", "season", "game_avg", "note")
    expected = [
        ("7_2024-05-01_daily", 2024, 0.333, None),
        ("7_daily", None, None, None),
    ]
    assert_same_rows(rows_of(documents), expected)


def test_fielder_season_keeps_all_positions_under_same_id(spark):
    catcher = {"pos": "포수", "po": 60, "assists": 5, "errors": 1, "sb": 2, "cs": 1}
    no_position = {"pos": None, "po": 0, "assists": 0, "errors": 0, "sb": 0, "cs": 0}
    documents = fielder.season_documents(
        make_dataframe(spark, FIELDING, SEASON | catcher, SEASON | no_position)
    )
    expected = [
        ("7_2024_yearly", "포수", 0.985, 33.3),
        ("7_2024_yearly", None, None, None),
    ]
    assert_same_rows(rows_of(documents.select("id", "pos", "fpct", "cs_per")), expected)


def test_refetch_overwrites_runner_season_even_with_nulls(spark):
    versions = make_dataframe(
        spark, BASE_RUNNING, SEASON | {"sb": 7, "cs": 1}, SEASON | {"sb": 8}
    )
    assert_single_document(
        runner.season_documents(versions), sb=8, cs=None, sba=None, sb_per=None
    )


def test_index_has_one_entry_per_handedness_and_position(spark):
    sheets = make_dataframe(spark, BATTERS.sheets, SEASON | {"sheet": "basic_1"})
    undated = {"player_id": 7, "hitting": "양타"}
    games = make_dataframe(
        spark,
        BATTERS.games,
        make_game(1, hitting="우타"),
        make_game(2, hitting="우타"),
        undated,
    )
    earlier_season = {"player_id": 7, "season": 2023, "pos": "투수"}
    fielding = make_dataframe(
        spark, FIELDING, SEASON | {"pos": "포수"}, SEASON, earlier_season
    )
    seasons = batter.season_documents(sheets, games, make_dataframe(spark, TEAM_YEARLY))
    entries = player_index(BATTER_INDEX, seasons, games, fielding)
    expected = [
        ("7_batter", side, pos) for side in ("우타", "양타") for pos in ("포수", None)
    ]
    assert_same_rows(rows_of(entries.select("id", "hitting", "pos")), expected)


def test_traded_pitcher_is_listed_with_both_teams(spark):
    matchups = [
        {"pitcher_id": 7, "batter_id": batter_id, "season": 2024, "pitcher_team": team}
        for batter_id, team in enumerate(["Owls", "Owls", "Otters"])
    ]
    pitchers = versus.player_list(
        MATCHUP_PITCHERS, make_dataframe(spark, VERSUS, *matchups)
    )
    expected = [("7_2024_player_pitcher", team) for team in ("Owls", "Otters")]
    assert_same_rows(rows_of(pitchers.select("id", "pitcher_team")), expected)
