"""Season, daily and situational split documents for batters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from seasonstats.functions.aggregates import row_count, nullable_sums
from seasonstats.functions.rates import (
    ON_BASE_CHANCES,
    TIMES_ON_BASE,
    TOTAL_BASES,
    needed_plate_appearances,
    rate,
    fast_round,
)
from seasonstats.functions.situations import BATTER_FAMILIES
from seasonstats.operators.frames import move_columns_first
from seasonstats.plans.documents import latest_documents, situation_documents
from seasonstats.plans.games import aggregate_player_seasons, with_season
from seasonstats.plans.result_sets import BATTER_DAYS, BATTER_SEASONS, BATTER_SPLITS
from seasonstats.plans.sheets import (
    merge_player_sheets,
    with_game_log_stats,
    with_qualification,
)
from seasonstats.sources.schemas import BATTERS, BATTING_COUNTS, PLAYER_SEASON


def season_documents(
    sheets: DataFrame, games: DataFrame, club_sheets: DataFrame
) -> DataFrame:
    """Build one document per player-season on the main sheet, with rates and a qualification flag.

    Nulls aren't filled: missing games, a missing sheet or a zero denominator all produce nulls. The
    batting average is the one reported after the last game. OPS, isolated power and GPA are derived
    from the rounded rates so that the published stats are consistent.
    """
    game_stats = aggregate_player_seasons(
        games, "season_avg", row_count("g"), *nullable_sums(*BATTING_COUNTS)
    )
    base_stats = {
        "tb": expr(TOTAL_BASES),
        "xbh": expr("doubles + triples + hr"),
        "avg": col("season_avg"),
        "slg": rate(TOTAL_BASES, "ab", 3),
        "obp": rate(TIMES_ON_BASE, ON_BASE_CHANCES, 3),
    }
    derived_rates = {
        "ops": expr("round(slg + obp, 3)"),
        "isop": expr("round(slg - avg, 3)"),
        "gpa": rate("obp * 1.8D + slg", "4", 3),
        "go_ao": rate("ground_outs", "air_outs", 2),
        "bb_k": rate("bb", "so", 2),
    }
    seasons = (
        with_game_log_stats(merge_player_sheets(sheets, BATTERS), game_stats)
        .withColumns(base_stats)
        .withColumns(derived_rates)
        .drop("last_game", "season_avg")
    )
    is_qualified = col("pa") >= needed_plate_appearances()
    return BATTER_SEASONS.identify(
        with_qualification(seasons, club_sheets, BATTERS, is_qualified)
    )


def daily_documents(games: DataFrame) -> DataFrame:
    """Build one document per player and date from the latest game line, adding ``game_avg``.

    ``loaded_at`` is retained so that a streaming job can tell whether an incoming line is newer.
    """
    documents = with_season(latest_documents(games, BATTER_DAYS, keep_loaded_at=True))
    leading_cols = (
        "id",
        *PLAYER_SEASON,
        "game_date",
        "opponent",
        *BATTING_COUNTS,
        "season_avg",
    )
    game_avg = fast_round("try_divide(h, ab)", 3)
    return move_columns_first(
        documents.withColumn("game_avg", game_avg), *leading_cols, "game_avg"
    )


def split_documents(splits: DataFrame) -> DataFrame:
    return situation_documents(splits, BATTER_SPLITS, BATTER_FAMILIES)
