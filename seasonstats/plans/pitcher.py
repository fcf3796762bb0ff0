"""Season, daily and situational split documents for pitchers."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seasonstats.functions.aggregates import decision_counts, row_count, nullable_sums
from seasonstats.functions.innings import published_innings, innings_thousandths
from seasonstats.functions.rates import TIMES_ON_BASE, TOTAL_BASES, rate, fast_round
from seasonstats.functions.situations import PITCHER_FAMILIES
from seasonstats.operators.frames import move_columns_first
from seasonstats.plans.documents import latest_documents, situation_documents
from seasonstats.plans.games import aggregate_player_seasons, with_season
from seasonstats.plans.result_sets import PITCHER_DAYS, PITCHER_SEASONS, PITCHER_SPLITS
from seasonstats.plans.sheets import (
    merge_player_sheets,
    with_game_log_stats,
    with_qualification,
)
from seasonstats.sources.schemas import PITCHERS, PITCHING_COUNTS, PLAYER_SEASON

AT_BATS_AGAINST = "tbf - bb - hbp - sf - sac"
BALLS_IN_PLAY = "tbf - bb - hbp - sac - so - hr"


def season_documents(
    sheets: DataFrame, games: DataFrame, club_sheets: DataFrame
) -> DataFrame:
    """Build one document per player-season on the main sheet, with rates and a qualification flag.

    Unlike batting stats, pitching stats are never null: missing counts and undefined rates are
    filled with 0. The ERA is the one reported after the last game. A pitcher qualifies with at
    least one inning pitched per club game.
    """
    innings = F.sum(innings_thousandths()).alias("innings")
    additive_aggs = [
        row_count("g"),
        *nullable_sums(*PITCHING_COUNTS),
        *decision_counts(),
        innings,
    ]
    game_stats = (
        aggregate_player_seasons(games, "season_era", *additive_aggs)
        .withColumns({"era": col("season_era"), "ip": published_innings("innings")})
        .drop("innings", "last_game", "season_era")
    )
    rates = {
        "wpct": rate("w", "w + l", 3),
        "whip": rate("h + bb", "ip", 2),
        "avg": rate("h", AT_BATS_AGAINST, 3),
        "babip": rate("h - hr", BALLS_IN_PLAY, 3),
        "p_g": rate("np", "g", 1),
        "p_ip": rate("np", "ip", 1),
        "k_9": rate("so", "ip", 2, per=9),
        "bb_9": rate("bb", "ip", 2, per=9),
        "k_bb": rate("so", "bb", 2),
        "obp": rate(TIMES_ON_BASE, "bigint(tbf) - sac", 3),
        "slg": rate(TOTAL_BASES, AT_BATS_AGAINST, 3),
    }
    seasons = (
        with_game_log_stats(merge_player_sheets(sheets, PITCHERS), game_stats)
        .fillna(
            0, subset=[*chain(*PITCHERS.sheet_columns.values()), *game_stats.columns]
        )
        .withColumns(rates)
        .withColumn("ops", expr("round(obp + slg, 3)"))
        .fillna(0, subset=[*rates, "ops"])
    )
    is_qualified = expr("ip >= team_g")
    return PITCHER_SEASONS.identify(
        with_qualification(seasons, club_sheets, PITCHERS, is_qualified)
    )


def daily_documents(games: DataFrame) -> DataFrame:
    """Build one document per player and date from the latest game line, with innings rounded."""
    documents = with_season(latest_documents(games, PITCHER_DAYS))
    return move_columns_first(
        documents.withColumn("ip", fast_round("ip", 3)), "id", *PLAYER_SEASON
    )


def split_documents(splits: DataFrame) -> DataFrame:
    return situation_documents(splits, PITCHER_SPLITS, PITCHER_FAMILIES)
