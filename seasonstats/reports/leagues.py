"""Reports comparing players and teams with league or position averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    min_by,
    struct,
    try_divide,
    when,
)

from seasonstats.functions import rates
from seasonstats.functions.aggregates import pooled_rate, row_count, nullable_sums
from seasonstats.operators.groups import with_group_aggregates
from seasonstats.plans.games import pitching_totals, season_totals, with_outs
from seasonstats.plans.sheets import merge_player_sheets, with_club, with_team_and_club
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import (
    BATTERS,
    BATTING_COUNTS,
    FIELDING,
    PITCHERS,
    PITCHING_COUNTS,
    PLAYER_SEASON,
    TEAM_YEARLY,
)

LEAGUE_SEASON = ("league", "season")

# Standard FIP weights for home runs, walks, hit batters and strikeouts.
FIP_NUMERATOR = "13 * hr + 3 * (bb + hbp) - 2 * so"


def team_batting_rollup(spark: SparkSession, data_root: str) -> DataFrame:
    """Roll up batting game logs by team, with league and season subtotals.

    Players with an unknown team or league are grouped under null, so each level sums to its
    parent. The ``level`` column distinguishes these groups from subtotals.
    """
    reader = RawTableReader(spark, data_root)
    games, player_sheets, team_sheets = reader.read_all(
        BATTERS.games, BATTERS.sheets, TEAM_YEARLY
    )
    season_stats = with_team_and_club(
        season_totals(games, *BATTING_COUNTS), player_sheets, team_sheets, BATTERS
    )
    group_cols = ["season", "league", "team"]
    level = (
        when(grouping("league") == 1, "season")
        .when(grouping("team") == 1, "league")
        .otherwise("team")
    )
    totals = season_stats.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(level.alias("level"), row_count("players"), *nullable_sums(*BATTING_COUNTS))
    return totals.withColumns(
        {"avg": rates.batting_average(), "slg": rates.slugging()}
    ).select("level", *group_cols, "players", "pa", "ab", "h", "hr", "avg", "slg")


def league_adjusted_ops(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute each batter's OPS+, where 100 is the league average for that season."""
    reader = RawTableReader(spark, data_root)
    games, player_sheets, team_sheets = reader.read_all(
        BATTERS.games, BATTERS.sheets, TEAM_YEARLY
    )
    season_stats = season_totals(games, *BATTING_COUNTS).join(
        merge_player_sheets(player_sheets, BATTERS).fillna(0), list(PLAYER_SEASON)
    )
    batters = (
        with_club(season_stats, team_sheets, BATTERS)
        .where("league IS NOT NULL AND ab > 0")
        .select(
            *PLAYER_SEASON,
            "league",
            "pa",
            "ab",
            expr(rates.TIMES_ON_BASE).alias("on_base"),
            expr(rates.ON_BASE_CHANCES).alias("chances"),
            expr(rates.TOTAL_BASES).alias("bases"),
        )
    )
    with_league_rates = with_group_aggregates(
        batters,
        LEAGUE_SEASON,
        pooled_rate("on_base", "chances").alias("league_obp"),
        pooled_rate("bases", "ab").alias("league_slg"),
    )
    obp = rates.ratio("on_base", "chances")
    slg = rates.ratio("bases", "ab")
    ops_plus = 100 * (try_divide(obp, "league_obp") + try_divide(slg, "league_slg") - 1)
    return with_league_rates.withColumns(
        {"obp": obp, "slg": slg, "ops_plus": ops_plus}
    ).select(
        *PLAYER_SEASON,
        "league",
        "pa",
        "obp",
        "slg",
        "league_obp",
        "league_slg",
        "ops_plus",
    )


def pitcher_fip(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute fielding-independent pitching, offset so league FIP equals league ERA each season."""
    reader = RawTableReader(spark, data_root)
    games, player_sheets, team_sheets = reader.read_all(
        PITCHERS.games, PITCHERS.sheets, TEAM_YEARLY
    )
    pitchers = (
        with_team_and_club(
            pitching_totals(games, *PITCHING_COUNTS),
            player_sheets,
            team_sheets,
            PITCHERS,
        )
        .where("league IS NOT NULL AND outs > 0")
        .selectExpr(
            *PLAYER_SEASON, "league", "outs", "er", f"3 * ({FIP_NUMERATOR}) AS core"
        )
    )
    with_league_rates = with_group_aggregates(
        pitchers,
        LEAGUE_SEASON,
        pooled_rate("27 * er", "outs").alias("league_era"),
        pooled_rate("core", "outs").alias("league_core"),
    )
    fip = rates.ratio("core", "outs") + col("league_era") - col("league_core")
    return with_league_rates.withColumns(
        {"era": rates.earned_run_average(), "fip": fip}
    ).select(*PLAYER_SEASON, "league", "outs", "era", "league_era", "fip")


def primary_positions(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare each player's season fielding at their primary position with the position average.

    The primary position is the one with the most outs; ``share`` is its fraction of the player's
    total outs in the field.
    """
    fielding = (
        RawTableReader(spark, data_root)
        .read_latest(FIELDING)
        .where("pos IS NOT NULL")
        .fillna(0)
    )
    position_fpct = pooled_rate(rates.CHANCES_HANDLED, rates.FIELDING_CHANCES).alias(
        "position_fpct"
    )
    position_stats = with_group_aggregates(
        with_outs(fielding), ["season", "pos"], position_fpct
    )
    position_struct = struct(
        "pos", "outs", rates.fielding_percentage().alias("fpct"), "position_fpct"
    )
    season_stats = position_stats.groupBy(*PLAYER_SEASON).agg(
        min_by(position_struct, struct(-col("outs"), "pos")).alias("main"),
        count("*").cast("int").alias("positions"),
        F.sum("outs").alias("all_outs"),
    )
    share = rates.ratio("outs", "all_outs").alias("share")
    return season_stats.select("*", "main.*").select(
        *PLAYER_SEASON, "pos", "positions", "outs", share, "fpct", "position_fpct"
    )
