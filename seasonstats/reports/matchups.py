"""Head-to-head reports. The data is skewed: a catch-all batter id can face many pitchers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    isnotnull,
    max_by,
    min_by,
    row_number,
    struct,
)

from seasonstats.functions.aggregates import row_count, sums_or_zero
from seasonstats.functions.rates import batting_average, ratio
from seasonstats.operators.frames import move_columns_first
from seasonstats.operators.groups import with_group_aggregates
from seasonstats.operators.joins import join_lookup
from seasonstats.operators.versions import get_latest_records
from seasonstats.plans.games import filter_dated_games
from seasonstats.plans.sheets import main_sheet, with_club
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import (
    BATTERS,
    CURRENT_SEASON,
    PITCHERS,
    TEAM_YEARLY,
    VERSUS,
    Side,
)

TOUGHEST_TOP_N = 3
MIN_MATCHUP_AT_BATS = 10


def _with_most_frequent_hand(
    matchups: DataFrame, id_col: str, games: DataFrame, hand_col: str
) -> DataFrame:
    """Add the season's most frequent ``hand_col`` value for the player in ``id_col``."""
    hand_lookup = (
        filter_dated_games(games.where(isnotnull(hand_col)))
        .groupBy(col("player_id").alias(id_col), "season", hand_col)
        .count()
        .groupBy(id_col, "season")
        .agg(min_by(hand_col, struct(-col("count"), hand_col)).alias(hand_col))
    )
    return join_lookup(matchups, hand_lookup, [id_col, "season"])


def platoon_matchups(spark: SparkSession, data_root: str) -> DataFrame:
    """Aggregate head-to-head results by season, throwing hand and batting side.

    Unknown handedness is grouped under null, so every record is counted exactly once.
    """
    reader = RawTableReader(spark, data_root)
    versus, pitcher_games, batter_games = reader.read_all(
        VERSUS, PITCHERS.games, BATTERS.games
    )
    with_pitcher_hand = _with_most_frequent_hand(
        get_latest_records(versus, VERSUS.key), "pitcher_id", pitcher_games, "throwing"
    )
    stat_cols = ("pa", "ab", "h", "so")
    # Pre-aggregate so the second join sees only a few rows per batter, even for the catch-all id.
    by_batter = with_pitcher_hand.groupBy("batter_id", "season", "throwing")
    batter_totals = by_batter.agg(row_count("matchups"), *sums_or_zero(*stat_cols))
    return (
        _with_most_frequent_hand(batter_totals, "batter_id", batter_games, "hitting")
        .groupBy("season", "throwing", "hitting")
        .agg(*sums_or_zero("matchups", *stat_cols))
        .withColumns({"avg": batting_average(), "so_rate": ratio("so", "pa")})
    )


def versus_toughest_pitchers(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the three pitchers against whom each batter has the lowest career average.

    Only matchups with at least ten career at bats are ranked.
    """
    matchups = RawTableReader(spark, data_root).read_latest(VERSUS)
    career_totals = matchups.groupBy("batter_id", "pitcher_id").agg(
        max_by("pitcher", "season").alias("pitcher"),
        row_count("seasons"),
        *sums_or_zero("ab", "h", "so"),
    )
    qualified = career_totals.where(col("ab") >= MIN_MATCHUP_AT_BATS).withColumn(
        "avg", batting_average()
    )
    # Each task keeps only its local top three per batter before the shuffle.
    rank_window = Window.partitionBy("batter_id").orderBy(
        "avg", desc("ab"), "pitcher_id"
    )
    ranked = qualified.withColumn("place", row_number().over(rank_window))
    return move_columns_first(
        ranked.where(col("place") <= TOUGHEST_TOP_N), "batter_id", "place"
    )


def versus_by_club(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute each batter's career stats per opposing team and their average against all others."""
    matchups = RawTableReader(spark, data_root).read_latest(VERSUS)
    opponent_totals = matchups.groupBy("batter_id", "pitcher_team").agg(
        count_distinct("pitcher_id").alias("pitchers"),
        *sums_or_zero("pa", "ab", "h", "hr"),
    )
    career_aggs = [F.sum(name).alias(f"all_{name}") for name in ("ab", "h")]
    other_avg = ratio("all_h - h", "all_ab - ab")
    return with_group_aggregates(opponent_totals, ["batter_id"], *career_aggs).select(
        *opponent_totals.columns,
        batting_average().alias("avg"),
        other_avg.alias("other_avg"),
    )


def _league_members(
    player_sheets: DataFrame, team_sheets: DataFrame, side: Side
) -> DataFrame:
    return with_club(
        main_sheet(player_sheets, side, "team"), team_sheets, side
    ).selectExpr(
        f"player_id AS {side.name}_id",
        f"team AS {side.name}_team",
        f"league AS {side.name}_league",
    )


def league_rival_meetings(
    spark: SparkSession, data_root: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Build a scouting report of each batter's history against the season's rival pitchers.

    Rivals play for a different team in the same league. Pairs with no history are omitted, so the
    output scales with the number of matchup records rather than quadratically with league size.
    """
    tables = (VERSUS, TEAM_YEARLY, BATTERS.sheets, PITCHERS.sheets)
    versus, team_sheets, batter_sheets, pitcher_sheets = RawTableReader(
        spark, data_root
    ).read_all(*tables)
    matchups = (
        get_latest_records(versus, VERSUS.key)
        .where("batter_id != pitcher_id")
        .groupBy("batter_id", "pitcher_id")
        .agg(*sums_or_zero("pa", "ab", "h", "hr"), F.max("season").alias("last_met"))
    )
    season_filter = col("season") == season
    for side, player_sheets in ((BATTERS, batter_sheets), (PITCHERS, pitcher_sheets)):
        members = _league_members(
            player_sheets.where(season_filter), team_sheets.where(season_filter), side
        )
        matchups = join_lookup(matchups, members, [f"{side.name}_id"], "inner")
    rivals = matchups.where(
        "batter_league = pitcher_league AND batter_team != pitcher_team"
    )
    report = rivals.withColumnRenamed("batter_league", "league").drop("pitcher_league")
    leading_cols = ("batter_id", "pitcher_id", "league", "batter_team", "pitcher_team")
    return move_columns_first(
        report.withColumn("avg", batting_average()), *leading_cols
    )
