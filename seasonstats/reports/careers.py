"""Career and player name reports. Windows run over a player's seasons, never over game lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    row_number,
    stack,
    struct,
    trim,
    when,
)

from seasonstats.functions import rates
from seasonstats.functions.aggregates import (
    DECISIONS,
    decision_counts,
    row_count,
    nullable_sums,
    sums_or_zero,
)
from seasonstats.functions.names import search_form
from seasonstats.operators.frames import move_columns_first, with_labels, union_by_name
from seasonstats.operators.groups import with_group_aggregates
from seasonstats.plans.games import season_totals, with_outs, with_season
from seasonstats.plans.sheets import main_sheet
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import BATTERS, PITCHERS, PLAYER_SEASON, SIDES, VERSUS

BEST_SEASON_MIN_OUTS = 90


def batter_career_progress(spark: SparkSession, data_root: str) -> DataFrame:
    """Return batter-seasons with running career totals and HR change from the previous one."""
    stat_cols = ("ab", "h", "hr")
    seasons = season_totals(
        RawTableReader(spark, data_root).read(BATTERS.games), *stat_cols
    )
    career_window = Window.partitionBy("player_id").orderBy("season")
    return seasons.select(
        *PLAYER_SEASON,
        row_number().over(career_window).alias("season_no"),
        lag("season").over(career_window).alias("previous_season"),
        "g",
        *stat_cols,
        *(
            F.sum(name).over(career_window).alias(f"career_{name}")
            for name in ("g", *stat_cols)
        ),
        (col("hr") - lag("hr").over(career_window)).alias("hr_change"),
    ).withColumn("career_avg", rates.ratio("career_h", "career_ab"))


def pitcher_career_totals(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each pitcher's career totals, including undated games, and lowest-ERA season."""
    stat_cols = ("outs", "so", "er", "h", "bb")
    games = with_season(
        with_outs(RawTableReader(spark, data_root).read(PITCHERS.games))
    )
    seasons = games.groupBy(*PLAYER_SEASON).agg(
        row_count("g"),
        *sums_or_zero(*stat_cols),
        *decision_counts(),
        F.min("game_date").alias("first_game"),
        F.max("game_date").alias("last_game"),
    )
    is_eligible = col("season").isNotNull() & (col("outs") >= BEST_SEASON_MIN_OUTS)
    ranking_key = when(is_eligible, struct(rates.earned_run_average(), "season"))
    careers = seasons.groupBy("player_id").agg(
        *nullable_sums("g", *stat_cols, *DECISIONS),
        F.min("first_game").alias("first_game"),
        F.max("last_game").alias("last_game"),
        count("season").cast("int").alias("seasons"),
        min_by("season", ranking_key).alias("best_season"),
    )
    with_rates = careers.withColumns(
        {"era": rates.earned_run_average(), "whip": rates.whip()}
    )
    leading_cols = ("g", "outs", "so", "er", *DECISIONS, "era", "whip")
    return move_columns_first(with_rates.drop("h", "bb"), "player_id", *leading_cols)


def player_club_stints(spark: SparkSession, data_root: str) -> DataFrame:
    """Split careers into stints with one club. A club change or a missing season ends a stint."""
    all_sheets = RawTableReader(spark, data_root).read_all(
        *(side.sheets for side in SIDES)
    )
    seasons = union_by_name(
        with_labels(main_sheet(sheets, side, "team"), side=side.name)
        for side, sheets in zip(SIDES, all_sheets)
    ).where("team IS NOT NULL")
    career_window = Window.partitionBy("side", "player_id").orderBy("season")
    prev_team = lag("team").over(career_window)
    same_stint = (prev_team == col("team")) & (
        lag("season").over(career_window) + 1 == col("season")
    )
    return (
        seasons.withColumns(
            {"last_team": prev_team, "arrived": ~same_stint.eqNullSafe(True)}
        )
        .withColumn("stint", count_if("arrived").over(career_window).cast("int"))
        .groupBy("side", "player_id", "stint", "team")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            min_by("last_team", "season").alias("previous_team"),
        )
    )


def player_name_directory(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each player's most frequent normalized name across all sources, for player search.

    ``spellings`` counts a player's distinct raw names, and ``forms`` the distinct names after
    whitespace, case and Unicode normalization. ``namesakes`` counts the other players with the same
    search name.
    """
    reader = RawTableReader(spark, data_root)
    batters, pitchers, versus = reader.read_all(BATTERS.sheets, PITCHERS.sheets, VERSUS)
    unpivoted_players = stack(lit(2), "pitcher_id", "pitcher", "batter_id", "batter")
    raw_names = union_by_name(
        [
            batters.select("player_id", "player_name"),
            pitchers.select("player_id", "player_name"),
            versus.select(unpivoted_players.alias("player_id", "player_name")),
        ]
    )
    # Aggregate first so that each of a player's spellings is normalized only once.
    spellings = (
        raw_names.where(trim("player_name") != "").groupBy(*raw_names.columns).count()
    )
    normalized_names = spellings.groupBy(
        "player_id", search_form("player_name").alias("form")
    ).agg(F.sum("count").alias("mentions"), row_count("spellings"))
    players = normalized_names.groupBy("player_id").agg(
        min_by("form", struct(-col("mentions"), "form")).alias("search_name"),
        *nullable_sums("spellings"),
        row_count("forms"),
    )
    namesake_count = (count("*") - 1).alias("namesakes")
    return with_group_aggregates(players, ["search_name"], namesake_count)
