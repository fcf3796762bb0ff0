"""Completeness audits for documents that would be overwritten, missing or incomplete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from seasonstats.functions.aggregates import latest_where, row_count
from seasonstats.operators.frames import with_labels, union_by_name
from seasonstats.plans import result_sets
from seasonstats.plans.games import filter_dated_games, played_in, with_season
from seasonstats.plans.sheets import with_club
from seasonstats.sinks.store import ResultSet
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.roster import listed_players
from seasonstats.sources.schemas import (
    BATTER_DAILY,
    BATTER_ROSTER,
    CURRENT_SEASON,
    FIELDING,
    GAME_LOGS,
    PLAYER_SEASON,
    SIDES,
    TEAM_YEARLY,
    VERSUS,
    Side,
)


def _find_id_collisions(
    label: str, df: DataFrame, result_set: ResultSet, *extra_cols: str
) -> DataFrame:
    records = df.select(
        *result_set.id_parts, *result_set.told_apart_by, *extra_cols
    ).distinct()
    collisions = (
        records.groupBy(*result_set.id_parts)
        .agg(row_count("records"))
        .where("records > 1")
    )
    if "season" not in collisions.columns:
        collisions = with_season(collisions)
    return with_labels(
        collisions.select(result_set.id(), "season", "records"), result_set=label
    )


def document_id_collisions(spark: SparkSession, data_root: str) -> DataFrame:
    """Find document ids shared by distinct records.

    A store keyed only by id would lose data for these ids. Collisions are caused by doubleheaders,
    multiple positions in a season, and trades or name spelling changes in the head-to-head player
    lists.
    """
    reader = RawTableReader(spark, data_root)
    batting, pitching, fielding, versus = reader.read_all(*GAME_LOGS, FIELDING, VERSUS)
    return union_by_name(
        [
            _find_id_collisions(
                "batter_daily", batting, result_sets.BATTER_DAYS, "loaded_at"
            ),
            _find_id_collisions(
                "pitcher_daily", pitching, result_sets.PITCHER_DAYS, "loaded_at"
            ),
            _find_id_collisions("fielder", fielding, result_sets.FIELDER_SEASONS),
            _find_id_collisions("player_pitcher", versus, result_sets.MATCHUP_PITCHERS),
            _find_id_collisions("player_batter", versus, result_sets.MATCHUP_BATTERS),
        ]
    )


def _find_coverage_gaps(reader: RawTableReader, side: Side) -> DataFrame:
    sheets, games, club_sheets = reader.read_all(side.sheets, side.games, TEAM_YEARLY)
    sheet = col("sheet")
    sheets_and_games = union_by_name(
        [
            sheets.where(sheet.isin(*side.sheet_columns)),
            filter_dated_games(games)
            .select(*PLAYER_SEASON, lit(True).alias("game"))
            .distinct(),
        ]
    )
    sheet_missing = {name: count_if(sheet == name) == 0 for name in side.sheet_columns}
    main_missing = sheet_missing.pop(side.main_sheet)
    seasons = sheets_and_games.groupBy(*PLAYER_SEASON).agg(
        main_missing.alias("no_main_sheet"),
        array_max(array(*sheet_missing.values())).alias("no_other_sheet"),
        (count("game") == 0).alias("no_games"),
        latest_where("team", f"sheet = '{side.main_sheet}'").alias("team"),
    )
    gap_cols = ["no_main_sheet", "no_other_sheet", "no_games", "no_team_games"]
    return (
        with_club(seasons, club_sheets, side)
        .withColumn("no_team_games", ~col("no_main_sheet") & col("team_g").isNull())
        .where(greatest(*gap_cols))
        .select(lit(side.name).alias("side"), *PLAYER_SEASON, *gap_cols)
    )


def season_coverage_audit(spark: SparkSession, data_root: str) -> DataFrame:
    """Find player-seasons whose document will be missing or incomplete, with a flag per cause.

    No document is produced without the main sheet. If another sheet or the games are missing, the
    document lacks some stats. If the club's game count is missing, the player can't qualify.
    """
    reader = RawTableReader(spark, data_root)
    return union_by_name(_find_coverage_gaps(reader, side) for side in SIDES)


def roster_coverage_audit(
    spark: SparkSession, data_root: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Find mismatches between the batter roster and the season's game log, with game counts.

    An "unlisted" batter has games but is not on the roster, so the batter job's current mode
    publishes the season without those games. An "idle" batter is on the roster but has no games,
    which may indicate a mistyped player id.
    """
    games, roster = RawTableReader(spark, data_root).read_all(
        BATTER_DAILY, BATTER_ROSTER
    )
    games_by_player = games.where(played_in(season)).groupBy("player_id")
    active = games_by_player.agg(row_count("g"), F.max("game_date").alias("last_game"))
    listed = listed_players(roster).withColumn("listed", lit(True))
    status = (
        when(isnull("listed"), "unlisted").when(isnull("g"), "idle").alias("status")
    )
    return (
        active.join(listed, "player_id", "full")
        .select("player_id", status, "g", "last_game")
        .where("status IS NOT NULL")
        .fillna(0, subset=["g"])
    )
