"""Nested profile documents that serve a batter's page in a single read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    max_by,
    sort_array,
    struct,
    when,
)

from seasonstats.plans.games import season_totals
from seasonstats.plans.sheets import merge_player_sheets
from seasonstats.sinks.table import VersionedTable
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import BASE_RUNNING, BATTERS, FIELDING, PLAYER_SEASON
from seasonstats.workspace import output_folder


def player_profiles(reader: RawTableReader) -> DataFrame:
    """Build one nested row per batter: latest name and per-season batting, steals and positions."""
    sheets, games, fielding = reader.read_all(BATTERS.sheets, BATTERS.games, FIELDING)
    steals = reader.read_latest(BASE_RUNNING).select(*PLAYER_SEASON, "sb")
    positions = fielding.groupBy(*PLAYER_SEASON).agg(
        sort_array(collect_set("pos")).alias("positions")
    )
    seasons = (
        merge_player_sheets(sheets, BATTERS)
        .join(season_totals(games, "h", "hr"), list(PLAYER_SEASON), "left")
        .join(steals, list(PLAYER_SEASON), "left")
        .join(positions, list(PLAYER_SEASON), "left")
        .fillna(0, subset=["g", "h", "hr"])
        .withColumn("positions", coalesce("positions", array()))
    )
    season_struct = struct("season", "team", "g", "h", "hr", "sb", "positions")
    season_with_name = when(col("player_name").isNotNull(), col("season"))
    return seasons.groupBy("player_id").agg(
        max_by("player_name", season_with_name).alias("player_name"),
        sort_array(collect_list(season_struct)).alias("seasons"),
    )


def player_profile_documents(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Overwrite the profiles table with all batter profiles and return its contents."""
    table = VersionedTable(spark, output_folder(spark, output_root, "profiles"))
    table.overwrite(player_profiles(RawTableReader(spark, data_root)))
    return table.read()
