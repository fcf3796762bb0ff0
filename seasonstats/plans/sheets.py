"""Transformations for player and club season stat sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from seasonstats.functions.aggregates import latest_where
from seasonstats.functions.rates import needed_plate_appearances
from seasonstats.operators.joins import join_lookup
from seasonstats.operators.versions import get_latest_records
from seasonstats.sources.schemas import BATTERS, PLAYER_SEASON, Side


def merge_player_sheets(sheets: DataFrame, side: Side) -> DataFrame:
    """Merge the latest version of each sheet into one row per player-season on the main sheet.

    A single aggregation deduplicates and pivots the sheets, so no join is needed and the result is
    co-partitioned with the game log rollup. Undeclared columns come from the first sheet whose
    latest version has a non-null value.
    """
    declared_cols = [
        latest_where(name, f"sheet = '{sheet}'").alias(name)
        for sheet, names in side.sheet_columns.items()
        for name in names
    ]
    sheet_filters = [f"sheet = '{sheet}'" for sheet in side.sheet_columns]
    undeclared_cols = [
        coalesce(*(latest_where(name, condition) for condition in sheet_filters)).alias(
            name
        )
        for name in sheets.columns
        if name not in side.sheets.columns
    ]
    on_main_sheet = expr(f"bool_or(sheet = '{side.main_sheet}') AS on_main_sheet")
    merged = sheets.groupBy(*PLAYER_SEASON).agg(
        on_main_sheet, *declared_cols, *undeclared_cols
    )
    return merged.where("on_main_sheet").drop("on_main_sheet")


def main_sheet(sheets: DataFrame, side: Side, *columns: str) -> DataFrame:
    """Select ``columns`` from the latest main sheet record for each player-season."""
    versions = sheets.where(f"sheet = '{side.main_sheet}'")
    return get_latest_records(versions, PLAYER_SEASON).select(*PLAYER_SEASON, *columns)


def with_game_log_stats(sheets: DataFrame, game_stats: DataFrame) -> DataFrame:
    """Left-join game log stats to player-seasons, replacing any columns with the same name."""
    stat_cols = [name for name in game_stats.columns if name not in PLAYER_SEASON]
    return sheets.drop(*stat_cols).join(game_stats, list(PLAYER_SEASON), "left")


def with_club(players: DataFrame, club_sheets: DataFrame, side: Side) -> DataFrame:
    """Add ``league`` and ``team_g`` from the latest club sheet for the ``team`` and ``side``."""
    side_sheets = club_sheets.where(f"side = '{side.name}' AND team_name IS NOT NULL")
    clubs = get_latest_records(side_sheets, ["team_name", "season"]).selectExpr(
        "team_name AS team", "season", "league", "team_g"
    )
    return join_lookup(players.drop("league", "team_g"), clubs, ["team", "season"])


def with_team_and_club(
    seasons: DataFrame, sheets: DataFrame, club_sheets: DataFrame, side: Side
) -> DataFrame:
    """Add ``team``, ``league`` and ``team_g`` to player-seasons, with nulls where unmatched."""
    with_team = seasons.join(
        main_sheet(sheets, side, "team"), list(PLAYER_SEASON), "left"
    )
    return with_club(with_team, club_sheets, side)


def with_qualification(
    seasons: DataFrame, club_sheets: DataFrame, side: Side, is_qualified: Column
) -> DataFrame:
    """Add ``is_regulated``: "Y" if the condition on ``team_g`` is true, "N" if false or null."""
    flag = when(is_qualified, "Y").otherwise("N")
    flagged = with_club(seasons, club_sheets, side).withColumn("is_regulated", flag)
    return flagged.drop("league", "team_g")


def qualification_thresholds(
    batter_sheets: DataFrame, club_sheets: DataFrame
) -> DataFrame:
    """Return each batter-season's ``team`` and the plate appearances ``needed``, where known."""
    return (
        with_club(main_sheet(batter_sheets, BATTERS, "team"), club_sheets, BATTERS)
        .where("team_g IS NOT NULL")
        .select(*PLAYER_SEASON, "team", needed_plate_appearances().alias("needed"))
    )
