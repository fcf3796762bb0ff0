"""Schemas and keys of the raw tables, and their mapping to batters and pitchers.

``loaded_at`` and ``source_file`` are ingestion metadata, not part of the record. Rows with the
same key and ``loaded_at`` are duplicates.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The default for every job that takes a ``season``.
CURRENT_SEASON = 2025

PLAYER_SEASON = ("player_id", "season")
PLAYER_DAY = ("player_id", "game_date")

BATTING_COUNTS = (
    "pa",
    "ab",
    "r",
    "h",
    "doubles",
    "triples",
    "hr",
    "rbi",
    "bb",
    "hbp",
    "so",
    "gdp",
)
PITCHING_COUNTS = ("h", "hr", "bb", "hbp", "so", "r", "er")
SPLIT_COUNTS = ("ab", "h", "hr", "bb", "so")
VERSUS_COUNTS = ("pa", *SPLIT_COUNTS)
CLUB_SIDES = ("batter", "pitcher", "fielder", "runner")

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
REAL = DoubleType()
DATE, MOMENT = DateType(), TimestampNTZType()


@dataclass(frozen=True, eq=False)
class RawTable:
    """A raw table, stored as ``<name>.parquet`` (a file or directory) under a data root."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, DataType]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


def _count_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, COUNT)


_GAME_FIELDS = {"player_id": ID, "game_date": DATE, "opponent": TEXT}
_REMARK_FIELDS = {"throwing": TEXT, "hitting": TEXT, "note": TEXT}
_SEASON_FIELDS = {"player_id": ID, "season": COUNT}
_SHEET_FIELDS = _SEASON_FIELDS | {"sheet": TEXT, "player_name": TEXT, "team": TEXT}
_SPLIT_FIELDS = _SEASON_FIELDS | {"category": TEXT} | _count_fields(*SPLIT_COUNTS)
_LOADED_AT_FIELD = {"loaded_at": MOMENT}
_INGESTION_FIELDS = {"source_file": TEXT} | _LOADED_AT_FIELD

BATTER_DAILY = RawTable(
    "batter_daily",
    PLAYER_DAY,
    _GAME_FIELDS
    | _count_fields(*BATTING_COUNTS)
    | {"season_avg": REAL}
    | _REMARK_FIELDS
    | _INGESTION_FIELDS,
)
PITCHER_DAILY = RawTable(
    "pitcher_daily",
    PLAYER_DAY,
    _GAME_FIELDS
    | {"res": TEXT, "ip": REAL}
    | _count_fields(*PITCHING_COUNTS)
    | {"season_era": REAL}
    | _REMARK_FIELDS
    | _INGESTION_FIELDS,
)
BATTER_YEARLY = RawTable(
    "batter_yearly",
    (*PLAYER_SEASON, "sheet"),
    _SHEET_FIELDS
    | _count_fields("sac", "sf", "ground_outs", "air_outs")
    | _INGESTION_FIELDS,
)
PITCHER_YEARLY = RawTable(
    "pitcher_yearly",
    (*PLAYER_SEASON, "sheet"),
    _SHEET_FIELDS
    | _count_fields("tbf", "np", "sac", "sf", "doubles", "triples")
    | _INGESTION_FIELDS,
)
BATTER_SITUATION = RawTable(
    "batter_situation", (*PLAYER_SEASON, "category"), _SPLIT_FIELDS | _INGESTION_FIELDS
)
PITCHER_SITUATION = RawTable(
    "pitcher_situation", (*PLAYER_SEASON, "category"), _SPLIT_FIELDS | _LOADED_AT_FIELD
)
FIELDING = RawTable(
    "fielding",
    (*PLAYER_SEASON, "pos"),
    _SEASON_FIELDS
    | {"pos": TEXT, "team": TEXT, "g": COUNT, "ip": REAL}
    | _count_fields("po", "assists", "errors", "sb", "cs")
    | _LOADED_AT_FIELD,
)
BASE_RUNNING = RawTable(
    "base_running",
    PLAYER_SEASON,
    _SEASON_FIELDS | {"team": TEXT} | _count_fields("g", "sb", "cs") | _LOADED_AT_FIELD,
)
TEAM_YEARLY = RawTable(
    "team_yearly",
    ("team_name", "season", "side"),
    {"team_name": TEXT, "season": COUNT, "side": TEXT, "league": TEXT}
    | _count_fields("team_g", "runs", "wins", "losses", "errors", "sb", "cs")
    | _LOADED_AT_FIELD,
)
VERSUS = RawTable(
    "versus",
    ("pitcher_id", "batter_id", "season"),
    {"pitcher_id": ID, "pitcher": TEXT, "pitcher_team": TEXT}
    | {"batter_id": ID, "batter": TEXT, "batter_team": TEXT}
    | _count_fields("season", *VERSUS_COUNTS)
    | _LOADED_AT_FIELD,
)
BATTER_ROSTER = RawTable(
    "batter_roster",
    ("source_file", "line_no"),
    {"source_file": TEXT, "line_no": COUNT, "line_text": TEXT},
)

GAME_LOGS = (BATTER_DAILY, PITCHER_DAILY)
RAW_TABLES = (
    *GAME_LOGS,
    BATTER_YEARLY,
    PITCHER_YEARLY,
    BATTER_SITUATION,
    PITCHER_SITUATION,
    FIELDING,
    BASE_RUNNING,
    TEAM_YEARLY,
    VERSUS,
    BATTER_ROSTER,
)


@dataclass(frozen=True, eq=False)
class Side:
    """The source tables for batters or pitchers, and the columns each season sheet populates."""

    name: str
    games: RawTable
    sheets: RawTable
    splits: RawTable
    main_sheet: str
    sheet_columns: Mapping[str, tuple[str, ...]]


BATTERS = Side(
    "batter",
    BATTER_DAILY,
    BATTER_YEARLY,
    BATTER_SITUATION,
    main_sheet="basic_1",
    sheet_columns={
        "basic_1": ("player_name", "team", "sac"),
        "basic_2": ("sf",),
        "detail": ("ground_outs", "air_outs"),
    },
)
PITCHERS = Side(
    "pitcher",
    PITCHER_DAILY,
    PITCHER_YEARLY,
    PITCHER_SITUATION,
    main_sheet="basic_2",
    sheet_columns={
        "basic_2": ("player_name", "team", "tbf", "np", "sac", "sf"),
        "detail_1": ("doubles", "triples"),
    },
)
SIDES = (BATTERS, PITCHERS)
