"""Container, data type and key definitions for every published result set."""

from seasonstats.sinks.store import ResultSet
from seasonstats.sources.schemas import CLUB_SIDES, PLAYER_DAY, PLAYER_SEASON, VERSUS

_SPLIT_KEY = (*PLAYER_SEASON, "category")
_INDEX_ENTRY_KEY = ("season", "throwing", "hitting", "pos")

FIELDER_SEASONS = ResultSet("fielder", "yearly", PLAYER_SEASON, told_apart_by=("pos",))
RUNNER_SEASONS = ResultSet("runner", "yearly", PLAYER_SEASON)
CLUB_SHEETS = tuple(
    ResultSet("team", side, ("team_name", "season")) for side in CLUB_SIDES
)

BATTER_SEASONS = ResultSet("batter", "yearly", PLAYER_SEASON)
BATTER_DAYS = ResultSet("batter", "daily", PLAYER_DAY)
BATTER_SPLITS = ResultSet("batter", "situation", _SPLIT_KEY)

PITCHER_SEASONS = ResultSet("pitcher", "yearly", PLAYER_SEASON)
PITCHER_DAYS = ResultSet("pitcher", "daily", PLAYER_DAY)
PITCHER_SPLITS = ResultSet("pitcher", "situation", _SPLIT_KEY)

BATTER_INDEX = ResultSet(
    "consolidated", "batter", ("player_id",), told_apart_by=_INDEX_ENTRY_KEY
)
PITCHER_INDEX = ResultSet(
    "consolidated", "pitcher", ("player_id",), told_apart_by=_INDEX_ENTRY_KEY
)

MATCHUPS = ResultSet("versus", "versus", VERSUS.key)
MATCHUP_PITCHERS = ResultSet(
    "versus",
    "player_pitcher",
    ("pitcher_id", "season"),
    told_apart_by=("pitcher", "pitcher_team"),
)
MATCHUP_BATTERS = ResultSet(
    "versus",
    "player_batter",
    ("batter_id", "season"),
    told_apart_by=("batter", "batter_team"),
)
