"""Batter job for either the full history or the current season and its roster."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seasonstats.functions.aggregates import row_count
from seasonstats.jobs.publishing import publish_in_order
from seasonstats.plans.games import played_in
from seasonstats.plans.recipes import Inputs, read_inputs
from seasonstats.plans.result_sets import (
    BATTER_DAYS,
    BATTER_INDEX,
    BATTER_SEASONS,
    BATTER_SPLITS,
)
from seasonstats.sinks.store import DocumentStore, Publication
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.roster import roster_filter
from seasonstats.sources.schemas import (
    BATTER_ROSTER,
    BATTERS,
    CURRENT_SEASON,
    PLAYER_SEASON,
)
from seasonstats.workspace import materialize

MODES = ("entire", "current")
RESULT_SETS = (BATTER_SEASONS, BATTER_DAYS, BATTER_SPLITS, BATTER_INDEX)


def filter_current_inputs(
    inputs: Inputs, roster: DataFrame, season: int, sheets_by_path: bool = False
) -> Inputs:
    """Filter the batter inputs to one season, and restrict games and splits to the roster.

    Sheets are filtered on ``season`` or, with ``sheets_by_path``, on the season appearing in their
    source path. The path filter also matches older seasons refetched this year, whose documents are
    then rebuilt without their games, so only use it with a store that holds no other seasons.
    """
    filter_to_roster = roster_filter(roster)
    in_season = col("season") == season
    sheet_filter = (
        col("source_file").contains(str(season)) if sheets_by_path else in_season
    )
    return {
        **inputs,
        BATTERS.sheets: inputs[BATTERS.sheets].where(sheet_filter),
        BATTERS.games: filter_to_roster(inputs[BATTERS.games].where(played_in(season))),
        BATTERS.splits: filter_to_roster(inputs[BATTERS.splits].where(in_season)),
    }


def run_batter_job(
    data_root: str,
    store: DocumentStore,
    as_of: datetime | None = None,
    mode: str = "entire",
    season: int = CURRENT_SEASON,
    sheets_by_path: bool = False,
) -> list[Publication]:
    """Publish batter documents for the full history ("entire") or one season ("current").

    In "current" mode, stored daily and situation documents from other seasons are not read.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    reader = RawTableReader(store.spark, data_root, as_of)
    inputs = read_inputs(reader, RESULT_SETS)
    if mode == "entire":
        return publish_in_order(store, RESULT_SETS, inputs)
    current = filter_current_inputs(
        inputs, reader.read(BATTER_ROSTER), season, sheets_by_path
    )
    # Three result sets read these games, so materialize them to filter the full log only once.
    current[BATTERS.games] = materialize(current[BATTERS.games].drop("source_file"))
    known_seasons = {BATTER_DAYS: [season], BATTER_SPLITS: [season]}
    return publish_in_order(store, RESULT_SETS, current, known_seasons=known_seasons)


def batter_current_season_job(
    spark: SparkSession,
    data_root: str,
    store_root: str | None = None,
    season: int = CURRENT_SEASON,
    sheets_by_path: bool = True,
) -> DataFrame:
    """Run the batter job for one season and return a summary of the stored season documents.

    Each row has the main statistics and the counts of daily and situation documents.
    """
    store = DocumentStore(spark, store_root)
    seasons, days, splits, _ = run_batter_job(
        data_root, store, mode="current", season=season, sheets_by_path=sheets_by_path
    )
    summary = seasons.documents().select(
        *PLAYER_SEASON,
        "player_name",
        "team",
        "g",
        "pa",
        "ab",
        "h",
        "hr",
        "avg",
        "is_regulated",
    )
    publications_by_column = {"daily_docs": days, "situation_docs": splits}
    for column, publication in publications_by_column.items():
        counts = publication.documents().groupBy(*PLAYER_SEASON).agg(row_count(column))
        summary = summary.join(counts, list(PLAYER_SEASON), "left")
    return summary.fillna(0, subset=list(publications_by_column))
