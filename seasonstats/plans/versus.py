"""Head-to-head documents."""

from pyspark.sql import DataFrame

from seasonstats.operators.frames import move_columns_first
from seasonstats.plans.documents import latest_documents
from seasonstats.plans.result_sets import MATCHUPS
from seasonstats.sinks.store import ResultSet


def matchup_documents(versus: DataFrame) -> DataFrame:
    """Build one document per pitcher, batter and season from the most recently loaded record."""
    return latest_documents(move_columns_first(versus, "season"), MATCHUPS)


def player_list(result_set: ResultSet, versus: DataFrame) -> DataFrame:
    """List each season's pitchers or batters, with one row per distinct name and club."""
    player_col, season_col = result_set.id_parts
    return result_set.identify(
        versus.select(season_col, player_col, *result_set.told_apart_by).distinct()
    )
