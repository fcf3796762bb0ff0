"""Jobs that publish a single document type and return the documents read back from the store.

Each reruns one part of the statistics job, for example after its input is corrected. See
``seasonstats.plans`` for the document contents.
"""

from pyspark.sql import DataFrame, SparkSession

from seasonstats.jobs.publishing import publish_in_order
from seasonstats.operators.frames import union_by_name
from seasonstats.plans import result_sets
from seasonstats.plans.recipes import read_inputs
from seasonstats.sinks.store import DocumentStore, ResultSet
from seasonstats.sources.records import RawTableReader


def _publish(
    spark: SparkSession, data_root: str, store_root: str | None, *targets: ResultSet
) -> DataFrame:
    inputs = read_inputs(RawTableReader(spark, data_root), targets)
    publications = publish_in_order(DocumentStore(spark, store_root), targets, inputs)
    return union_by_name(publication.documents() for publication in publications)


def batter_season(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish batter seasons: sheets joined to game log totals, with rates and qualification."""
    return _publish(spark, data_root, store_root, result_sets.BATTER_SEASONS)


def pitcher_season(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish pitcher seasons: sheets joined to game log totals, with rates and qualification."""
    return _publish(spark, data_root, store_root, result_sets.PITCHER_SEASONS)


def batter_daily_documents(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish batter game lines, one per player and date, with the game's batting average."""
    return _publish(spark, data_root, store_root, result_sets.BATTER_DAYS)


def pitcher_daily_documents(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish pitcher game lines, one per player and date, with innings rounded to 3 decimals."""
    return _publish(spark, data_root, store_root, result_sets.PITCHER_DAYS)


def batter_situation_documents(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish batter situational splits, labelled with their split category."""
    return _publish(spark, data_root, store_root, result_sets.BATTER_SPLITS)


def pitcher_situation_documents(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish pitcher situational splits, labelled with their split category."""
    return _publish(spark, data_root, store_root, result_sets.PITCHER_SPLITS)


def fielder_season(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish fielding seasons by position, with fielding and caught-stealing percentages."""
    return _publish(spark, data_root, store_root, result_sets.FIELDER_SEASONS)


def runner_season(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish base-running seasons, with steal attempts and their success rate."""
    return _publish(spark, data_root, store_root, result_sets.RUNNER_SEASONS)


def team_documents(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish the team batting, pitching, fielding and running sheets to one container."""
    return _publish(spark, data_root, store_root, *result_sets.CLUB_SHEETS)


def batter_player_index(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish the batter search index: team, name, qualification, handedness and positions."""
    return _publish(spark, data_root, store_root, result_sets.BATTER_INDEX)


def pitcher_player_index(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Publish the pitcher search index: team, name, qualification, handedness and positions."""
    return _publish(spark, data_root, store_root, result_sets.PITCHER_INDEX)
