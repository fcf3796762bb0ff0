"""Transformations shared by several document types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from seasonstats.functions.situations import situation_family
from seasonstats.operators.frames import move_columns_first
from seasonstats.operators.sizing import repartition_if_needed
from seasonstats.operators.versions import get_latest_records
from seasonstats.sinks.store import ResultSet
from seasonstats.sources.schemas import PLAYER_SEASON


def latest_documents(
    df: DataFrame, result_set: ResultSet, keep_loaded_at: bool = False
) -> DataFrame:
    """Deduplicate to one document per result set key, keeping the most recently loaded version.

    Rows are partitioned by the store's key, so publishing can compare them without another shuffle.
    """
    # The id is long and can be derived from the row, so add it only after the shuffle.
    partitioned = repartition_if_needed(
        df.drop("source_file"), [result_set.id(), *result_set.told_apart_by]
    )
    documents = get_latest_records(result_set.identify(partitioned), result_set.key)
    return documents if keep_loaded_at else documents.drop("loaded_at")


def situation_documents(
    splits: DataFrame, result_set: ResultSet, families: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the latest version of each split, with its situation family in ``super_category``."""
    documents = latest_documents(splits, result_set)
    classified = documents.withColumn("super_category", situation_family(families))
    return move_columns_first(
        classified, "id", *PLAYER_SEASON, "category", "super_category"
    )


def player_index(
    result_set: ResultSet, seasons: DataFrame, games: DataFrame, fielding: DataFrame
) -> DataFrame:
    """Build one search index entry per season document, handedness pair and position that season.

    Handedness comes from all of the player's games, regardless of date. A player with no game or
    fielding records still gets an entry, with nulls.
    """
    handedness = games.select("player_id", "throwing", "hitting").distinct()
    positions = fielding.select(*PLAYER_SEASON, "pos").distinct()
    entries = (
        seasons.join(positions, list(PLAYER_SEASON), "left")
        .join(handedness, "player_id", "left")
        .select(
            *PLAYER_SEASON,
            "player_name",
            "team",
            "is_regulated",
            "throwing",
            "hitting",
            "pos"
        )
    )
    return result_set.identify(entries)
