"""Parsing of this season's roster CSV files, which have a header and then one batter per line."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from seasonstats.operators.joins import join_lookup
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import BATTER_ROSTER

# Any number with this many digits fits in a bigint.
MAX_ID_DIGITS = 18

# Broadcast threshold: the ids from this many lines use at most about 100 MB per executor.
MAX_BROADCAST_LINES = 1_000_000


def parse_roster(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into an ``entry`` and, if that is numeric, a ``player_id``.

    The entry is the first field, stripped of surrounding spaces and one pair of enclosing quotes.
    The remaining fields are never parsed, so malformed values in them cannot fail the read.
    """
    first_field = trim(substring_index("line_text", ",", 1))
    entry = regexp_replace(first_field, r'(?s)\A"(.*)"\z', "$1")
    is_numeric = entry.rlike(rf"\A[0-9]{{1,{MAX_ID_DIGITS}}}\z")
    return lines.where("line_no != 1").select(
        *BATTER_ROSTER.key,
        entry.alias("entry"),
        when(is_numeric, entry.try_cast("bigint")).alias("player_id"),
    )


def listed_entries(lines: DataFrame) -> DataFrame:
    """Return the parsed roster lines that have a valid ``player_id``."""
    return parse_roster(lines).where("player_id IS NOT NULL")


def listed_players(lines: DataFrame) -> DataFrame:
    """Return the distinct ``player_id`` values on the roster."""
    return listed_entries(lines).select("player_id").distinct()


def roster_filter(lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to rows whose ``player_id`` is on the roster.

    The lines are counted eagerly. A small roster is broadcast to avoid shuffling the DataFrame.
    """
    player_ids = listed_players(lines)
    if lines.count() <= MAX_BROADCAST_LINES:
        player_ids = broadcast(player_ids)
    return lambda df: join_lookup(df, player_ids, ["player_id"], "left_semi")


def roster_csv_read(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each roster line with its ``player_id`` and a validation status.

    A player's first line, by file and line number, is "ok" and later duplicates are "repeat". An
    empty entry is "blank" and any other non-numeric entry is "invalid".
    """
    lines = RawTableReader(spark, data_root).read(BATTER_ROSTER)
    line_key = list(BATTER_ROSTER.key)
    first_lines = (
        listed_entries(lines)
        .groupBy("player_id")
        .agg(F.min(struct(*line_key)).alias("first"))
        .selectExpr("first.*", "true AS is_first")
    )
    status = (
        when(col("entry") == "", "blank")
        .when(col("player_id").isNull(), "invalid")
        .when(col("is_first"), "ok")
        .otherwise("repeat")
    )
    flagged_lines = parse_roster(lines).join(first_lines, line_key, "left")
    return flagged_lines.select(*line_key, "player_id", status.alias("status"))
