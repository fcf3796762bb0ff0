"""Reads the scraper's output directories as raw tables.

The scraper writes one directory per sheet, uses the column headers of the statistics pages, and
overwrites its files in place. Its output is therefore a snapshot: ``loaded_at`` is derived from
the file's modification time, offset by row index to preserve row order. Duplicate rows within a
game log file all take the load timestamp of the first occurrence.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from seasonstats.files import join_path
from seasonstats.operators.frames import union_by_name
from seasonstats.sources import schemas
from seasonstats.sources.folders import (
    relative_file_path,
    read_lines,
    read_merged,
    require_columns,
)
from seasonstats.sources.schemas import RawTable

# Explicit header renames. All other headers are just converted to snake_case.
HEADER_TO_COLUMN = {
    "id": "player_id",
    "name": "player_name",
    "year": "season",
    "date": "game_date",
    "2B": "doubles",
    "3B": "triples",
    "GO": "ground_outs",
    "AO": "air_outs",
    "A": "assists",
    "E": "errors",
}


@dataclass(frozen=True)
class Location:
    """The location of a table in the scraper's output.

    If ``parts`` is set, there is a subdirectory for each value of the table's last key column.
    ``optional`` lists the declared columns that no published metric depends on.
    """

    path: str
    parts: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


LOCATIONS = {
    schemas.BATTER_DAILY: Location(
        "batter_datasets/batter_daily", optional=("opponent", "note")
    ),
    schemas.BATTER_YEARLY: Location(
        "batter_datasets/yearly",
        parts=tuple(schemas.BATTERS.sheet_columns),
        optional=("sac",),
    ),
    schemas.BATTER_SITUATION: Location(
        "batter_datasets/batter_situation", optional=schemas.SPLIT_COUNTS
    ),
    schemas.PITCHER_DAILY: Location(
        "pitcher_datasets/pitcher_daily", optional=("opponent", "note")
    ),
    schemas.PITCHER_YEARLY: Location(
        "pitcher_datasets/yearly", parts=tuple(schemas.PITCHERS.sheet_columns)
    ),
    schemas.PITCHER_SITUATION: Location(
        "pitcher_datasets/pitcher_situation", optional=schemas.SPLIT_COUNTS
    ),
    schemas.FIELDING: Location("fielding_datasets", optional=("team", "g")),
    schemas.BASE_RUNNING: Location("runner_datasets", optional=("team", "g")),
    schemas.TEAM_YEARLY: Location(
        "team_datasets",
        parts=schemas.CLUB_SIDES,
        optional=("league", "runs", "wins", "losses", "errors", "sb", "cs"),
    ),
    schemas.VERSUS: Location("versus", optional=schemas.VERSUS_COUNTS),
    schemas.BATTER_ROSTER: Location("Entire_Batter_Number.csv"),
}


def normalize_header(header: str) -> str:
    """Map a header to a column name: ``seasonAVG`` to ``season_avg``, ``PH-BA`` to ``ph_ba``."""
    return (
        HEADER_TO_COLUMN.get(header)
        or re.sub(r"(?<=[a-z])(?=[A-Z])|\W", "_", header).lower()
    )


def _load_timestamp() -> Column:
    modified_at = "convert_timezone('UTC', _metadata.file_modification_time)"
    return expr(f"timestampadd(MICROSECOND, _metadata.row_index, {modified_at})")


def _read_folder(spark: SparkSession, root: str, *path: str) -> DataFrame:
    df = read_merged(spark, join_path(root, *path))
    return df.select(
        *(col(f"`{header}`").alias(normalize_header(header)) for header in df.columns),
        relative_file_path(spark, root).alias("source_file"),
        _load_timestamp().alias("loaded_at"),
    )


def _strict_cast(df: DataFrame, name: str, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, failing the job if a value would be nulled or truncated."""
    if name not in df.columns:
        return lit(None).cast(target_type)
    value = col(name)
    source_type = df.schema[name].dataType
    if source_type == target_type:
        return value
    converted = value.try_cast(target_type)
    is_lossless = converted.isNotNull()
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        is_lossless = converted == value
    message = f"%s: {name} is '%s', which is no {target_type.simpleString()}"
    cast_error = raise_error(
        format_string(message, "source_file", value.cast("string"))
    )
    return when(value.isNull() | is_lossless, converted).otherwise(cast_error)


def _align_duplicate_timestamps(games: DataFrame) -> DataFrame:
    """Set ``loaded_at`` on duplicate rows within a file to their earliest value.

    Jobs that don't read ``loaded_at`` skip this shuffle.
    """
    row_json = to_json(struct(*games.drop("loaded_at").columns))
    duplicate_window = Window.partitionBy(
        "source_file", *schemas.PLAYER_DAY, xxhash64(row_json)
    )
    return games.withColumn("loaded_at", F.min("loaded_at").over(duplicate_window))


def read_scraped(spark: SparkSession, root: str, table: RawTable) -> DataFrame:
    """Read a scraped table with its declared columns first, followed by any undeclared ones."""
    location = LOCATIONS[table]
    if table is schemas.BATTER_ROSTER:
        return read_lines(spark, root, location.path)
    if location.parts:
        df = union_by_name(
            _read_folder(spark, root, location.path, part).withColumn(
                table.key[-1], lit(part)
            )
            for part in location.parts
        )
    else:
        df = _read_folder(spark, root, location.path)
    required = [name for name in table.columns if name not in location.optional]
    require_columns(df, required, join_path(root, location.path))
    declared = [
        _strict_cast(df, name, dtype).alias(name)
        for name, dtype in table.columns.items()
    ]
    df = df.select(*declared, *df.drop(*table.columns, "source_file").columns)
    return _align_duplicate_timestamps(df) if table in schemas.GAME_LOGS else df
