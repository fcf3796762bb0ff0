"""Map documents to the schema expected by the statistics site's existing consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

from seasonstats.sources.scraped import HEADER_TO_COLUMN

# Published name overrides. By default, string columns keep their name and others are uppercased.
READER_NAMES = {name: header for header, name in HEADER_TO_COLUMN.items()} | {
    "team_g": "team_G",
    "season_avg": "seasonAVG",
    "season_era": "seasonERA",
    "game_avg": "gameAVG",
    "cs_per": "CS_per",
    "sb_per": "SB_per",
    "go_ao": "GO/AO",
    "bb_k": "BB/K",
    "p_g": "P/G",
    "p_ip": "P/IP",
    "k_9": "K/9",
    "bb_9": "BB/9",
    "k_bb": "K/BB",
}
LOWER_CASE_NUMBERS = ("player_id", "pitcher_id", "batter_id", "runs", "wins", "losses")


def _reader_name(name: str, dtype: str, container: str) -> str:
    if name == "pos":
        return "position" if container == "consolidated" else "POS"
    if name in LOWER_CASE_NUMBERS:
        return name
    return READER_NAMES.get(name, name if dtype == "string" else name.upper())


def with_reader_names(documents: DataFrame, container: str) -> DataFrame:
    """Apply published names (``year``, ``2B``, ``K/9``, etc.) and encode ``date`` as epoch days."""
    if dict(documents.dtypes).get("game_date") == "date":
        documents = documents.withColumn("game_date", unix_date("game_date"))
    return documents.toDF(
        *(_reader_name(*column, container) for column in documents.dtypes)
    )
