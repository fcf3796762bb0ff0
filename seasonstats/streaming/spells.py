"""Sessionize batters' games into spells of activity.

Spark's session windows can't be updated without a watermark, and this job accepts arbitrarily
late data. State is therefore kept in the output table, and each micro-batch is merged into the
affected seasons. A spell that crosses a year boundary is stored as one row per season, and those
rows are merged on read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff

from seasonstats.functions.aggregates import nullable_sums
from seasonstats.plans.games import LINE_KEY, day_totals
from seasonstats.sinks.merging import merge_into
from seasonstats.sinks.table import Progress
from seasonstats.sources.schemas import BATTER_DAILY, PLAYER_SEASON
from seasonstats.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

MAX_GAP_DAYS = 10


def _one_day_spells(lines_df: DataFrame) -> DataFrame:
    return day_totals(lines_df, "ab", "h").selectExpr(
        *PLAYER_SEASON,
        "game_date AS first_game",
        "game_date AS last_game",
        "g",
        "ab",
        "h",
    )


def _merge_spells(spells: DataFrame, by: Sequence[str] = PLAYER_SEASON) -> DataFrame:
    """Merge each player's spells that overlap or are at most ``MAX_GAP_DAYS`` apart.

    Window partition size is bounded by the number of calendar days.
    """
    window = Window.partitionBy(*by).orderBy("first_game")
    previous_end = F.max("last_game").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_spell = datediff("first_game", previous_end) > MAX_GAP_DAYS
    return (
        spells.withColumn("after_break", starts_new_spell)
        .withColumn("spell", count_if("after_break").over(window))
        .groupBy(*by, "spell")
        .agg(
            F.min("first_game").alias("first_game"),
            F.max("last_game").alias("last_game"),
            *nullable_sums("g", "ab", "h"),
        )
        .drop("spell")
    )


def stream_batter_active_spells(
    spark: SparkSession,
    data_root: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each batter's spells in ``active_spells``, split at gaps of more than ten days.

    A late-arriving game line can extend a spell in either direction or merge two spells.
    """
    job = StreamJob(spark, data_root, folder, pace)
    spells_table = job.table(
        "active_spells", (*PLAYER_SEASON, "first_game"), by_season=True
    )

    def merge_batch(batch_df: DataFrame, progress: Progress) -> None:
        merge_into(
            spells_table,
            _one_day_spells(batch_df),
            PLAYER_SEASON,
            _merge_spells,
            progress,
        )

    lines_df = (
        job.read(BATTER_DAILY)
        .where("game_date IS NOT NULL")
        .select(*LINE_KEY, "ab", "h")
    )
    job.on_new_lines("active_spells", lines_df, merge_batch)
    job.run()
    return _merge_spells(spells_table.read(), ["player_id"])
