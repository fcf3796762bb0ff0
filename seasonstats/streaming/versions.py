"""Streaming upserts, where each row replaces an earlier version of the same record.

The version with the latest load time wins, regardless of read order. Replaying a micro-batch is
idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, sort_array, struct

from seasonstats.functions.rates import batting_average
from seasonstats.operators.changes import landed_later
from seasonstats.plans import batter
from seasonstats.plans.result_sets import BATTER_DAYS
from seasonstats.sinks.store import DocumentStore
from seasonstats.sinks.table import Progress
from seasonstats.sources.schemas import (
    BATTER_DAILY,
    PLAYER_SEASON,
    VERSUS,
    VERSUS_COUNTS,
)
from seasonstats.streaming.runner import AVAILABLE_NOW, MAX_REVISIONS, Pace, StreamJob

MATCHUP_KEY = ("pitcher_id", "batter_id")
SEASON_RECORD_COLUMNS = ("season", "loaded_at", *VERSUS_COUNTS)


def stream_daily_publish(
    spark: SparkSession,
    data_root: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish batters' daily documents to the document store at ``folder`` as game files arrive.

    Stores the full documents and returns their main stats and load times. Batch jobs may publish
    to the same store between runs.
    """
    job = StreamJob(spark, data_root, folder, pace)
    store = DocumentStore(spark, job.folder)

    def publish_batch(batch_df: DataFrame, _progress: Progress) -> None:
        documents_df = batter.daily_documents(batch_df)
        store.publish(
            BATTER_DAYS, documents_df, comparison=landed_later, increment=True
        )
        store.table(BATTER_DAYS).compact(beyond=MAX_REVISIONS)

    games_df = job.read(BATTER_DAILY, undeclared=True).drop("source_file")
    job.on_batch("daily_publish", games_df, publish_batch)
    job.run()
    stat_columns = ("pa", "ab", "h", "hr", "game_avg")
    stored_df = store.table(BATTER_DAYS).read()
    return stored_df.select(
        "id", *PLAYER_SEASON, "game_date", "opponent", *stat_columns, "loaded_at"
    )


def _career_totals(versus_df: DataFrame) -> DataFrame:
    """Sum the latest version of each season record per pitcher-batter matchup.

    A matchup's state holds its distinct versions: one per fetch of a season, ignoring duplicates.
    """
    versions = sort_array(collect_set(struct(*SEASON_RECORD_COLUMNS))).alias("versions")
    is_latest = (
        "at + 1 = size(versions) OR NOT get(versions, at + 1).season <=> one.season"
    )
    latest_versions = f"filter(versions, (one, at) -> {is_latest})"
    matchups_df = (
        versus_df.groupBy(*MATCHUP_KEY)
        .agg(versions)
        .selectExpr(*MATCHUP_KEY, f"{latest_versions} AS records")
    )
    sum_template = (
        "aggregate(records, 0L, (total, one) -> total + coalesce(one.{0}, 0)) AS {0}"
    )
    careers_df = matchups_df.selectExpr(
        *MATCHUP_KEY,
        "bigint(size(records)) AS seasons",
        "array_max(records.season) AS last_season",
        *map(sum_template.format, VERSUS_COUNTS),
    )
    return careers_df.withColumn("avg", batting_average())


def stream_versus_career_totals(
    spark: SparkSession,
    data_root: str,
    folder: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each pitcher's career totals against each batter in ``career_totals``.

    A refetched season record replaces its earlier version in the totals. Matchups are kept in
    Spark's state store, so a micro-batch only appends totals for the matchups it contains. Only
    compaction reads the table.
    """
    job = StreamJob(spark, data_root, folder, pace)
    careers_table = job.table("career_totals", MATCHUP_KEY)
    job.on_batch(
        "career_totals", _career_totals(job.read(VERSUS)), careers_table.append
    )
    job.run()
    return careers_table.read()
