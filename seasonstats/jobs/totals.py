"""Maintain a table of batter season totals, updated incrementally from newly ingested games.

Progress is tracked by delivery (an input file or named batch), never by row timestamps. The list of
processed deliveries is written first and then referenced by the totals commit, so both are updated
atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from seasonstats.files import escape_glob, join_path
from seasonstats.functions.aggregates import closing_value, row_count, nullable_sums
from seasonstats.plans.games import aggregate_player_seasons
from seasonstats.sinks.merging import merge_into
from seasonstats.sinks.table import Progress, VersionedTable, next_revision
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import BATTER_DAILY, PLAYER_SEASON

COUNT_COLUMNS = ("pa", "ab", "h", "hr")
RECEIPTS_DIR = "_receipts"


def totals_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, PLAYER_SEASON, by_season=True)


def _aggregate_games(games: DataFrame) -> DataFrame:
    aggs = [row_count("g"), row_count("new_games"), *nullable_sums(*COUNT_COLUMNS)]
    return aggregate_player_seasons(games, "season_avg", *aggs).withColumnRenamed(
        "season_avg", "avg"
    )


def _merge_totals(parts: DataFrame) -> DataFrame:
    """Merge stored and incremental totals. Only the incremental rows have ``new_games``."""
    return parts.groupBy(*PLAYER_SEASON).agg(
        expr("sum(g) - sum(new_games) AS g_before"),
        *nullable_sums("g", *COUNT_COLUMNS),
        closing_value("avg", date="last_game").alias("avg"),
        F.max("last_game").alias("last_game"),
    )


def _create_delivery_df(spark: SparkSession, delivery_id: str) -> DataFrame:
    return spark.sql("SELECT :name AS delivery", {"name": delivery_id})


def _read_processed_deliveries(table: VersionedTable) -> DataFrame:
    head = table.head()
    paths = (
        [join_path(table.path, RECEIPTS_DIR, str(head.progress.number))] if head else []
    )
    return table.spark.read.schema("delivery string").parquet(*map(escape_glob, paths))


def _write_receipts(table: VersionedTable, deliveries: DataFrame) -> Progress:
    progress = Progress(RECEIPTS_DIR, next_revision(table.head()))
    path = join_path(table.path, RECEIPTS_DIR, str(progress.number))
    deliveries.hint("rebalance").write.parquet(path)
    return progress


def _upsert_totals(
    table: VersionedTable, games: DataFrame, deliveries: DataFrame
) -> DataFrame:
    old_head = table.head()
    processed = _read_processed_deliveries(table)
    if old_head and deliveries.subtract(processed).isEmpty():
        new_head = old_head
    else:
        progress = _write_receipts(table, processed.union(deliveries))
        new_head = merge_into(
            table, _aggregate_games(games), PLAYER_SEASON, _merge_totals, progress
        )
    return table.read(at=new_head.since(old_head)).drop("last_game")


def _rebuild_totals(
    table: VersionedTable, games: DataFrame, deliveries: DataFrame
) -> DataFrame:
    table.overwrite(
        _merge_totals(_aggregate_games(games)), _write_receipts(table, deliveries)
    )
    return table.read().drop("last_game")


def refresh_totals(
    table: VersionedTable, new_games: DataFrame, delivery_id: str
) -> DataFrame:
    """Merge ``new_games`` into the stored totals and return the totals that changed.

    Games are merged regardless of game date or load time. ``delivery_id`` is an idempotency key:
    an already processed delivery is a no-op. ``g_before`` is each total's game count before this
    refresh.
    """
    return _upsert_totals(
        table, new_games, _create_delivery_df(table.spark, delivery_id)
    )


def refresh_batter_totals(
    spark: SparkSession, data_root: str, output_root: str
) -> DataFrame:
    """Merge game files added since the last run into the totals and return the changed totals.

    Only new files are read. If a processed file was modified or deleted, all totals are rebuilt.
    Scraper directories and compacted logs are rewritten in full, so they always trigger a rebuild.
    """
    reader = RawTableReader(spark, data_root)
    table = totals_table(spark, output_root)
    if not reader.has_plain_files(BATTER_DAILY):
        return _rebuild_totals(
            table,
            reader.read(BATTER_DAILY),
            _create_delivery_df(spark, "the whole log"),
        )
    files = reader.list_files(BATTER_DAILY).selectExpr(
        "path",
        "concat_ws(' ', path, length, unix_micros(modificationTime)) AS delivery",
    )
    processed = _read_processed_deliveries(table)
    is_append_only = processed.join(files, "delivery", "left_anti").isEmpty()
    pending = (
        files.join(processed, "delivery", "left_anti") if is_append_only else files
    )
    # This collects at most the file listing, which Spark already holds on the driver.
    games = reader.read_files(
        BATTER_DAILY, [row.path for row in pending.select("path").collect()]
    )
    return (_upsert_totals if is_append_only else _rebuild_totals)(
        table, games, pending.select("delivery")
    )
