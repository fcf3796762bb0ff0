"""Approximate game log aggregations that use fixed-size sketches to avoid large shuffles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    month,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from seasonstats.functions.aggregates import row_count, sums_or_zero
from seasonstats.operators.frames import with_labels, union_by_name
from seasonstats.plans.games import filter_dated_games
from seasonstats.session import run_concurrently
from seasonstats.sinks.table import VersionedTable
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import BATTER_DAILY, GAME_LOGS, PITCHER_DAILY, RawTable
from seasonstats.workspace import output_folder

# A theta sketch of 2 ** 14 hashes is exact up to that many ids and has a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (10, 25, 50, 75, 90)

HEAVY_HITTER_PERCENT = 1


def approx_active_batters(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Estimate the number of distinct batters per month, per season and overall.

    One sketch per month is written to a table. The estimates come from merging the stored
    sketches, which can also be merged over any other range of months.
    """
    games = filter_dated_games(RawTableReader(spark, data_root).read(BATTER_DAILY))
    table = VersionedTable(spark, output_folder(spark, output_root, "batter-sketches"))
    table.overwrite(
        games.groupBy("season", month("game_date").alias("month")).agg(
            row_count("games"),
            theta_sketch_agg("player_id", SKETCH_SIZE_LOG2).alias("batters"),
        )
    )
    sketches = table.read()
    player_count = theta_sketch_estimate(theta_union_agg("batters", SKETCH_SIZE_LOG2))
    grouping_sets = {"month": ["season", "month"], "season": ["season"], "all": []}
    return union_by_name(
        with_labels(
            sketches.groupBy(*keys).agg(
                *sums_or_zero("games"), player_count.alias("players")
            ),
            level=level,
        )
        for level, keys in grouping_sets.items()
    )


def approx_era_quantiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute approximate monthly quantiles of the reported season-to-date ERA.

    Each quantile is an observed value. The count, minimum and maximum are exact.
    """
    games = filter_dated_games(
        RawTableReader(spark, data_root).read(PITCHER_DAILY)
    ).where("season_era IS NOT NULL")
    fractions = [percentile / 100 for percentile in PERCENTILES]
    monthly_stats = games.groupBy("season", month("game_date").alias("month")).agg(
        row_count("n"),
        F.min("season_era").alias("low"),
        F.max("season_era").alias("high"),
        percentile_approx("season_era", fractions, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    percentile_cols = {
        f"p{percentile}": col("quantiles")[i]
        for i, percentile in enumerate(PERCENTILES)
    }
    return monthly_stats.withColumns(percentile_cols).drop("quantiles")


def _find_heavy_hitters(records: RawTableReader, log: RawTable) -> DataFrame:
    games = records.read(log)
    # freqItems tracks at most 200 ids and has no false negatives above half the threshold.
    (candidates,) = games.freqItems(
        ["player_id"], support=HEAVY_HITTER_PERCENT / 200
    ).first()
    candidate_id = when(col("player_id").isin(candidates), col("player_id"))
    counts = games.groupBy(candidate_id.alias("player_id")).agg(row_count("games"))
    return (
        counts.agg(
            collect_list(struct("*")).alias("ids"), F.sum("games").alias("total")
        )
        .select(lit(log.name).alias("source"), inline("ids"), "total")
        .where("player_id IS NOT NULL")
        .where(100 * col("games") >= HEAVY_HITTER_PERCENT * col("total"))
    )


def approx_heavy_player_ids(spark: SparkSession, data_root: str) -> DataFrame:
    """Find ids that account for at least 1% of a game log, such as a source's placeholder id.

    The first pass finds candidates with a fixed-size sketch, and the second counts them exactly.
    """
    reader = RawTableReader(spark, data_root)
    return union_by_name(
        run_concurrently(
            spark, [partial(_find_heavy_hitters, reader, log) for log in GAME_LOGS]
        )
    )
