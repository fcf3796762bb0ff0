"""Season similarity: nearest-neighbour search for batters and role clustering for pitchers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stddev_pop

from seasonstats.functions.aggregates import decision_counts, row_count, sums_or_zero
from seasonstats.functions.rates import REGULAR_PLATE_APPEARANCES, ratio
from seasonstats.operators.clustering import with_clusters
from seasonstats.operators.neighbours import nearest_neighbours
from seasonstats.plans.games import filter_dated_games, season_totals
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import BATTER_DAILY, PITCHER_DAILY, PLAYER_SEASON
from seasonstats.workspace import materialize

SIMILAR_SEASONS = 5
NUM_ROLES = 4
MIN_ROLE_OUTINGS = 10

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
STDDEV_EPSILON = 1e-13


def _standardize(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature divided by its population standard deviation, or 0 if it is constant."""
    stddevs = df.agg(*map(stddev_pop, features.values())).first()
    return df.withColumns(
        {
            name: feature / stddev if stddev and stddev > STDDEV_EPSILON else lit(0.0)
            for (name, feature), stddev in zip(features.items(), stddevs)
        }
    )


def similar_batter_seasons(spark: SparkSession, data_root: str) -> DataFrame:
    """For each regular batter's season, find the five most similar seasons by other batters.

    The features are hits, doubles plus triples, home runs, walks and strikeouts per plate
    appearance, each scaled to unit variance. The nearest-neighbour search is exact.
    """
    stat_cols = ("pa", "h", "doubles", "triples", "hr", "bb", "so")
    seasons = season_totals(
        RawTableReader(spark, data_root).read(BATTER_DAILY), *stat_cols
    )
    regulars = materialize(seasons.where(col("pa") >= REGULAR_PLATE_APPEARANCES))
    features = {
        "hit_rate": ratio("h", "pa"),
        "gap_rate": ratio("doubles + triples", "pa"),
        "hr_rate": ratio("hr", "pa"),
        "walk_rate": ratio("bb", "pa"),
        "strikeout_rate": ratio("so", "pa"),
    }
    points = _standardize(regulars, features).withColumnsRenamed(
        {"player_id": "owner", "season": "item"}
    )
    neighbours = nearest_neighbours(points, list(features), SIMILAR_SEASONS)
    return neighbours.toDF(
        *PLAYER_SEASON, "place", "other_id", "other_season", "distance"
    )


def pitcher_role_clusters(spark: SparkSession, data_root: str) -> DataFrame:
    """Cluster pitcher seasons by usage into four roles, such as starter and closer.

    The features are innings, saves and holds per outing, each scaled to unit variance.
    Cluster assignments are deterministic.
    """
    games = filter_dated_games(RawTableReader(spark, data_root).read(PITCHER_DAILY))
    usage = {
        "ip_per_game": ratio("ip", "g"),
        "save_share": ratio("sv", "g"),
        "hold_share": ratio("hld", "g"),
    }
    seasons = materialize(
        games.groupBy(*PLAYER_SEASON)
        .agg(row_count("g"), *sums_or_zero("ip"), *decision_counts())
        .where(col("g") >= MIN_ROLE_OUTINGS)
        .withColumns(usage)
        .select(*PLAYER_SEASON, "g", *usage)
    )
    features = {f"scaled_{name}": col(name) for name in usage}
    return with_clusters(
        _standardize(seasons, features), list(features), NUM_ROLES
    ).drop(*features)
