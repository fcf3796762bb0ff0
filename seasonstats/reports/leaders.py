"""Leaderboards, percentile ranks and standings."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from seasonstats.functions import rates
from seasonstats.functions.aggregates import latest_where
from seasonstats.operators.groups import with_cumulative_counts
from seasonstats.plans.games import pitching_totals, season_totals
from seasonstats.plans.sheets import with_team_and_club
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import (
    BATTERS,
    BATTING_COUNTS,
    CLUB_SIDES,
    PITCHERS,
    PITCHING_COUNTS,
    PLAYER_SEASON,
    TEAM_YEARLY,
)

LEADERBOARD_SIZE = 10


def _rank_leaders(
    season_stats: DataFrame,
    metrics: Mapping[str, Column],
    less_is_better: Collection[str] = (),
) -> DataFrame:
    """Return the top players for each metric per league and season, excluding null values.

    Tied players share a rank. Each input task applies the rank limit before the shuffle, so a
    large league doesn't overload a single task.
    """
    metric_structs = [
        struct(lit(name).alias("board"), value.cast("double").alias("value"))
        for name, value in metrics.items()
    ]
    value = col("value")
    sort_key = when(col("board").isin(list(less_is_better)), value).otherwise(-value)
    rank = F.rank().over(
        Window.partitionBy("league", "season", "board").orderBy(sort_key)
    )
    return (
        season_stats.where("league IS NOT NULL")
        .select("league", *PLAYER_SEASON, "team", inline(array(*metric_structs)))
        .where(value.isNotNull())
        .select(
            "league",
            "season",
            "board",
            "player_id",
            "team",
            rank.alias("place"),
            "value",
        )
        .where(col("place") <= LEADERBOARD_SIZE)
    )


def _counting_leaderboards(*stat_cols: str) -> dict[str, Column]:
    return {name: when(col(name) > 0, col(name)) for name in stat_cols}


def batting_leaders(spark: SparkSession, data_root: str) -> DataFrame:
    """Build top-ten batting leaderboards per league and season.

    Rate leaderboards include only qualified batters.
    """
    reader = RawTableReader(spark, data_root)
    games, player_sheets, team_sheets = reader.read_all(
        BATTERS.games, BATTERS.sheets, TEAM_YEARLY
    )
    season_stats = with_team_and_club(
        season_totals(games, *BATTING_COUNTS), player_sheets, team_sheets, BATTERS
    )
    is_qualified = (col("ab") > 0) & (col("pa") >= rates.needed_plate_appearances())
    rate_metrics = {
        "avg": when(is_qualified, rates.batting_average()),
        "slg": when(is_qualified, rates.slugging()),
    }
    return _rank_leaders(
        season_stats, _counting_leaderboards("h", "hr", "rbi") | rate_metrics
    )


def pitching_leaders(spark: SparkSession, data_root: str) -> DataFrame:
    """Build top-ten pitching leaderboards per league and season.

    Rate leaderboards require at least one inning pitched per team game.
    """
    reader = RawTableReader(spark, data_root)
    games, player_sheets, team_sheets = reader.read_all(
        PITCHERS.games, PITCHERS.sheets, TEAM_YEARLY
    )
    season_stats = with_team_and_club(
        pitching_totals(games, *PITCHING_COUNTS), player_sheets, team_sheets, PITCHERS
    )
    is_qualified = expr("outs > 0 AND outs >= 3L * team_g")
    rate_metrics = {
        "era": when(is_qualified, rates.earned_run_average()),
        "whip": when(is_qualified, rates.whip()),
    }
    metrics = _counting_leaderboards("so", "w", "sv", "hld") | rate_metrics
    return _rank_leaders(season_stats, metrics, less_is_better=rate_metrics)


def batter_percentile_ranks(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute exact percentile ranks among each season's regular batters, across all leagues.

    A rank is the percentage of the ``pool`` with a rate at or below the player's, so the highest
    rate gets 100.
    """
    games = RawTableReader(spark, data_root).read(BATTERS.games)
    is_regular = (col("pa") >= rates.REGULAR_PLATE_APPEARANCES) & (col("ab") > 0)
    metrics = {
        "avg_pct": rates.batting_average(),
        "power_pct": rates.ratio(rates.EXTRA_BASES, "ab"),
        "walk_pct": rates.ratio("bb", "pa"),
        "strikeout_pct": rates.ratio("so", "pa"),
    }
    regulars = (
        season_totals(games, *BATTING_COUNTS).where(is_regular).withColumns(metrics)
    )
    unpivoted = regulars.unpivot(list(PLAYER_SEASON), list(metrics), "measure", "rate")
    percentile = 100 * col("at_most") / col("group_size")
    return (
        with_cumulative_counts(unpivoted, ["season", "measure"], "rate")
        .groupBy(*PLAYER_SEASON)
        .agg(
            F.max("group_size").alias("pool"),
            *(
                F.max(when(col("measure") == name, percentile)).alias(name)
                for name in metrics
            ),
        )
    )


def team_season_overview(spark: SparkSession, data_root: str) -> DataFrame:
    """Build league standings with Pythagorean expected wins from the four team stat sheets.

    Teams with the same winning percentage share a rank. Columns from a missing sheet are null.
    """
    team_sheets = (
        RawTableReader(spark, data_root)
        .read(TEAM_YEARLY)
        .where(col("side").isin(*CLUB_SIDES))
    )
    side_filters = {side: f"side = '{side}'" for side in CLUB_SIDES}
    team_stats = team_sheets.groupBy("team_name", "season").agg(
        coalesce(
            *(latest_where("league", side_filters[side]) for side in CLUB_SIDES)
        ).alias("league"),
        sum(expr(f"int(bool_or({side_filters[side]}))") for side in CLUB_SIDES).alias(
            "sheets"
        ),
        latest_where("runs", side_filters["batter"]).alias("scored"),
        latest_where("runs", side_filters["pitcher"]).alias("allowed"),
        latest_where("wins", side_filters["pitcher"]).alias("wins"),
        latest_where("losses", side_filters["pitcher"]).alias("losses"),
        latest_where("errors", side_filters["fielder"]).alias("errors"),
        latest_where("sb", side_filters["runner"]).alias("sb"),
    )
    decisions = "(bigint(wins) + losses)"
    scored_sq = "pow(scored, 2)"
    allowed_sq = "pow(allowed, 2)"
    with_rates = team_stats.withColumns(
        {
            "wpct": rates.ratio("wins", decisions),
            "expected_wins": rates.ratio(
                f"{decisions} * {scored_sq}", f"{scored_sq} + {allowed_sq}"
            ),
        }
    )
    is_ranked = isnotnull("league") & isnotnull("wpct")
    rank = when(is_ranked, expr("int(1 + group_size - at_most)")).alias("place")
    return with_cumulative_counts(with_rates, ["league", "season"], "wpct").select(
        *with_rates.columns, rank
    )
