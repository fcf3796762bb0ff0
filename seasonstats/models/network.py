"""Graph models of batter-pitcher matchups."""

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from seasonstats.functions.aggregates import pooled_rate, row_count, nullable_sums
from seasonstats.operators.components import connected_components
from seasonstats.operators.frames import union_by_name
from seasonstats.operators.groups import explode_salts, with_group_aggregates, with_salt
from seasonstats.operators.pagerank import page_rank
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import VERSUS
from seasonstats.workspace import iterate, materialize

ADJUSTMENT_PASSES = 10
PAGERANK_ITERATIONS = 20

# Prior strength: each player's effect is smoothed with this many league-average at bats.
PRIOR_AT_BATS = 100


def _read_at_bat_records(spark: SparkSession, data_root: str) -> DataFrame:
    matchups = RawTableReader(spark, data_root).read_latest(VERSUS)
    return matchups.where("ab > 0 AND h BETWEEN 0 AND ab").select(
        *VERSUS.key, "ab", "h"
    )


def _estimate_player_effects(matchups: DataFrame, role: str) -> DataFrame:
    """Estimate each player's ``effect``: hit rate net of the season average and opponent effects."""
    return matchups.groupBy("season", role).agg(
        expr(f"sum(h - ab * (norm + effect)) / (sum(ab) + {PRIOR_AT_BATS}) AS effect"),
        expr("max(norm) AS norm"),
        expr(f"max({role}_salts) AS salts"),
        *nullable_sums("ab", "h"),
    )


def matchup_adjusted_averages(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute opponent-adjusted batting averages, for and against, per season.

    Batter and pitcher effects relative to the season average are fitted alternately, each with
    the other held fixed. A player who both bats and pitches gets one effect per role.
    """
    league_avg = pooled_rate("h", "ab").alias("norm")
    records = materialize(_read_at_bat_records(spark, data_root))
    matchups = with_group_aggregates(records, ["season"], league_avg)
    for role, opponent_role in permutations(["batter_id", "pitcher_id"]):
        salt_renames = {name: f"{role}_{name}" for name in ("salt", "salts")}
        salted = with_salt(matchups, ["season", role], opponent_role)
        matchups = materialize(salted.withColumnsRenamed(salt_renames))

    def refit(role: str, opponent_role: str, opponents: DataFrame) -> DataFrame:
        opponent_effects = explode_salts(
            opponents.select("season", opponent_role, "effect", "salts")
        )
        salted_matchups = matchups.withColumnRenamed(f"{opponent_role}_salt", "salt")
        return _estimate_player_effects(
            salted_matchups.join(opponent_effects, ["season", opponent_role, "salt"]),
            role,
        )

    def update_batter_effects(batters: DataFrame) -> DataFrame:
        return refit(
            "batter_id", "pitcher_id", refit("pitcher_id", "batter_id", batters)
        )

    initial_effects = _estimate_player_effects(
        matchups.withColumn("effect", lit(0.0)), "batter_id"
    )
    batters = materialize(
        iterate(
            initial_effects, update_batter_effects, ADJUSTMENT_PASSES - 1, save_every=3
        )
    )
    effects_by_side = {
        "batter": batters,
        "pitcher": refit("pitcher_id", "batter_id", batters),
    }
    return union_by_name(
        effects.selectExpr(
            "season",
            f"'{side}' AS side",
            f"{side}_id AS player_id",
            "ab",
            "h / ab AS raw_avg",
            "norm + effect AS adjusted_avg",
        )
        for side, effects in effects_by_side.items()
    )


def matchup_pools(spark: SparkSession, data_root: str) -> DataFrame:
    """Group players into pools, the connected components of each season's matchup graph.

    Statistics are only comparable within a pool. ``pool_id`` is the pool's minimum player id.
    """
    matchups = RawTableReader(spark, data_root).read(VERSUS)
    edges = matchups.selectExpr("season", "pitcher_id AS a", "batter_id AS b")
    pools = with_group_aggregates(
        connected_components(edges, by=["season"]),
        ["season", "leader"],
        F.min("node").alias("pool_id"),
        row_count("pool_size"),
    )
    return pools.select(
        "season", col("node").alias("player_id"), "pool_id", "pool_size"
    )


def matchup_dominance_rank(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute all-time PageRank, treating each at bat as an edge from its loser to its winner.

    Scores average 1. A player who both bats and pitches is a single node.
    """
    hit_edge = "pitcher_id, batter_id, h"
    out_edge = "batter_id, pitcher_id, ab - h"
    records = _read_at_bat_records(spark, data_root)
    edges = records.selectExpr(
        f"stack(2, {hit_edge}, {out_edge}) AS (source, target, weight)"
    )
    return page_rank(edges, PAGERANK_ITERATIONS).withColumnRenamed("node", "player_id")
