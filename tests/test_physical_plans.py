"""Tests for physical plan properties that matter at scale but aren't visible in small results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, spark_partition_id

from seasonstats.audits import completeness, deliveries, leftovers
from seasonstats.catalog import AUDITS, REPORTS
from seasonstats.jobs.batters import filter_current_inputs
from seasonstats.models import network
from seasonstats.models.outings import run_value_weights
from seasonstats.models.shrinkage import split_average_shrinkage
from seasonstats.operators import pagerank
from seasonstats.operators.groups import with_group_aggregates, with_salt
from seasonstats.operators.joins import join_lookup
from seasonstats.operators.ordered import SLICE, with_range_slices
from seasonstats.plans import result_sets
from seasonstats.plans.recipes import build, read_inputs
from seasonstats.reports.leaders import batting_leaders
from seasonstats.reports.matchups import versus_toughest_pitchers
from seasonstats.sources import roster
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import BATTER_DAILY, BATTER_ROSTER, VERSUS
from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import final_plan, scanned_tables
from tests.support.sessions import LARGE_DATA_SETTINGS, configured

LARGE_TABLES = (
    "batter_daily",
    "pitcher_daily",
    "batter_situation",
    "pitcher_situation",
    "versus",
)
FORBIDDEN_PLAN_PATTERNS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "BroadcastExchange",
    "SinglePartition",
)
PURE_QUERIES = [
    *REPORTS,
    *(audit for audit in AUDITS if audit is not leftovers.stale_documents),
    split_average_shrinkage,
    run_value_weights,
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def operators_before_first_shuffle(plan: str, table: str) -> str:
    """Return the plan fragment between a table's scan and its first downstream shuffle."""
    return plan[: plan.index(f"/{table}.parquet]")].rpartition("Exchange ")[2]


@pytest.mark.parametrize("query", PURE_QUERIES)
def test_query_scans_large_tables_once_and_forces_no_broadcast(
    spark, sample_root, query
):
    plan = final_plan(query(spark, sample_root))
    assert [operator for operator in FORBIDDEN_PLAN_PATTERNS if operator in plan] == []
    # The collision audit scans versus twice because its two player lists read different columns.
    max_scans = {"versus": 2} if query is completeness.document_id_collisions else {}
    scans = scanned_tables(plan)
    assert [
        table for table in LARGE_TABLES if scans[table] > max_scans.get(table, 1)
    ] == []


@pytest.mark.parametrize(
    ("result_set", "log"),
    [
        (result_sets.BATTER_SEASONS, "batter_daily"),
        (result_sets.PITCHER_SEASONS, "pitcher_daily"),
    ],
)
def test_season_documents_hash_aggregate_game_log_in_one_scan(
    spark, sample_root, result_set, log
):
    plan = final_plan(
        build(result_set, read_inputs(RawTableReader(spark, sample_root), [result_set]))
    )
    map_side = operators_before_first_shuffle(plan, log)
    assert scanned_tables(plan)[log] == 1
    assert (
        "HashAggregate" in map_side
        and "Sort" not in map_side
        and "note#" not in map_side
    )


def test_current_season_filter_is_pushed_down_as_date_range(spark, sample_root):
    reader = RawTableReader(spark, sample_root)
    inputs = read_inputs(
        reader, [result_sets.BATTER_SEASONS, result_sets.BATTER_SPLITS]
    )
    plan = final_plan(
        filter_current_inputs(inputs, reader.read(BATTER_ROSTER), 2025)[BATTER_DAILY]
    )
    assert (
        "GreaterThanOrEqual(game_date,2025-01-01), LessThan(game_date,2026-01-01)"
        in plan
    )


def test_roster_is_broadcast_only_within_threshold(spark, sample_root, monkeypatch):
    games_df, roster_df = RawTableReader(spark, sample_root).read_all(
        BATTER_DAILY, BATTER_ROSTER
    )
    filtered_dfs = []
    for limit in (roster_df.count(), roster_df.count() - 1):
        monkeypatch.setattr(roster, "MAX_BROADCAST_LINES", limit)
        filtered_dfs.append(
            roster.roster_filter(roster_df)(games_df.select("player_id"))
        )
    assert ["BroadcastExchange" in final_plan(df) for df in filtered_dfs] == [
        True,
        False,
    ]
    assert_same_rows(*map(rows_of, filtered_dfs))


def test_report_prunes_unused_columns(spark, sample_root):
    plan = final_plan(deliveries.late_rows_report(spark, sample_root))
    assert plan.count("ReadSchema: struct<game_date:date,loaded_at:timestamp_ntz>") == 2


def test_read_latest_partially_deduplicates_before_shuffle(spark, sample_root):
    plan = final_plan(RawTableReader(spark, sample_root).read_latest(VERSUS))
    assert "row_number(), 1, Partial" in operators_before_first_shuffle(plan, "versus")


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (batting_leaders, ", 10, Partial"),
        (versus_toughest_pitchers, "row_number(), 3, Partial"),
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_root, query, limit):
    assert limit in final_plan(query(spark, sample_root))


def test_aqe_splits_skewed_join_partition(spark, crowded):
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_conf):
        max_df = crowded.groupBy("key").agg(F.max("value").alias("greatest"))
        joined_df = join_lookup(crowded, max_df, ["key"])
        assert "skew=true" in final_plan(joined_df.where("value > greatest"))


def test_group_aggregates_spread_skewed_key_across_partitions(spark, crowded):
    result_df = with_group_aggregates(
        crowded, ["key"], F.max("value").alias("greatest")
    )
    partition_counts = result_df.groupBy(spark_partition_id()).agg(count("greatest"))
    assert max(dict(rows_of(partition_counts)).values()) < 1.5 * 300_000 / 8


def test_skewed_group_is_split_into_balanced_range_slices(spark, crowded):
    with configured(spark, {"spark.sql.shuffle.partitions": "20"}):
        sizes = dict(
            rows_of(
                with_range_slices(crowded, ["key"], ["value"]).groupBy(SLICE).count()
            )
        )
    assert max(sizes.values()) < 2 * 300_000 / 20


@pytest.mark.parametrize(
    ("query", "module"),
    [
        (network.matchup_adjusted_averages, network),
        (network.matchup_dominance_rank, pagerank),
    ],
)
def test_salting_balances_skewed_iterative_joins(
    spark, make_root, monkeypatch, query, module
):
    pairs = [(n, 99_999 if n % 3 == 0 else 100_000 + n % 997) for n in range(30_000)]
    base_row = {"season": 2025, "ab": 2, "h": 1}
    root = make_root(
        versus=[{"pitcher_id": p, "batter_id": b} | base_row for p, b in pairs]
    )
    max_partition_fractions, plans = [], []

    def spy_with_salt(df, by, *args):
        salted_df = with_salt(df, by, *args)
        partition_counts = salted_df.groupBy(pmod(F.hash(*by, "salt"), 8)).count()
        sizes = dict(rows_of(partition_counts)).values()
        max_partition_fractions.append(max(sizes) / sum(sizes))
        return salted_df

    def capture_step_plan(state, step, *_, **__):
        plans.append(final_plan(step(state)))
        return state

    monkeypatch.setattr(module, "with_salt", spy_with_salt)
    monkeypatch.setattr(module, "iterate", capture_step_plan)
    query(spark, root)
    joins = [line for line in plans[0].splitlines() if "Join" in line]
    assert joins and all("SortMergeJoin" in join and "salt#" in join for join in joins)
    assert max(max_partition_fractions) < 1.5 / 8
