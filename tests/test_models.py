"""Tests for models with no SQL equivalent, using brute force, error bounds or a holdout season."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from seasonstats.catalog import MODELS
from seasonstats.models import network, outings, shrinkage, similarity, sketches
from seasonstats.sources.schemas import (
    BATTER_DAILY,
    GAME_LOGS,
    PITCHER_DAILY,
    VERSUS,
    RawTable,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts, rows_of, run_sql
from tests.support.tables import latest_rows, read_rows


@pytest.fixture(params=["sample", "awkward"])
def root(request):
    return request.getfixturevalue(f"{request.param}_root")


@pytest.fixture(params=["large", "awkward"])
def large_or_awkward_root(request):
    return request.getfixturevalue(f"{request.param}_root")


def dated_games(root: str, table: RawTable) -> pd.DataFrame:
    date_parts = "year(game_date) AS season, month(game_date) AS month"
    return run_sql(
        root, f"SELECT *, {date_parts} FROM {table.name} WHERE season NOTNULL"
    ).to_pandas()


def at_bat_records(root: str) -> pd.DataFrame:
    return pd.DataFrame(latest_rows(root, VERSUS)).query("ab > 0 and 0 <= h <= ab")


def log_loss(successes, trials, prob) -> float:
    return -(successes * np.log(prob) + (trials - successes) * np.log(1 - prob)).sum()


@pytest.mark.parametrize("model", MODELS)
def test_model_handles_empty_tables(spark, empty_root, model):
    expected = (
        [("all", None, None, 0, 0)] if model is sketches.approx_active_batters else []
    )
    assert rows_of(model(spark, empty_root)) == expected


class TestNetwork:
    def test_adjusted_averages(self, spark, root):
        records = at_bat_records(root).assign(batter=0.0, pitcher=0.0)

        def group_sum(values: pd.Series, *by: str) -> pd.Series:
            return values.groupby(
                [records[name] for name in ("season", *by)]
            ).transform("sum")

        league_avg = group_sum(records.h) / group_sum(records.ab)
        for side, opponent in [("batter", "pitcher"), ("pitcher", "batter")] * 10:
            residual = records.h - records.ab * (league_avg + records[opponent])
            records[side] = group_sum(residual, f"{side}_id") / (
                group_sum(records.ab, f"{side}_id") + 100
            )
        expected = set()
        for side in ("batter", "pitcher"):
            ab = group_sum(records.ab, f"{side}_id")
            h = group_sum(records.h, f"{side}_id")
            columns = (
                records[f"{side}_id"],
                ab.astype(int),
                h / ab,
                league_avg + records[side],
            )
            expected.update(zip(records.season, [side] * len(records), *columns))
        assert_same_rows(
            rows_of(network.matchup_adjusted_averages(spark, root)), expected
        )

    def test_pools_match_connected_components(self, spark, root):
        pools = brute_force.components(
            ((row["season"], row["pitcher_id"]), (row["season"], row["batter_id"]))
            for row in read_rows(root, VERSUS)
        )
        expected = [
            (*player, min(pool)[1], len(pool)) for pool in pools for player in pool
        ]
        assert_same_rows(rows_of(network.matchup_pools(spark, root)), expected)

    def test_dominance_rank(self, spark, root):
        matchups = at_bat_records(root)
        hits = zip(matchups.pitcher_id, matchups.batter_id, matchups.h)
        outs = zip(matchups.batter_id, matchups.pitcher_id, matchups.ab - matchups.h)
        expected = brute_force.page_rank([*hits, *outs], iterations=20)
        assert_same_rows(
            rows_of(network.matchup_dominance_rank(spark, root)), expected.items()
        )


class TestSketches:
    def test_active_batter_counts_are_exact_at_low_cardinality(self, spark, root):
        expected_sql = """
            SELECT
                ['month', 'season', NULL, 'all'][grouping(season, month) + 1],
                season, month, count(*), count(DISTINCT player_id)
            FROM (SELECT *, year(game_date) AS season, month(game_date) AS month FROM batter_daily)
            WHERE season NOTNULL GROUP BY ROLLUP (season, month)
        """
        estimates = sketches.approx_active_batters(spark, root)
        assert_same_rows(rows_of(estimates), rows_of(run_sql(root, expected_sql)))

    def test_active_batter_counts_are_within_tolerance_at_high_cardinality(
        self, spark, make_root
    ):
        players_by_month = {4: range(60_000), 5: range(30_000, 100_000)}
        games = [
            {"player_id": player * 7919, "game_date": date(2025, month, 1)}
            for month, players in players_by_month.items()
            for player in players
        ]
        estimates = sketches.approx_active_batters(spark, make_root(batter_daily=games))
        by_month = dict(rows_of(estimates.select("month", "players")))
        assert by_month == pytest.approx(
            {4: 60_000, 5: 70_000, None: 100_000}, rel=0.03
        )

    def test_era_quantile_rank_error_is_within_one_percent(
        self, spark, large_or_awkward_root
    ):
        games = dated_games(large_or_awkward_root, PITCHER_DAILY).dropna(
            subset="season_era"
        )
        eras_by_month = games.groupby(["season", "month"]).season_era
        estimates = collect_dicts(
            sketches.approx_era_quantiles(spark, large_or_awkward_root)
        )
        assert len(estimates) == eras_by_month.ngroups
        for row in estimates:
            eras = eras_by_month.get_group((row["season"], row["month"]))
            assert (row["n"], row["low"], row["high"]) == (
                len(eras),
                eras.min(),
                eras.max(),
            )
            for percentile in sketches.PERCENTILES:
                estimate = row[f"p{percentile}"]
                assert (eras == estimate).any()
                assert (eras < estimate).sum() <= (percentile + 1) / 100 * len(eras) + 1
                assert (eras <= estimate).sum() >= (percentile - 1) / 100 * len(
                    eras
                ) - 1

    def test_heavy_hitters_match_exact_counts(self, spark, root):
        expected = []
        for table in GAME_LOGS:
            counts = Counter(row["player_id"] for row in read_rows(root, table))
            heavy_hitters = [
                pair for pair in counts.items() if 100 * pair[1] >= counts.total()
            ]
            expected += [(table.name, *pair, counts.total()) for pair in heavy_hitters]
        assert_same_rows(
            rows_of(sketches.approx_heavy_player_ids(spark, root)), expected
        )


class TestSimilarity:
    def test_similar_seasons_match_brute_force_knn(self, spark, large_or_awkward_root):
        games = dated_games(large_or_awkward_root, BATTER_DAILY)
        count_cols = ["pa", "h", "doubles", "triples", "hr", "bb", "so"]
        seasons = (
            games.groupby(["player_id", "season"])[count_cols].sum().query("pa >= 100")
        )
        events = seasons.eval("gap = doubles + triples")[["h", "gap", "hr", "bb", "so"]]
        points = brute_force.standardize(events.div(seasons.pa, axis=0).to_numpy())
        expected = brute_force.nearest_neighbours(seasons.index.tolist(), points, k=5)
        similar_df = similarity.similar_batter_seasons(spark, large_or_awkward_root)
        assert_same_rows(rows_of(similar_df), expected)

    def test_similar_seasons_break_ties_by_player_id(self, spark, make_root):
        base_row = {"game_date": date(2025, 5, 1), "pa": 300, "h": 100}
        root = make_root(
            batter_daily=[base_row | {"player_id": player} for player in range(20)]
        )
        expected = [
            (player, 2025, rank, neighbour, 2025, 0.0)
            for player in range(20)
            for rank, neighbour in enumerate(
                sorted(set(range(6)) - {player})[:5], start=1
            )
        ]
        assert_same_rows(
            rows_of(similarity.similar_batter_seasons(spark, root)), expected
        )

    def test_pitcher_role_features_and_cluster_quality(self, spark, root):
        usage_sql = """
            SELECT
                player_id, year(game_date), count(*) AS g, sum(coalesce(ip, 0)) / g,
                count(*) FILTER (res = '세') / g, count(*) FILTER (res = '홀') / g
            FROM pitcher_daily WHERE game_date NOTNULL GROUP BY 1, 2 HAVING g >= 10
        """
        roles = rows_of(similarity.pitcher_role_clusters(spark, root))
        assert_same_rows([row[:-1] for row in roles], rows_of(run_sql(root, usage_sql)))
        points = brute_force.standardize(np.array([row[3:6] for row in roles]))
        brute_force.assert_good_clustering(
            points, np.array([row[-1] for row in roles]), k=4
        )


class TestPredictions:
    def test_projection_covers_previous_season_batters(self, spark, awkward_root):
        expected_sql = """
            WITH seasons AS (
                SELECT
                    player_id, year(game_date) AS season, sum(coalesce(ab, 0))::BIGINT AS at_bats,
                    if(at_bats > 0, sum(coalesce(h, 0)) / at_bats, NULL) AS average
                FROM batter_daily GROUP BY 1, 2
            )
            SELECT player_id, coalesce(later.at_bats, 0), earlier.average, later.average
            FROM (FROM seasons WHERE season = 2024 AND at_bats > 0) earlier
            LEFT JOIN (FROM seasons WHERE season = 2025) later USING (player_id)
        """
        projected = shrinkage.batter_average_projection(spark, awkward_root).drop(
            "projected_avg"
        )
        assert_same_rows(
            rows_of(projected), rows_of(run_sql(awkward_root, expected_sql))
        )

    def test_strikeout_model_scores_every_valid_record(self, spark, awkward_root):
        valid_pdf = pd.DataFrame(latest_rows(awkward_root, VERSUS)).query(
            "pa > 0 and 0 <= so <= pa"
        )
        train_pdf = valid_pdf.query("season < 2025")
        expected = [
            (
                row.pitcher_id,
                row.batter_id,
                int(row.pa),
                train_pdf.so.sum() / train_pdf.pa.sum(),
            )
            for row in valid_pdf.query("season == 2025").itertuples()
        ]
        scored = shrinkage.matchup_strikeout_model(spark, awkward_root).drop(
            "so", "so_chance"
        )
        assert_same_rows(rows_of(scored), expected)

    def test_win_model_scores_every_complete_record_once(self, spark, awkward_root):
        expected_sql = """
            SELECT DISTINCT player_id, game_date, loaded_at, coalesce(res = '승', false)
            FROM pitcher_daily
            WHERE year(game_date) = 2025 AND ip + h + hr + bb + so + r + er IS NOT NULL
        """
        scored = outings.pitcher_win_model(spark, awkward_root).drop("win_chance")
        assert_same_rows(rows_of(scored), rows_of(run_sql(awkward_root, expected_sql)))

    def test_win_model_learns_from_feature_outside_lookup_table(self, spark, make_root):
        base_row = dict.fromkeys(["player_id", "ip", "h", "hr", "bb", "r", "er"], 1)
        rows = [
            base_row
            | {"game_date": date(year, 5, 1), "so": so, "res": "승" if so else None}
            for year in [2024] * 100 + [2025]
            for so in (0, 8)
        ]
        scored = outings.pitcher_win_model(spark, make_root(pitcher_daily=rows))
        prob_by_outcome = dict(rows_of(scored.select("won", "win_chance")))
        assert prob_by_outcome[False] < 0.2 and prob_by_outcome[True] > 0.8

    def test_projection_beats_previous_season_and_league_average_baselines(
        self, spark, large_root
    ):
        projected = shrinkage.batter_average_projection(spark, large_root).toPandas()
        games = dated_games(large_root, BATTER_DAILY)
        train_pdf = games.query("season < 2025")
        holdout_pdf = projected.dropna()

        def weighted_sse(prediction) -> float:
            return (holdout_pdf.ab * (prediction - holdout_pdf.actual_avg) ** 2).sum()

        at_bats = games.query("season == 2024").groupby("player_id").ab.sum()
        assert sorted(projected.player_id) == at_bats[at_bats > 0].index.tolist()
        assert weighted_sse(holdout_pdf.projected_avg) <= 0.75 * weighted_sse(
            holdout_pdf.last_avg
        )
        assert weighted_sse(holdout_pdf.projected_avg) < weighted_sse(
            train_pdf.h.sum() / train_pdf.ab.sum()
        )

    def test_strikeout_model_beats_base_rate(self, spark, sample_root):
        scored = shrinkage.matchup_strikeout_model(spark, sample_root).toPandas()
        assert len(scored) >= 1000
        assert log_loss(scored.so, scored.pa, scored.so_chance) < log_loss(
            scored.so, scored.pa, scored.base_rate
        )

    def test_strikeout_model_uses_default_rate_without_training_data(
        self, spark, make_root
    ):
        matchup = {"pitcher_id": 1, "batter_id": 2, "season": 2025, "pa": 3, "so": 3}
        scored = shrinkage.matchup_strikeout_model(spark, make_root(versus=[matchup]))
        assert rows_of(scored) == [(1, 2, 3, 3, None, 0.2)]

    def test_win_model_meets_auc_and_log_loss_thresholds(self, spark, sample_root):
        scored = outings.pitcher_win_model(spark, sample_root).toPandas()
        labels = scored.won.astype(int)
        probs = scored.win_chance
        pairwise_diffs = np.subtract.outer(
            probs[scored.won].to_numpy(), probs[~scored.won].to_numpy()
        )
        assert (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2 >= 0.85
        assert log_loss(labels, 1, probs) <= 0.75 * log_loss(labels, 1, labels.mean())

    @pytest.mark.parametrize(
        ("model", "table", "other_outcome", "shown"),
        [
            (
                shrinkage.batter_average_projection,
                BATTER_DAILY,
                {"h": 0},
                ["projected_avg"],
            ),
            (shrinkage.matchup_strikeout_model, VERSUS, {"pa": 99}, ["so_chance"]),
            (outings.pitcher_win_model, PITCHER_DAILY, {"res": "승"}, ["win_chance"]),
        ],
        ids=["average", "strikeout", "win"],
    )
    def test_holdout_outcomes_do_not_leak_into_predictions(
        self, spark, awkward_root, make_root, model, table, other_outcome, shown
    ):
        def is_holdout(row: dict) -> bool:
            return (row.get("season") or (row["game_date"] or date.min).year) == 2025

        rows = read_rows(awkward_root, table)
        if table is VERSUS:
            rows = [row | {"pa": 50} if is_holdout(row) else row for row in rows]
        altered_rows = [row | other_outcome if is_holdout(row) else row for row in rows]
        before, after = (
            rows_of(model(spark, make_root(**{table.name: input_rows})).select(*shown))
            for input_rows in (rows, altered_rows)
        )
        assert before and all(0 < prediction < 1 for (prediction,) in before)
        assert_same_rows(after, before)

    def test_run_values_match_least_squares_fit(self, spark, root):
        games = dated_games(root, PITCHER_DAILY).dropna(
            subset=["r", "h", "hr", "bb", "hbp", "ip"]
        )
        expected = []
        for season, group in games.groupby("season"):
            features = np.column_stack(
                [group.h - group.hr, group.hr, group.bb + group.hbp, group.ip]
            )
            weights, (sse,), *_ = np.linalg.lstsq(features, group.r)
            expected.append((season, len(group), *weights, np.sqrt(sse / len(group))))
        assert_same_rows(rows_of(outings.run_value_weights(spark, root)), expected)
