"""Compare every query that has a SQL equivalent against its reference SQL, run in DuckDB."""

import pytest

from seasonstats.audits.deliveries import fielding_field_changes, late_rows_report
from seasonstats.catalog import CATALOG
from seasonstats.jobs.documents import (
    batter_season,
    pitcher_daily_documents,
    pitcher_season,
)
from seasonstats.jobs.game_log import game_log_validation
from seasonstats.reports.leaders import batter_percentile_ranks
from seasonstats.reports.streaks import hitting_streaks
from tests.support.compare import assert_matches_sql_file, sql_file_path
from tests.support.sessions import LARGE_DATA_SETTINGS, configured

QUERIES_WITH_SQL = [query for query in CATALOG if sql_file_path(query).exists()]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_root, query):
    assert_matches_sql_file(query(spark, any_root), query, any_root)


@pytest.mark.parametrize(
    "query",
    [pitcher_season, hitting_streaks, fielding_field_changes, batter_percentile_ranks],
)
def test_result_is_unchanged_when_groups_span_many_partitions(
    spark, awkward_root, query
):
    with configured(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "61"}
    ):
        assert_matches_sql_file(query(spark, awkward_root), query, awkward_root)


@pytest.mark.parametrize(
    "query",
    [batter_season, pitcher_daily_documents, late_rows_report, game_log_validation],
)
def test_result_is_independent_of_time_zone_and_ansi_mode(spark, awkward_root, query):
    overrides = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ansi.enabled": "false",
    }
    with configured(spark, overrides):
        assert_matches_sql_file(query(spark, awkward_root), query, awkward_root)
