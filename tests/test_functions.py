import unicodedata

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from seasonstats.functions import innings, rates
from seasonstats.functions.chances import from_log_odds, log_odds
from seasonstats.functions.situations import (
    BATTER_FAMILIES,
    PITCHER_FAMILIES,
    situation_family,
)


def assert_evaluates_to(
    spark: SparkSession, expression: Column, schema: str, expected: dict
) -> None:
    """Assert that ``expression`` maps each key of ``expected`` (a scalar or tuple) to its value."""
    inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
    results = spark.createDataFrame(inputs, schema).select(expression).collect()
    assert {key: result[0] for key, result in zip(expected, results)} == expected


def test_rate_uses_decimal_half_up_rounding(spark):
    expected = {(201, 400): 0.503, (1, 16): 0.063, (-1, 16): -0.063, (2, 3): 0.667}
    assert_evaluates_to(spark, rates.rate("h", "ab", 3), "h int, ab int", expected)


def test_rate_is_null_for_zero_denominator_or_null_input(spark):
    expected = {(1, 0): None, (0, 0): None, (1, None): None, (None, 4): None}
    assert_evaluates_to(spark, rates.rate("h", "ab", 3), "h int, ab int", expected)


def test_total_bases_do_not_overflow(spark):
    max_int = 2**31 - 1
    schema = "h int, doubles int, triples int, hr int, ab int"
    assert_evaluates_to(
        spark,
        rates.slugging(),
        schema,
        {(max_int, max_int, max_int, max_int, max_int): 7.0},
    )


def test_needed_plate_appearances(spark):
    expected = {144: 446, 10: 31, 1: 3, 0: 0, None: None}
    assert_evaluates_to(spark, rates.needed_plate_appearances(), "team_g int", expected)


def test_summed_innings_round_to_thirds_at_thresholds(spark):
    below_threshold = {5000: 5.0, 5299: 5.0, 5599: 5.333, 5899: 5.667}
    meets_threshold = {5300: 5.333, 5600: 5.667, 5900: 6.0, 999: 1.0}
    assert_evaluates_to(
        spark,
        innings.published_innings("summed"),
        "summed bigint",
        below_threshold | meets_threshold,
    )


def test_innings_rounding_matches_decimal_rounding(spark):
    df = spark.range(-120_000, 120_000).selectExpr("id / 12000 AS ip")
    thousandths_mismatch = innings.innings_thousandths() != expr(
        "1000 * cast(ip AS decimal(18, 3))"
    )
    outs_mismatch = innings.outs() != expr("round(3 * ip)")
    assert df.where(thousandths_mismatch | outs_mismatch).collect() == []


def test_recorded_outs_parses_both_innings_notations(spark):
    expected = {5100: 16, 5333: 16, 5200: 17, 5667: 17, 0: 0, 500: 2}
    assert_evaluates_to(spark, innings.recorded_outs("line"), "line bigint", expected)


def test_batter_split_uses_first_matching_family(spark):
    expected = {
        "3-2": "볼카운트",
        "7-9회": "볼카운트",
        "연장": "이닝",
        "2아웃 좌투수": "투수유형",
        "1아웃": "아웃카운트",
        "1~2번타자": "타순",
        "만루": "주자상황",
        "3–2": "주자상황",
        None: "주자상황",
    }
    assert_evaluates_to(
        spark, situation_family(BATTER_FAMILIES), "category string", expected
    )


def test_pitcher_split_uses_first_matching_family(spark):
    expected = {
        "0-0": "볼카운트",
        "9회 2아웃": "이닝",
        "2아웃 좌타자": "아웃카운트",
        "1번 우타자": "타자유형",
        "1~2번": "타순",
        "": "주자상황",
    }
    assert_evaluates_to(
        spark, situation_family(PITCHER_FAMILIES), "category string", expected
    )


def test_log_odds_round_trip_stays_strictly_between_0_and_1(spark):
    probabilities = spark.createDataFrame([(0.0,), (0.3,), (1.0,)], "chance double")
    (low,), (middle,), (high,) = probabilities.select(
        from_log_odds(log_odds("chance"))
    ).collect()
    assert 0 < low < middle < high < 1
    assert middle == pytest.approx(0.3)


def test_fast_round_matches_spark_round_exactly(spark):
    edge_cases = [
        "NaN",
        "Infinity",
        "-Infinity",
        "-0.0",
        "-0.0001",
        "1.0005",
        "1e308",
        "8796093022.2085",
    ]
    edge_cases_df = spark.createDataFrame([(text,) for text in edge_cases], "x string")
    quotients = spark.range(200_000).selectExpr(
        "try_divide(id % 100 - 20, id div 100 * 2) AS x"
    )
    values = quotients.union(edge_cases_df.selectExpr("double(x)"))
    rounded = values.withColumn("quick", rates.fast_round("x", 3))
    assert rounded.where("NOT string(quick) <=> string(round(x, 3))").collect() == []
