"""Reports on situational splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from seasonstats.functions.aggregates import pooled_rate, row_count
from seasonstats.functions.rates import batting_average, ratio
from seasonstats.functions.situations import BATTER_FAMILIES, situation_family
from seasonstats.operators.groups import with_group_aggregates
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import (
    BATTER_SITUATION,
    PITCHER_SITUATION,
    PLAYER_SEASON,
)

MIN_SPLIT_AT_BATS = 10

# Source category labels for a pitcher's splits against left-handed and right-handed batters.
BATTER_HANDS = {"left": "좌타자", "right": "우타자"}


def batter_situation_extremes(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each batter's best and worst split per season and situation family.

    A family needs at least two splits with ten or more at bats each. Ties on batting average go
    to the split with more at bats.
    """

    def min_category_by(metric: Column) -> Column:
        return min_by("category", struct(metric, -col("ab"), "category"))

    splits = RawTableReader(spark, data_root).read_latest(BATTER_SITUATION)
    return (
        splits.dropna(subset=["category", "h"])
        .where(col("ab") >= MIN_SPLIT_AT_BATS)
        .groupBy(*PLAYER_SEASON, situation_family(BATTER_FAMILIES).alias("family"))
        .agg(
            row_count("categories"),
            min_category_by(-batting_average()).alias("best_category"),
            min_category_by(batting_average()).alias("worst_category"),
            F.max(batting_average()).alias("best_avg"),
            F.min(batting_average()).alias("worst_avg"),
        )
        .where("categories >= 2")
    )


def pitcher_platoon_table(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare each pitcher's splits against left- and right-handed batters with season averages."""
    splits = RawTableReader(spark, data_root).read_latest(PITCHER_SITUATION).fillna(0)
    agg_exprs = [
        F.sum(when(col("category") == label, col(name)).otherwise(0)).alias(
            f"{hand}_{name}"
        )
        for hand, label in BATTER_HANDS.items()
        for name in ("ab", "h")
    ]
    pitchers = (
        splits.where(col("category").isin(*BATTER_HANDS.values()))
        .groupBy(*PLAYER_SEASON)
        .agg(*agg_exprs)
        .withColumns(
            {f"{hand}_avg": ratio(f"{hand}_h", f"{hand}_ab") for hand in BATTER_HANDS}
        )
    )
    season_avgs = [
        pooled_rate(f"{hand}_h", f"{hand}_ab").alias(f"all_{hand}_avg")
        for hand in BATTER_HANDS
    ]
    left = col("left_avg")
    right = col("right_avg")
    weaker_side = (
        when(left > right, "left")
        .when(left < right, "right")
        .when(left == right, "even")
    )
    return with_group_aggregates(pitchers, ["season"], *season_avgs).withColumn(
        "weaker_side", weaker_side
    )
