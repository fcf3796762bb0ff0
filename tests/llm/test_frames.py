import pytest
from pyspark.sql.functions import lit

from seasonstats.llm.frames import (
    MAX_PARTITIONS,
    PARTITION_BYTES,
    tune_shuffle_partitions,
)
from tests.support.sessions import configured

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize("rows, needed", [(0, 1), (999, 1000), (10**6, MAX_PARTITIONS)])
def test_shuffle_partitions_scale_with_input_and_reset_on_exit(spark, rows, needed):
    with configured(spark, {SHUFFLE_PARTITIONS_SETTING: "3"}):
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
        with tune_shuffle_partitions(spark.range(rows), lit(PARTITION_BYTES)):
            num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
        assert num_partitions == max(needed, spark.sparkContext.defaultParallelism)
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None


def test_explicit_shuffle_partitions_are_not_overridden(spark):
    with configured(spark, {SHUFFLE_PARTITIONS_SETTING: "3"}):
        with tune_shuffle_partitions(spark.range(999), lit(PARTITION_BYTES)):
            assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "3"
