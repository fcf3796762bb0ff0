from pathlib import Path
from types import SimpleNamespace

import pytest

from seasonstats.session import run_concurrently
from seasonstats.workspace import (
    SHARED_FOLDER_SETTING,
    iterate,
    keeps_only_result,
    materialize,
    materialized,
    shared_folder,
)
from tests.support.compare import rows_of
from tests.support.plans import final_plan
from tests.support.tables import get_file_mtimes


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3, numPartitions=1))
    assert rows_of(materialized_df) == [(0,), (1,), (2,)]
    assert all(shared_folder(spark) in path for path in materialized_df.inputFiles())


def test_materialized_context_deletes_only_its_own_files(spark):
    source_df = materialize(spark.range(3))
    before = get_file_mtimes(shared_folder(spark))
    with materialized(source_df) as temp_df:
        assert temp_df.count() == 3
    assert get_file_mtimes(shared_folder(spark)) == before


def test_keeps_only_result_deletes_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    before = set(Path(shared_folder(spark)).glob("scratch-*"))
    result_df = keeps_only_result(lambda df: materialize(df).where("id > 0"))(input_df)
    assert (input_df.count(), result_df.count()) == (3, 2)
    assert len(set(Path(shared_folder(spark)).glob("scratch-*")) - before) == 1


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_iterate_truncates_lineage_and_keeps_one_checkpoint(spark):
    before = set(Path(shared_folder(spark)).glob("scratch-*"))
    result_df = iterate(spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), 7, 3)
    assert rows_of(result_df) == [(7,)]
    assert "Range" not in final_plan(result_df)
    assert len(set(Path(shared_folder(spark)).glob("scratch-*")) - before) == 1


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
