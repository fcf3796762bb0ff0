"""Audit for stale documents, which remain in the store because publishing never deletes."""

from pyspark.sql import DataFrame, SparkSession

from seasonstats.functions.aggregates import row_count
from seasonstats.operators.frames import with_labels, union_by_name
from seasonstats.operators.joins import join_lookup
from seasonstats.plans.recipes import PLAN_SPECS, build, read_inputs
from seasonstats.sinks.store import DocumentStore, ResultSet
from seasonstats.sources.records import RawTableReader


def stale_documents(spark: SparkSession, data_root: str, store_root: str) -> DataFrame:
    """Count, per id, the stored ``documents`` that the source records no longer produce.

    These documents are never updated again. Most are index entries written before a player's
    handedness or position was known; others come from input files that were removed.
    """
    store = DocumentStore(spark, store_root)
    published_sets = [
        result_set for result_set in PLAN_SPECS if store.holds(result_set)
    ]
    if not published_sets:
        raise FileNotFoundError(f"nothing has been published to {store_root}")
    inputs = read_inputs(RawTableReader(spark, data_root), published_sets)

    def find_stale(result_set: ResultSet) -> DataFrame:
        expected_keys = build(result_set, inputs).select(*result_set.key)
        stale = join_lookup(
            store.read(result_set), expected_keys, result_set.key, "left_anti"
        )
        return with_labels(
            stale.select("data_type", "season", "id"), container=result_set.container
        )

    all_stale = union_by_name(map(find_stale, published_sets))
    return all_stale.groupBy(*all_stale.columns).agg(row_count("documents"))
