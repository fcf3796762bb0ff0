"""Head-to-head job that publishes three result sets to one container."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seasonstats.jobs.publishing import Listener, log_progress, publish_in_order
from seasonstats.operators.frames import move_columns_first, union_by_name
from seasonstats.plans.recipes import read_inputs
from seasonstats.plans.result_sets import MATCHUP_BATTERS, MATCHUP_PITCHERS, MATCHUPS
from seasonstats.sinks.store import DocumentStore, Publication
from seasonstats.sources.records import RawTableReader

RESULT_SETS = (MATCHUPS, MATCHUP_PITCHERS, MATCHUP_BATTERS)


def run_versus_job(
    data_root: str,
    store: DocumentStore,
    as_of: datetime | None = None,
    since: datetime | None = None,
    on_published: Listener = log_progress,
) -> list[Publication]:
    """Publish the head-to-head records, then their pitchers, then their batters.

    Safe to rerun after an interruption: only the missing output is written.
    """
    inputs = read_inputs(RawTableReader(store.spark, data_root, as_of), RESULT_SETS)
    return publish_in_order(store, RESULT_SETS, inputs, on_published, since)


def versus_job(
    spark: SparkSession, data_root: str, store_root: str | None = None
) -> DataFrame:
    """Run the head-to-head job and union its result sets, filling missing columns with null."""
    publications = run_versus_job(data_root, DocumentStore(spark, store_root))
    return move_columns_first(
        union_by_name(pub.documents() for pub in publications), "data_type"
    )
