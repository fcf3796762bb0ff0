"""Build multiple result sets and publish them in a fixed order."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from seasonstats.operators.sizing import small_scan_partitions
from seasonstats.plans.recipes import PLAN_SPECS, ResultSetBuilder, Inputs, build
from seasonstats.session import session_defaults, started_together
from seasonstats.sinks.store import DocumentStore, Publication, ResultSet
from seasonstats.sinks.table import Seasons
from seasonstats.sources.records import loaded_before

log = logging.getLogger(__name__)

Listener = Callable[[Publication], None]

# IDs rarely repeat, so skip dictionary encoding. Spark never reads Parquet size statistics.
DEFAULT_WRITE_OPTIONS = {
    "parquet.enable.dictionary#id": "false",
    "parquet.size.statistics.enabled": "false",
}


def log_progress(publication: Publication) -> None:
    status = "updated" if publication.alters_store else "already up to date"
    log.info("%s: %s", publication.result_set.name, status)


@contextmanager
def bulk_writing(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the settings for bulk reads and writes, unless already configured."""
    with small_scan_partitions(spark), session_defaults(spark, DEFAULT_WRITE_OPTIONS):
        yield


def publish_in_order(
    store: DocumentStore,
    result_sets: Sequence[ResultSet],
    inputs: Inputs,
    on_published: Listener = log_progress,
    since: datetime | None = None,
    known_seasons: Mapping[ResultSet, Seasons] | None = None,
) -> list[Publication]:
    """Compute all result sets concurrently and commit them sequentially.

    On failure, including in ``on_published``, earlier sets stay published and later ones are left
    unchanged. ``known_seasons`` limits a result set's comparison to the given seasons.

    ``since`` is a watermark: the store must already include all rows loaded before it. Documents
    that need no aggregation are then built from newer rows only, avoiding a shuffle of the history.
    A late-arriving row with an earlier timestamp is only published by a run without ``since``.
    """
    builder = ResultSetBuilder(inputs, result_sets)

    def prepare(result_set: ResultSet) -> Publication:
        spec = PLAN_SPECS[result_set]
        if since and not spec.rolls_up and store.holds(result_set):
            new_rows = {
                table: inputs[table].where(~loaded_before(since))
                for table in spec.tables
            }
            return store.prepare(
                result_set, build(result_set, new_rows), increment=True
            )
        seasons = (known_seasons or {}).get(result_set)
        return store.prepare(result_set, builder.build(result_set), seasons=seasons)

    publications = []
    tasks = [partial(prepare, result_set) for result_set in result_sets]
    with bulk_writing(store.spark), started_together(store.spark, tasks) as futures:
        for future in futures:
            publications.append(store.commit(future.result()))
            on_published(publications[-1])
    return publications
