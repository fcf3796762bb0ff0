"""A document store whose containers hold multiple data types, each partitioned by season.

Documents are stored under ``<root>/<container>/data_type=<type>/revision=<n>/season=<year>``.
A publish upserts only new and changed documents and never deletes. Publishes are atomic, so an
interrupted job can safely be rerun.
"""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, date_from_unix_date, lit, unix_date
from pyspark.sql.types import IntegralType

from seasonstats.files import join_path
from seasonstats.operators.changes import (
    CHANGE,
    LOADED_AT,
    NEW,
    Comparison,
    any_difference,
    find_changes,
)
from seasonstats.operators.frames import move_columns_first, with_labels
from seasonstats.operators.sizing import small_scan_partitions
from seasonstats.sinks.merging import read_matching_rows
from seasonstats.sinks.table import Commit, VersionedTable, Seasons
from seasonstats.workspace import materialized, output_folder


@dataclass(frozen=True)
class ResultSet:
    """The storage location and key definition for one document type.

    ``id_parts`` are the columns that form the document id. If the id isn't unique,
    ``told_apart_by`` lists additional key columns that keep documents from overwriting each other.
    """

    container: str
    data_type: str
    id_parts: tuple[str, ...]
    told_apart_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.container}/{self.data_type}"

    @property
    def key(self) -> tuple[str, ...]:
        return ("id", *self.told_apart_by)

    def id(self) -> Column:
        """Build the document id by concatenating ``id_parts`` and the data type with "_".

        Nulls are skipped, dates are formatted as yyyy-MM-dd, and strings are left unchanged.
        """
        return concat_ws("_", *self.id_parts, lit(self.data_type)).alias("id")

    def identify(self, df: DataFrame) -> DataFrame:
        """Convert rows to documents by prepending ``id``. The store adds ``data_type``."""
        return df.select(self.id(), "*")

    def with_data_type(self, df: DataFrame) -> DataFrame:
        """Format stored rows for consumers: add ``data_type`` and drop the load timestamp."""
        return move_columns_first(
            with_labels(df.drop(LOADED_AT), data_type=self.data_type), "id"
        )


class Mirror(Protocol):
    """A secondary sink that a store replicates its documents to.

    A mirror with no documents for a result set gets a full backfill. After that, it receives the
    new and changed documents from each publish it is attached to. Documents are sent before the
    store commits, so delivery is at-least-once: a retry may send duplicates, but nothing is lost.
    """

    def has_documents(self, spark: SparkSession, result_set: ResultSet) -> bool: ...

    def send(self, result_set: ResultSet, documents: DataFrame) -> None: ...


@dataclass(frozen=True)
class Publication:
    """The table state before and after a publish."""

    result_set: ResultSet
    table: VersionedTable
    before: Commit | None
    after: Commit

    @property
    def alters_store(self) -> bool:
        return self.after != self.before

    def documents(self) -> DataFrame:
        """Return a snapshot of all documents as of this publish, unaffected by later ones."""
        return self.result_set.with_data_type(
            self.table.read(at=self.after).drop(CHANGE)
        )

    def written(self) -> DataFrame:
        """Scan only the documents this publish wrote, marked "new" or "changed" in ``change``."""
        return self.result_set.with_data_type(
            self.table.read(at=self.after.since(self.before))
        )


class DocumentStore:
    """A document store at ``root``. Defaults to a new, empty store in the shared directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, mirror: Mirror | None = None
    ):
        self.spark = spark
        self.root = output_folder(spark, root, "store")
        self.mirror = mirror

    def table(self, result_set: ResultSet) -> VersionedTable:
        path = join_path(
            self.root, result_set.container, f"data_type={result_set.data_type}"
        )
        return VersionedTable(self.spark, path, result_set.key, by_season=True)

    def holds(self, result_set: ResultSet) -> bool:
        return self.table(result_set).head() is not None

    def read(self, result_set: ResultSet, seasons: Seasons = None) -> DataFrame:
        """Read one data type's documents, pruning partitions of other data types and seasons."""
        return result_set.with_data_type(
            self.table(result_set).read(seasons).drop(CHANGE)
        )

    def read_dated(self, result_set: ResultSet) -> DataFrame:
        """Read daily documents with ``game_date`` as a date and ``stored_day`` as epoch days.

        Document databases have no date type, so a container loaded from one stores dates as days
        since 1970-01-01. Both representations are supported, and neither depends on a time zone.
        """
        documents = self.read(result_set)
        is_integral = isinstance(documents.schema["game_date"].dataType, IntegralType)
        epoch_day = (
            col("game_date").cast("int") if is_integral else unix_date("game_date")
        )
        return documents.withColumns(
            {"stored_day": epoch_day, "game_date": date_from_unix_date(epoch_day)}
        )

    def publish(
        self,
        result_set: ResultSet,
        documents: DataFrame,
        comparison: Comparison = any_difference,
        increment: bool = False,
    ) -> Publication:
        """Upsert the new and changed rows of ``documents``, which must have one row per key.

        The container is created if it doesn't exist. Set ``increment`` for a batch that is small
        relative to the table, so it is compared only against stored documents with matching ids.
        """
        with small_scan_partitions(self.spark):
            return self.commit(
                self.prepare(result_set, documents, comparison, increment)
            )

    def prepare(
        self,
        result_set: ResultSet,
        documents: DataFrame,
        comparison: Comparison = any_difference,
        increment: bool = False,
        seasons: Seasons = None,
    ) -> Publication:
        """Stage a publish. Its changes aren't visible to readers until ``commit``.

        Pass ``seasons`` to prune other partitions; it must cover every season in ``documents``.
        """
        table = self.table(result_set)
        incoming = documents.drop("data_type")
        before = table.head()
        detect_changes = partial(
            find_changes, key=result_set.key, comparison=comparison
        )
        if before is None:
            after = table.prepare(incoming.withColumn(CHANGE, lit(NEW)), before)
        elif increment:
            with materialized(incoming) as batch:
                after = table.prepare(
                    detect_changes(batch, read_matching_rows(table, batch, ["id"])),
                    before,
                )
        else:
            after = table.prepare(
                detect_changes(incoming, table.read(seasons, before)), before
            )
        return Publication(result_set, table, before, after)

    def commit(self, prepared: Publication) -> Publication:
        """Replicate a staged publish to the mirror, if any, then commit it to this store."""
        result_set = prepared.result_set
        if self.mirror and not self.mirror.has_documents(self.spark, result_set):
            self.mirror.send(result_set, prepared.documents())
        elif self.mirror and prepared.alters_store:
            self.mirror.send(result_set, prepared.written().drop(CHANGE))
        if prepared.alters_store:
            prepared.table.commit(prepared.after)
        return prepared
