"""Start streaming queries and await their termination."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from seasonstats.files import join_path, read_text
from seasonstats.plans.games import LINE_KEY
from seasonstats.session import run_concurrently, session_defaults
from seasonstats.sinks.table import Progress, VersionedTable
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import RawTable
from seasonstats.streaming.ledger import LedgerEntry
from seasonstats.workspace import output_folder

# Default to RocksDB so state size isn't limited by memory. Session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each micro-batch adds a revision to every season it updates. Seasons over this limit are compacted.
MAX_REVISIONS = 64

# Called with a micro-batch and its progress (stream ID and batch ID).
BatchHandler = Callable[[DataFrame, Progress], object]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a stream.

    By default a job processes all available files and returns. With an ``interval`` such as
    "5 minutes" it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """Manages the sources, output tables and checkpoints of one streaming job."""

    def __init__(
        self, spark: SparkSession, data_root: str, folder: str | None, pace: Pace
    ):
        self.spark = spark
        self.records = RawTableReader(spark, data_root)
        self.folder = output_folder(spark, folder, "stream")
        self.pace = pace
        self._tables: list[VersionedTable] = []
        self._writers: dict[str, DataStreamWriter] = {}

    def read(self, table: RawTable, undeclared: bool = False) -> DataFrame:
        return self.records.stream(table, self.pace.files_per_batch, undeclared)

    def table(
        self, name: str, key: Sequence[str], by_season: bool = False
    ) -> VersionedTable:
        """Register and return a table in the job's folder, compacted as needed after each batch."""
        self._tables.append(
            VersionedTable(self.spark, join_path(self.folder, name), key, by_season)
        )
        return self._tables[-1]

    def save(self, name: str, stream_df: DataFrame) -> None:
        """Append a stream's rows to a plain Parquet table in the job's folder."""
        path = join_path(self.folder, name)
        self._writers[name] = stream_df.writeStream.format("parquet").option(
            "path", path
        )

    def on_batch(self, name: str, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Register a micro-batch handler in update mode, so aggregations emit only changed rows.

        The job fails if a table was written under another checkpoint, since batch IDs restart.
        """

        def handle_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            metadata_json = read_text(
                self.spark, join_path(self._checkpoint(name), "metadata")
            )
            progress = Progress(f"stream {json.loads(metadata_json)['id']}", batch_id)
            for table in self._tables:
                table.require_source(progress.source)
            handler(batch_df, progress)
            for table in self._tables:
                table.compact(beyond=MAX_REVISIONS)

        writer = stream_df.writeStream.outputMode("update")
        self._writers[name] = writer.foreachBatch(handle_and_compact)

    def on_new_lines(
        self,
        name: str,
        lines_df: DataFrame,
        handler: BatchHandler,
        key: Sequence[str] = LINE_KEY,
    ) -> None:
        """Like ``on_batch``, but deduplicate game lines across batches, keeping the first seen."""
        ledger_path = join_path(self.folder, f"{name}_ledger")

        def handle_new_lines(batch_df: DataFrame, progress: Progress) -> None:
            try:
                entry = LedgerEntry(
                    ledger_path, key, batch_df.persist(), progress.number
                )
                steps = [
                    partial(handler, entry.first_deliveries(), progress),
                    entry.record,
                ]
                run_concurrently(batch_df.sparkSession, steps)
            finally:
                batch_df.unpersist()

        self.on_batch(name, lines_df, handle_new_lines)

    def run(self) -> None:
        """Run the job's streaming queries concurrently until all terminate or one fails."""
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries = []
        try:
            # A streaming query copies the session config when it starts.
            with session_defaults(self.spark, STATE_STORE_DEFAULTS):
                for name, writer in self._writers.items():
                    checkpoint = self._checkpoint(name)
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def _checkpoint(self, name: str) -> str:
        return join_path(self.folder, "_checkpoints", name)
