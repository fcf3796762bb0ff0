"""Batch and streaming reads of the raw tables under a data root."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from seasonstats.files import escape_glob, exists, is_file, join_path
from seasonstats.operators.changes import CHANGE
from seasonstats.operators.frames import move_columns_first
from seasonstats.operators.versions import get_latest_records
from seasonstats.session import run_concurrently
from seasonstats.sinks.table import TOMBSTONE, REVISION, VersionedTable
from seasonstats.sources.folders import read_declared, read_widened, require_columns
from seasonstats.sources.schemas import RawTable
from seasonstats.sources.scraped import LOCATIONS, read_scraped

# The store uses these names internally, so undeclared columns that collide with them are prefixed.
RESERVED_COLUMNS = ("id", "data_type", "in_base", CHANGE, TOMBSTONE, REVISION)


def loaded_before(cutoff: datetime) -> Column:
    """Return a predicate for rows loaded before ``cutoff``, compared without a time zone."""
    return expr(f"loaded_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")


class RawTableReader:
    """Reads the tables under ``root`` with their declared schemas.

    Each table is read from ``<name>.parquet``, falling back to the scraper's output directories.
    The former can be a file, a directory of files, or a versioned table written by a job such as
    log compaction. If ``as_of`` is set, rows loaded at or after that time are excluded, which
    reproduces the input of an earlier run.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: datetime | None = None):
        self.spark = spark
        self.root = str(root)
        self.as_of = as_of

    def path(self, table: RawTable) -> str:
        return join_path(self.root, f"{table.name}.parquet")

    def read(self, table: RawTable, undeclared: bool = False) -> DataFrame:
        """Read all ingested rows, including duplicates and superseded versions.

        Files are listed eagerly, so every use of the result sees the same files even as new ones
        arrive. Including ``undeclared`` columns requires reading every file's footer.
        """
        path = self.path(table)
        scraped_path = join_path(self.root, LOCATIONS[table].path)
        if exists(self.spark, path):
            df = self._read_parquet(table, undeclared)
        elif exists(self.spark, scraped_path):
            df = read_scraped(self.spark, self.root, table)
        else:
            raise FileNotFoundError(f"found neither {path} nor {scraped_path}")
        if self.as_of is not None and "loaded_at" in table.columns:
            df = df.where(loaded_before(self.as_of))
        return _rename_reserved_columns(df)

    def read_all(self, *tables: RawTable, undeclared: bool = False) -> list[DataFrame]:
        """Read several tables, listing and validating their files concurrently."""
        return run_concurrently(
            self.spark, [partial(self.read, table, undeclared) for table in tables]
        )

    def read_latest(self, table: RawTable) -> DataFrame:
        """Return the most recently loaded record for each key."""
        return get_latest_records(self.read(table), table.key)

    def has_plain_files(self, table: RawTable) -> bool:
        """Return whether ``<name>.parquet`` exists as plain Parquet, not as a versioned table."""
        path = self.path(table)
        if not exists(self.spark, path):
            return False
        return (
            is_file(self.spark, path) or VersionedTable(self.spark, path).head() is None
        )

    def list_files(self, table: RawTable) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of a table's plain files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(escape_glob(self.path(table))).drop("content")

    def read_files(self, table: RawTable, paths: Sequence[str]) -> DataFrame:
        """Read the given plain files of a table, with the same schema validation as ``read``."""
        schema = read_declared(self.spark, self.path(table), table.schema).schema
        reader = self.spark.read.schema(schema)
        if not is_file(self.spark, self.path(table)):
            reader = reader.option("basePath", self.path(table))
        return reader.parquet(*map(escape_glob, paths))

    def stream(
        self,
        table: RawTable,
        files_per_batch: int | None = None,
        undeclared: bool = False,
    ) -> DataFrame:
        """Read ``<name>.parquet`` as a file stream, using its current schema."""
        path = self.path(table)
        if not self.has_plain_files(table):
            raise FileNotFoundError(
                f"a stream needs plain Parquet files landing in {path}"
            )
        validated_df = self._read_parquet(table, undeclared)
        # By default Spark skips files a week older than the newest one, which could drop backfills.
        reader = self.spark.readStream.schema(validated_df.schema).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a directory or a glob, so match a single file with a glob.
        file_glob = join_path(escape_glob(self.root), f"{{{table.name}.parquet}}")
        source_path = file_glob if is_file(self.spark, path) else escape_glob(path)
        return _rename_reserved_columns(reader.parquet(source_path))

    def _read_parquet(self, table: RawTable, undeclared: bool) -> DataFrame:
        path = self.path(table)
        if self.has_plain_files(table):
            return (read_widened if undeclared else read_declared)(
                self.spark, path, table.schema
            )
        df = VersionedTable(self.spark, path).read()
        require_columns(df, table.columns, path)
        return (
            move_columns_first(df, *table.columns)
            if undeclared
            else df.select(*table.columns)
        )


def _rename_reserved_columns(df: DataFrame) -> DataFrame:
    renames = {
        name: f"source_{name}"
        for name in df.columns
        if name.lower() in RESERVED_COLUMNS
    }
    return df.withColumnsRenamed(renames) if renames else df
