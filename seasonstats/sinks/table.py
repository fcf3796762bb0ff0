"""A versioned Parquet table backed by immutable files and a commit log.

Overwriting Parquet in place loses data if a job fails midway. Instead, each write goes to a new
``revision=<n>`` directory, and a small commit file then lists the parts that make up the table.
Readers use the latest commit and never see a partial write. Nothing is deleted; cleanup of
directories that the latest commit doesn't reference is left to the storage retention policy.
Concurrent writers are not supported.
"""

import json
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from seasonstats import files
from seasonstats.operators.frames import union_by_name
from seasonstats.operators.versions import get_latest_records

REVISION = "revision"

# Delete marker: appending a row with this column set to true deletes its key from the table.
TOMBSTONE = "retired"

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A season filter. A None element selects undated games; None itself selects all seasons.
Seasons = Collection[int | None] | None


class Progress(NamedTuple):
    """The last source offset committed to a table: for a stream, its id and batch number."""

    source: str
    number: int


class PartitionFiles(NamedTuple):
    """A table part: the files one revision wrote for one season, or for an unpartitioned table."""

    revision: int
    season: int | None


@dataclass(frozen=True)
class Commit:
    """A table snapshot, oldest parts first. ``progress`` is committed atomically with the data."""

    number: int
    parts: tuple[PartitionFiles, ...]
    schema: StructType
    progress: Progress | None = None

    @property
    def last_revision(self) -> int:
        return self.parts[-1].revision if self.parts else 0

    def since(self, previous: "Commit | None") -> "Commit":
        """Return a copy of this commit with only the parts added since ``previous``."""
        old_parts = set(previous.parts if previous else ())
        return replace(
            self, parts=tuple(part for part in self.parts if part not in old_parts)
        )

    def layers(
        self, seasons: Seasons = None
    ) -> tuple[list[PartitionFiles], list[PartitionFiles]]:
        """Split the parts into bases (each season's first part) and deltas (all later parts)."""
        parts = [
            part for part in self.parts if seasons is None or part.season in seasons
        ]
        bases = {part.season: part for part in reversed(parts)}
        return list(bases.values()), [
            part for part in parts if part != bases[part.season]
        ]


class VersionedTable:
    """A versioned table stored at ``path``. If ``key`` is set, appends are upserts on that key.

    If ``by_season`` is set, it is partitioned by ``season_column``, which the key must determine.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        by_season: bool = False,
        season_column: str = "season",
    ):
        self.spark = spark
        self.path = str(path)
        self.key = tuple(key)
        self.by_season = by_season
        self._partition_by = (season_column,) if by_season else ()

    def head(self) -> Commit | None:
        """Return the latest commit, or None if the table doesn't exist yet."""
        number = files.find_last_file_number(self.spark, self._commit_file)
        if not number:
            return None
        metadata = json.loads(files.read_text(self.spark, self._commit_file(number)))
        parts = tuple(PartitionFiles(*part) for part in metadata["parts"])
        progress = metadata["progress"] and Progress(*metadata["progress"])
        return Commit(number, parts, StructType.fromJson(metadata["schema"]), progress)

    def require_source(self, source: str) -> None:
        """Raise ValueError if the table's committed progress belongs to a different source."""
        head = self.head()
        if head and head.progress and head.progress.source != source:
            raise ValueError(
                f"{self.path} was filled by {head.progress.source}, not by {source}; "
                "restore its checkpoint or start in a new folder"
            )

    def history(self, at: Commit) -> DataFrame:
        """Return all rows of a commit, even superseded ones, with ``revision`` and ``in_base``."""
        bases, deltas = at.layers()
        df = self._scan(at, bases).withColumn("in_base", lit(True))
        if deltas:
            df = df.union(self._scan(at, deltas).withColumn("in_base", lit(False)))
        return df

    def read(
        self,
        seasons: Seasons = None,
        at: Commit | None = None,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of a commit (the latest by default), pruning partitions to ``seasons``.

        Seasons without deltas are scanned directly. The rest are merged on read: an anti join
        removes the changed keys from the base, without shuffling the base if there are few of them.
        ``keep`` filters rows by key before the merge.
        """
        commit = at or self._existing_head()
        bases, deltas = commit.layers(seasons)

        def scan(parts: Iterable[PartitionFiles]) -> DataFrame:
            return keep(self._scan(commit, parts))

        if not (self.key and deltas):
            return _drop_tombstones(scan(bases + deltas)).drop(REVISION)
        changed_seasons = {part.season for part in deltas}
        unchanged_parts = [part for part in bases if part.season not in changed_seasons]
        dfs = [scan(unchanged_parts)] if unchanged_parts else []
        for season_group in filter(
            None, [changed_seasons - {None}, changed_seasons & {None}]
        ):
            base_df, delta_df = (
                scan(part for part in layer if part.season in season_group)
                for layer in (bases, deltas)
            )
            dfs.append(
                self._overlaid(base_df, delta_df, with_seasons=None not in season_group)
            )
        return _drop_tombstones(union_by_name(dfs)).drop(REVISION)

    def prepare(self, df: DataFrame, head: Commit | None) -> Commit:
        """Stage ``df`` (at most one row per key) and return a pending commit on top of ``head``.

        New columns are added to the table schema. No files are written if ``df`` is empty.
        """
        if head is None:
            return self._prepare_bases(df, head)
        schema = self._widened(head.schema, df.schema)
        revision = next_revision(head)
        # Changed rows are sparse across many tasks. Rebalancing avoids small files and, unlike
        # repartitioning, splits a large partition across as many tasks as needed.
        (
            df.hint("rebalance", *self._partition_by)
            .withColumn(REVISION, lit(revision))
            .write.mode("append")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            .partitionBy(REVISION, *self._partition_by)
            .parquet(self.path)
        )
        new_parts = self._parts_of(revision)
        if not new_parts and schema == head.schema:
            return head
        return Commit(head.number + 1, head.parts + new_parts, schema, head.progress)

    def commit(self, prepared: Commit) -> Commit:
        """Publish a prepared commit. Fails if another writer committed first."""
        metadata = {**vars(prepared), "schema": prepared.schema.jsonValue()}
        files.create_text_file(
            self.spark, self._commit_file(prepared.number), json.dumps(metadata)
        )
        return prepared

    def append(self, df: DataFrame, progress: Progress | None = None) -> Commit:
        """Prepare and commit ``df``. If nothing changes, return the latest commit."""
        head = self.head()
        prepared = self.prepare(df, head)
        return (
            head
            if prepared == head
            else self.commit(replace(prepared, progress=progress))
        )

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> Commit:
        """Replace the table's contents with ``df``, including for plain Parquet readers.

        Older revisions are renamed with a leading underscore to hide them from those readers.
        This invalidates any DataFrames that were read from them.
        """
        commit = self.commit(
            replace(self._prepare_bases(df, self.head()), progress=progress)
        )
        folders = files.list_folder_names(self.spark, self.path)
        for name in [name for name in folders if name.startswith(f"{REVISION}=")][:-1]:
            files.rename(self.spark, self.path, name, f"_{name.replace('=', '-')}")
        return commit

    def compact(self, beyond: int = 1) -> Commit:
        """Compact each season with more than ``beyond`` parts into one, leaving the rest as is."""
        head = self._existing_head()
        part_counts = Counter(part.season for part in head.parts)
        seasons_to_compact = [
            season for season, count in part_counts.items() if count > beyond
        ]
        if not seasons_to_compact:
            return head
        compacted = self._prepare_bases(self.read(seasons_to_compact, head), head)
        retained = tuple(
            part for part in head.parts if part.season not in seasons_to_compact
        )
        return self.commit(
            replace(compacted, parts=retained + compacted.parts, schema=head.schema)
        )

    def _prepare_bases(self, df: DataFrame, head: Commit | None) -> Commit:
        """Write a self-contained base revision without repartitioning ``df``."""
        revision = next_revision(head)
        live_df = _drop_tombstones(df)
        live_df.write.partitionBy(*self._partition_by).parquet(self._folder(revision))
        if head is None:
            return Commit(1, self._parts_of(revision), live_df.schema)
        return Commit(
            head.number + 1, self._parts_of(revision), live_df.schema, head.progress
        )

    def _overlaid(
        self, base: DataFrame, delta: DataFrame, with_seasons: bool
    ) -> DataFrame:
        # Joining on season with plain equality lets a season filter push down to all three scans.
        partition_cols = self._partition_by if with_seasons else ()
        key = [name for name in self.key if name not in partition_cols]
        conditions = [f"base.`{name}` <=> later.`{name}`" for name in key]
        conditions += [f"base.`{name}` = later.`{name}`" for name in partition_cols]
        unchanged = base.alias("base").join(
            delta.alias("later"), list(map(expr, conditions)), "left_anti"
        )
        return get_latest_records(
            delta, [*key, *partition_cols], version=REVISION
        ).union(unchanged)

    def _scan(self, commit: Commit, parts: Iterable[PartitionFiles]) -> DataFrame:
        def get_partition_path(revision: int, season: int | None) -> str:
            value = NULL_PARTITION if season is None else season
            partition_dirs = (f"{name}={value}" for name in self._partition_by)
            return files.escape_glob(
                files.join_path(self._folder(revision), *partition_dirs)
            )

        schema = StructType([*commit.schema, StructField(REVISION, LongType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*dict.fromkeys(get_partition_path(*part) for part in parts))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _parts_of(self, revision: int) -> tuple[PartitionFiles, ...]:
        if not files.exists(self.spark, self._folder(revision)):
            return ()
        if not self.by_season:
            return (PartitionFiles(revision, None),)
        names = files.list_folder_names(self.spark, self._folder(revision))
        values = [name.partition("=")[2] for name in names if "=" in name]
        return tuple(
            PartitionFiles(revision, None if value == NULL_PARTITION else int(value))
            for value in values
        )

    def _existing_head(self) -> Commit:
        head = self.head()
        if head is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return head

    def _folder(self, revision: int) -> str:
        return files.join_path(self.path, f"{REVISION}={revision}")

    def _commit_file(self, number: int) -> str:
        return files.join_path(self.path, "_commits", f"{number:012d}.json")

    def _widened(self, existing: StructType, incoming: StructType) -> StructType:
        types = {field.name: field.dataType.simpleString() for field in existing}
        for field in incoming:
            new_type = field.dataType.simpleString()
            if types.get(field.name, new_type) != new_type:
                raise TypeError(
                    f"{self.path} holds {field.name} as {types[field.name]}, not {new_type}"
                )
        return StructType(
            [*existing, *(field for field in incoming if field.name not in types)]
        )


def next_revision(head: Commit | None) -> int:
    """Return a microsecond timestamp, so a retry never reuses a failed write's directory."""
    return max(time.time_ns() // 1000, head.last_revision + 1 if head else 0)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    if TOMBSTONE not in df.columns:
        return df
    return df.where(f"{TOMBSTONE} IS NOT TRUE").drop(TOMBSTONE)
