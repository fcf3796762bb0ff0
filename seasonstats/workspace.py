"""Scratch storage in the cluster's shared folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from seasonstats.files import ScratchFolder, escape_glob, join_path
from seasonstats.session import session_defaults

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

MATERIALIZE_DEFAULTS = {
    # Once a table is written, its upstream shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # AQE prefers shuffled hash join to sort-merge if every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Scratch folders created by the currently running ``keeps_only_result`` function.
_intermediate_folders: ContextVar[list[ScratchFolder]] = ContextVar("intermediate")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="seasonstats-")


def output_folder(spark: SparkSession, path: str | None, prefix: str) -> str:
    """Return ``path`` if given, otherwise a unique path under the shared folder."""
    if path is not None:
        return str(path)
    return join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def _scratch_folder(rows: DataFrame) -> ScratchFolder:
    folder = ScratchFolder(rows.sparkSession, shared_folder(rows.sparkSession))
    _intermediate_folders.get([]).append(folder)
    return folder


def _saved(rows: DataFrame, folder: ScratchFolder) -> DataFrame:
    with session_defaults(rows.sparkSession, MATERIALIZE_DEFAULTS):
        rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder.path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    Use this for results that are read several times, or to truncate lineage in loops. The table
    survives executor loss and gives the optimizer its actual size for join planning. It is deleted
    when the application ends.
    """
    return _saved(rows, _scratch_folder(rows))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so streams don't accumulate tables."""
    folder = _scratch_folder(rows)
    try:
        yield _saved(rows, folder)
    finally:
        folder.remove()


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        folders: list[ScratchFolder] = []
        token = _intermediate_folders.set(folders)
        try:
            result_df = build(*args, **kwargs)
        finally:
            _intermediate_folders.reset(token)
        materialized_df = materialize(result_df)
        for folder in folders:
            folder.remove()
        return materialized_df

    return wrapper


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    save_every: int,
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing the state after every ``save_every`` steps.

    This keeps query plans small and limits recomputation after executor loss. The steps between
    two checkpoints run as one plan and reuse the shuffles of their loop-invariant inputs. Only the
    latest checkpoint is kept.
    """
    folder = None
    for iteration in range(iterations):
        if iteration and iteration % save_every == 0:
            previous_folder = folder
            folder = _scratch_folder(state)
            state = _saved(state, folder)
            if previous_folder:
                previous_folder.remove()
        state = step(state)
    return state
