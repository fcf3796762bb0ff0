"""DataFrame helpers for reading, transforming and joining document tables."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seasonstats.files import escape_glob, join_path
from seasonstats.llm.arrays import reuse_freed_memory, slice_by_size
from seasonstats.session import session_defaults

# Process text in slices of about this many bytes so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22

# Target shuffle partition size and maximum partition count, unless the session overrides them.
PARTITION_BYTES = 32 << 20
MAX_PARTITIONS = 50_000

# Broadcast join thresholds for estimated (planner) and measured (AQE) sizes, respectively.
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(join_path(root, f"{name}.parquet")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets it.

    A task holds several off-heap copies of a batch, which uses too much memory at Spark's default.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def tune_shuffle_partitions(
    rows: DataFrame, row_bytes: Column
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count to ``rows``, unless the session sets it.

    Spark's fixed default produces oversized partitions for a large corpus, and hundreds of nearly
    empty files per task for a small one.
    """
    spark = rows.sparkSession
    (total_bytes,) = rows.agg(F.sum(row_bytes)).first()
    needed = min((total_bytes or 0) // PARTITION_BYTES + 1, MAX_PARTITIONS)
    n_partitions = max(needed, spark.sparkContext.defaultParallelism)
    return session_defaults(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the session's broadcast threshold only to sizes measured by AQE.

    Spark estimates exploded rows at their size before the explode. A table with one row per
    (text, bucket) would therefore look small enough to broadcast and be collected on the driver.
    """
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_SETTING, None)
    with session_defaults(
        spark,
        {AQE_BROADCAST_THRESHOLD_SETTING: spark.conf.get(BROADCAST_THRESHOLD_SETTING)},
    ):
        spark.conf.set(BROADCAST_THRESHOLD_SETTING, "-1")
        try:
            yield
        finally:
            if original_threshold is None:
                spark.conf.unset(BROADCAST_THRESHOLD_SETTING)
            else:
                spark.conf.set(BROADCAST_THRESHOLD_SETTING, original_threshold)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def decoded(texts: pa.Array) -> list[str]:
    """Decode bytes to strings, replacing invalid UTF-8 so Spark doesn't need to validate it."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts or lists into slices of about ``target_size`` bytes or elements."""
    reuse_freed_memory()
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_size(length_fn(values).to_numpy(), target_size)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def other_columns(rows: DataFrame, exclude: Iterable[str]) -> list[Column]:
    excluded_names = {name.lower() for name in exclude}
    return [
        quoted_col(name) for name in rows.columns if name.lower() not in excluded_names
    ]


def compute_once(expr: Column | str, name: str) -> Column:
    """Wrap ``expr`` in a generator so the optimizer can't inline it into lambdas or filters."""
    return explode(array(F.expr(expr) if isinstance(expr, str) else expr)).alias(name)


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``source``.

    Only ``source`` is sent to Python, and nothing is shuffled.
    """
    limit_arrow_batch_size(rows.sparkSession)
    udf_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(udf_schema))

    @arrow_udf(udf_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                columns = zip(compute(batch[row_slice]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The generator blocks predicate pushdown, which would evaluate the UDF a second time.
    return rows.select(
        *other_columns(rows, udf_schema.names), inline(array(compute_udf(source)))
    )


def row_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids by their content hash.

    Keys sort by ``id``, nulls last.
    """
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(*content_cols).alias("content"),
    )


def document_key() -> Column:
    return row_key("doc_id", "text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), sanitized_text().alias("text"))


def map_texts(
    texts: DataFrame, map_fn: Callable[[pa.RecordBatch], Sequence], columns_ddl: str
) -> DataFrame:
    """Apply ``map_fn`` to slices of keyed texts. The output has ``key`` plus ``columns_ddl``."""
    limit_arrow_batch_size(texts.sparkSession)
    schema = StructType([texts.schema["key"], *StructType.fromDDL(columns_ddl)])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(map_fn(batch[row_slice]), schema.names)

    return texts.mapInArrow(map_batches, schema)


def join_once(
    rows: DataFrame, lookup: DataFrame, key: str = "key", how: str = "inner"
) -> DataFrame:
    """Deduplicate ``rows`` by ``key`` and join them to ``lookup`` in a single shuffle.

    Deduplication leaves the rows sorted by key, so a broadcast would save nothing. A sort-merge
    join is forced because a lookup with many duplicates takes dozens of times its on-disk size in
    memory.
    """
    # The join key types must match, including field nullability, to avoid a second shuffle.
    cast_rows = rows.withColumn(key, col(key).cast(lookup.schema[key].dataType))
    return cast_rows.dropDuplicates([key]).join(lookup.hint("merge"), key, how)


def join_results(
    rows: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    once: bool = False,
) -> DataFrame:
    """Left join ``results`` to ``rows`` on ``key`` and add the columns from ``build_columns``.

    ``build_columns`` receives the matching result as a struct, which is null for unmatched rows.
    If ``once`` is set, rows are deduplicated by key before the shuffle.
    """
    join_key, result_col = (
        f"{name}_{uuid.uuid4().hex[:8]}" for name in ("key", "found")
    )
    result_struct = struct(*other_columns(results, ["key"]))
    lookup = results.select(col("key").alias(join_key), result_struct.alias(result_col))
    new_cols = build_columns(col(result_col))
    join = join_once if once else DataFrame.join
    return join(rows.withColumn(join_key, key), lookup, join_key, "left").select(
        *other_columns(rows, new_cols),
        *(expr.alias(name) for name, expr in new_cols.items()),
    )
