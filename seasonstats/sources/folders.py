"""Readers for directories of Parquet and text files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from seasonstats.files import depth, escape_glob, list_folder_names, join_path
from seasonstats.operators.frames import move_columns_first
from seasonstats.operators.joins import join_lookup


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{source} is missing required columns: {', '.join(missing)}"
        )


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to ``root``."""
    root_pattern = rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth(spark, root)}}}/"
    encoded_path = regexp_replace("_metadata.file_path", root_pattern, "")
    # The path is a URI: characters such as spaces are percent-encoded, but a plus sign is literal.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files, merging their schemas by column name.

    This reads every file's footer. If the schema is known, ``read_declared`` is cheaper.
    """
    return spark.read.option("mergeSchema", True).parquet(escape_glob(path))


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory with a declared schema.

    A column missing from some files is null in their rows. A column missing from every file raises
    an error instead of silently being all null. Validation usually needs only one footer; all
    footers are read only if that one is missing a declared column.
    """
    inferred_df = spark.read.parquet(escape_glob(path))
    if inferred_df.schema == schema:
        return inferred_df
    if not set(schema.names) <= set(inferred_df.columns):
        require_columns(read_merged(spark, path), schema.names, path)
    return spark.read.schema(schema).parquet(escape_glob(path)).select(*schema.names)


def read_widened(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read like ``read_declared``, appending the undeclared columns found in any file."""
    merged_df = read_merged(spark, path)
    if merged_df.schema == schema:
        return merged_df
    require_columns(merged_df, schema.names, path)
    full_schema = StructType([*schema, *merged_df.drop(*schema.names).schema])
    df = spark.read.schema(full_schema).parquet(escape_glob(path))
    return move_columns_first(df, *schema.names)


def read_matching_folders(
    spark: SparkSession, root: str, substring: str, schema: StructType
) -> DataFrame:
    """Read the immediate subdirectories of ``root`` whose name contains ``substring``.

    Matching uses the root's listing, so files in other directories are never listed, and neither
    the root's name nor file names affect the match. The ``folder`` column holds each row's source
    directory. The result is empty if nothing matches.
    """
    matching_paths = [
        escape_glob(join_path(root, name))
        for name in list_folder_names(spark, root)
        if substring in name
    ]
    df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*matching_paths)
    )
    folder = substring_index(relative_file_path(spark, root), "/", 1)
    return df.select(folder.alias("folder"), *schema.names)


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a text file, or a directory of them, as ``source_file, line_no, line_text``.

    Large files are read in blocks. Lines are numbered within each block, then offset to give
    1-based line numbers per file. Only the blocks' line counts go through the per-file window.
    """
    lines = spark.read.text(escape_glob(join_path(root, name))).select(
        relative_file_path(spark, root).alias("source_file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    block_key = ["source_file", "block"]
    file_window = Window.partitionBy("source_file").orderBy("block")
    line_offset = F.sum("count").over(file_window) - col("count")
    offsets = (
        lines.groupBy(*block_key)
        .count()
        .select(*block_key, line_offset.alias("earlier"))
    )
    block_line_no = row_number().over(
        Window.partitionBy(*block_key).orderBy("position")
    )
    line_no = (col("earlier") + block_line_no).cast("int").alias("line_no")
    return join_lookup(lines, offsets, block_key).select(
        "source_file", line_no, "line_text"
    )
