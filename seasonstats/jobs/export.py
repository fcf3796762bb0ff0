"""Full export of all documents for downstream readers that use the statistics pages' field names."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import NumericType, StructField

from seasonstats.files import join_path
from seasonstats.operators.frames import with_labels, union_by_name
from seasonstats.operators.sizing import small_scan_partitions
from seasonstats.plans.recipes import PLAN_SPECS, ResultSetBuilder, read_inputs
from seasonstats.session import run_concurrently
from seasonstats.sinks.reader_names import with_reader_names
from seasonstats.sinks.store import ResultSet
from seasonstats.sinks.table import VersionedTable
from seasonstats.sources.records import RawTableReader
from seasonstats.workspace import output_folder


def _field_totals(df: DataFrame) -> DataFrame:
    """Return the non-null count and sum of absolute values per year for each populated field."""

    def build_stats_expr(field: StructField) -> str:
        column = f"`{field.name}`"
        is_numeric = isinstance(field.dataType, NumericType)
        total = f"sum(abs(double({column})))" if is_numeric else "double(NULL)"
        return f"named_struct('field', {field.name!r}, 'filled', count({column}), 'total', {total})"

    field_stats = expr(
        f"array({', '.join(map(build_stats_expr, df.schema))}) AS fields"
    )
    by_year = df.groupBy("year").agg(field_stats)
    return by_year.select("year", inline("fields")).where("filled > 0")


def reader_documents_export(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Export all 17 result sets with the readers' field names, partitioned by year.

    Each is written to ``<container>/data_type=<type>`` and is readable as plain Parquet. A rerun
    overwrites it. Returns a count and checksum per field, computed by reading the export back.
    """
    root = output_folder(spark, output_root, "export")
    builder = ResultSetBuilder(
        read_inputs(RawTableReader(spark, data_root), PLAN_SPECS), PLAN_SPECS
    )

    def export(result_set: ResultSet) -> DataFrame:
        container = result_set.container
        data_type = result_set.data_type
        path = join_path(root, container, f"data_type={data_type}")
        table = VersionedTable(spark, path, by_season=True, season_column="year")
        documents = result_set.with_data_type(builder.build(result_set)).drop(
            "data_type"
        )
        table.overwrite(with_reader_names(documents, container))
        totals = _field_totals(result_set.with_data_type(table.read()))
        return with_labels(totals, container=container, data_type=data_type)

    with small_scan_partitions(spark):
        return union_by_name(
            run_concurrently(
                spark, [partial(export, result_set) for result_set in PLAN_SPECS]
            )
        )
