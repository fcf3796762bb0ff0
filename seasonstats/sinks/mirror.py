"""Secondary sinks that a document store replicates to."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seasonstats.sinks.reader_names import with_reader_names
from seasonstats.sinks.store import DocumentStore, ResultSet

# Spark error conditions raised when the target doesn't exist yet.
NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


@dataclass(frozen=True)
class SourceMirror:
    """A mirror backed by a read/write Spark data source, such as a document database connector.

    The ``{container}`` placeholder in ``options`` values is replaced with the container name.
    Delivery is at-least-once, so the target should upsert rather than insert. If ``reader_names``
    is set, fields are renamed to the column headers used on the statistics pages.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    reader_names: bool = False

    def has_documents(self, spark: SparkSession, result_set: ResultSet) -> bool:
        reader = spark.read.format(self.format).schema("data_type string")
        try:
            existing = reader.options(**self._options(result_set)).load()
        except AnalysisException as error:
            if error.getCondition() in NOT_FOUND_ERRORS:
                return False
            raise
        return not existing.where(col("data_type") == result_set.data_type).isEmpty()

    def send(self, result_set: ResultSet, documents: DataFrame) -> None:
        if self.reader_names:
            documents = with_reader_names(documents, result_set.container)
        writer = documents.write.format(self.format).mode("append")
        writer.options(**self._options(result_set)).save()

    def _options(self, result_set: ResultSet) -> dict[str, str]:
        substitution = "{container}", result_set.container
        return {
            name: value.replace(*substitution) for name, value in self.options.items()
        }


@dataclass(frozen=True)
class StoreMirror:
    """A replica document store under ``root`` that can be read independently of the primary."""

    root: str

    def has_documents(self, spark: SparkSession, result_set: ResultSet) -> bool:
        head = DocumentStore(spark, self.root).table(result_set).head()
        return bool(head and head.parts)

    def send(self, result_set: ResultSet, documents: DataFrame) -> None:
        store = DocumentStore(documents.sparkSession, self.root)
        store.publish(result_set, documents, increment=True)
