"""Club season documents."""

from pyspark.sql import DataFrame

from seasonstats.plans.documents import latest_documents
from seasonstats.sinks.store import ResultSet


def sheet_documents(result_set: ResultSet, club_sheets: DataFrame) -> DataFrame:
    """Return the latest club sheets whose ``side`` matches the result set's data type."""
    side_sheets = club_sheets.where(f"side = '{result_set.data_type}'").drop("side")
    return latest_documents(side_sheets, result_set)
