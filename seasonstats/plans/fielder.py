"""Fielding season documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonstats.functions.rates import (
    CHANCES_HANDLED,
    FIELDING_CHANCES,
    STEAL_ATTEMPTS,
    rate,
)
from seasonstats.plans.documents import latest_documents
from seasonstats.plans.result_sets import FIELDER_SEASONS


def season_documents(fielding: DataFrame) -> DataFrame:
    """Build one document per player-season and position with fielding and caught-stealing rates."""
    return latest_documents(fielding, FIELDER_SEASONS).withColumns(
        {
            "ip": F.round("ip", 3),
            "fpct": rate(CHANCES_HANDLED, FIELDING_CHANCES, 3),
            "cs_per": rate("cs", STEAL_ATTEMPTS, 1, per=100),
        }
    )
