"""Base-running season documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seasonstats.functions.rates import STEAL_ATTEMPTS, rate
from seasonstats.plans.documents import latest_documents
from seasonstats.plans.result_sets import RUNNER_SEASONS


def season_documents(base_running: DataFrame) -> DataFrame:
    """Build one document per player and season, with steal attempts and their success rate."""
    return latest_documents(base_running, RUNNER_SEASONS).withColumns(
        {"sba": expr(STEAL_ATTEMPTS), "sb_per": rate("sb", STEAL_ATTEMPTS, 1, per=100)}
    )
