"""Helpers for inspecting Spark physical plans."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

from tests.support.sessions import configured


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        with redirect_stdout(StringIO()) as output:
            df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def scanned_tables(plan: str) -> Counter[str]:
    """Count the file scans of each raw table in a plan."""
    return Counter(re.findall(r"FileScan .*?Location: [^\]]*/(\w+)\.parquet\]", plan))
