"""Classify situational splits into families by substring matching on their category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Maps each family to the substrings that identify it. The first matching family takes precedence.
BATTER_FAMILIES = {
    "볼카운트": ("-",),  # ball-strike count
    "이닝": ("회", "연장"),  # inning
    "투수유형": ("투수",),  # type of pitcher
    "아웃카운트": ("아웃",),  # outs
    "타순": ("타자",),  # batting order
}
PITCHER_FAMILIES = {
    "볼카운트": ("-",),  # ball-strike count
    "이닝": ("회", "연장"),  # inning
    "아웃카운트": ("아웃",),  # outs
    "타자유형": ("좌타자", "우타자"),  # type of batter
    "타순": ("번",),  # batting order
}
DEFAULT_FAMILY = "주자상황"  # runners on base


def situation_family(families: Mapping[str, Sequence[str]]) -> Column:
    """Map the raw ``category`` to its family, using the default for null or unmatched values."""
    category = col("category")
    candidates = [
        when(category.contains(substring), family)
        for family, substrings in families.items()
        for substring in substrings
    ]
    return coalesce(*candidates, lit(DEFAULT_FAMILY))
