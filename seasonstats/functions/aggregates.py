"""Aggregate expressions over game lines. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Game log codes for pitcher decisions: win, loss, save, hold.
DECISIONS = {"w": "승", "l": "패", "sv": "세", "hld": "홀"}


def row_count(alias: str) -> Column:
    return expr(f"count(*) AS {alias}")


def nullable_sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if there are no non-null values."""
    return [expr(f"sum({name}) AS {name}") for name in col_names]


def sums_or_zero(*col_names: str) -> list[Column]:
    """Sum each column, keeping its name and treating null as 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in col_names]


def pooled_rate(numerator: str, denominator: str) -> Column:
    """Divide the sums of two SQL expressions, which weights each row by its denominator."""
    return expr(f"try_divide(sum({numerator}), sum({denominator}))")


def decision_counts() -> list[Column]:
    """Count ``w``, ``l``, ``sv`` and ``hld`` decisions by exact match on ``res``."""
    return [
        expr(f"count_if(res = '{code}') AS {name}") for name, code in DECISIONS.items()
    ]


def closing_value(col_name: str, date: str = "game_date") -> Column:
    """Return a running stat as of the latest date, breaking ties by the highest value."""
    return expr(f"max(struct({date}, {col_name})).{col_name}")


def latest_where(col_name: str, condition: str) -> Column:
    """Return the column value from the most recently loaded row matching a SQL condition."""
    return expr(f"max_by(`{col_name}`, loaded_at) FILTER (WHERE {condition})")
