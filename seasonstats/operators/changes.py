"""Change detection: find incoming rows that are new or differ from the stored rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, lit, when

CHANGE = "change"
NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"

# The load timestamp. It may be stored, but is excluded from the compared columns.
LOADED_AT = "loaded_at"

# Takes the compared column names and returns the condition for ``offered`` to replace ``stored``.
Comparison = Callable[[Sequence[str]], Column]


def _any_column_matches(names: Sequence[str], operator: str) -> Column:
    predicates = [f"offered.`{name}` {operator} stored.`{name}`" for name in names]
    return expr(" OR ".join(predicates) or "false")


def any_difference(names: Sequence[str]) -> Column:
    """Check whether any column differs, using null-safe comparison."""
    return _any_column_matches(names, "IS DISTINCT FROM")


def differs_ignoring_nulls(names: Sequence[str]) -> Column:
    """Check whether any column differs. Changes to or from null are not detected."""
    return _any_column_matches(names, "!=")


def landed_later(_names: Sequence[str]) -> Column:
    """Check whether the incoming row was loaded later or the stored row has no load timestamp."""
    return expr("stored.loaded_at IS NULL OR offered.loaded_at > stored.loaded_at")


def find_changes(
    offered: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    comparison: Comparison = any_difference,
) -> DataFrame:
    """Return the rows of ``offered`` to upsert, marked "new" or "changed" in ``change``.

    Both inputs must be unique by key, so the single join that finds inserts and updates can't be
    skewed. Only the columns of ``offered`` are compared; any missing from ``stored`` count as null.
    """
    missing_cols = {
        name: lit(None) for name in offered.columns if name not in stored.columns
    }
    existing = stored.withColumns({**missing_cols, "_held": lit(True)})
    # Use plain equality for non-nullable keys so the join can reuse the inputs' partitioning.
    key_operators = {
        name: "<=>" if offered.schema[name].nullable else "=" for name in key
    }
    join_condition = [
        expr(f"offered.`{name}` {key_operators[name]} stored.`{name}`") for name in key
    ]
    is_changed = comparison(
        [name for name in offered.columns if name not in (*key, LOADED_AT)]
    )
    change_type = when(isnull("_held"), NEW).when(is_changed, CHANGED)
    return (
        offered.alias("offered")
        .join(existing.alias("stored"), join_condition, "left")
        .select("offered.*", change_type.alias(CHANGE))
        .where(isnotnull(CHANGE))
    )
