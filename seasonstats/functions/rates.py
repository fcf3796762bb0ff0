"""Counting and rate statistics.

Division by zero returns null regardless of ANSI mode. Rounding is half up on a double's shortest
decimal representation. Numerators are multiplied out before division, so equal fractions produce
identical doubles and tie in rankings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

# Plate appearances per club game that a batter needs to qualify for the rate titles.
QUALIFYING_PA_PER_GAME = 3.1

# Minimum plate appearances in a season for a batter to count as a regular.
REGULAR_PLATE_APPEARANCES = 100

# SQL expressions shared by several formulas. They use 64-bit arithmetic to avoid overflow when
# adding stored 32-bit counts.
EXTRA_BASES = "(doubles + 2L * triples + 3L * hr)"
TOTAL_BASES = f"(h + {EXTRA_BASES})"
TIMES_ON_BASE = "(bigint(h) + bb + hbp)"
ON_BASE_CHANCES = "(bigint(ab) + bb + hbp + sf)"
CHANCES_HANDLED = "(bigint(po) + assists)"
FIELDING_CHANCES = f"({CHANCES_HANDLED} + errors)"
STEAL_ATTEMPTS = "(bigint(sb) + cs)"


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions without rounding."""
    return F.expr(f"try_divide({numerator}, {denominator})")


def fast_round(expr: str, decimals: int) -> Column:
    """Round a double SQL expression like Spark's ``round``, but faster on large tables.

    ``round`` converts doubles to decimal strings, which is slow and only affects results near a
    rounding midpoint, so it is used only for those values and for very large ones.
    """
    scaled = f"({expr}) * {10**decimals}"
    use_fast_path = f"abs({scaled}) < 1e9 AND abs({scaled} - rint({scaled})) < 0.49"
    # Adding zero normalizes -0.0 to 0.0, matching ``round``.
    rounded = f"rint({scaled}) / {10**decimals} + 0"
    return F.expr(f"if({use_fast_path}, {rounded}, round({expr}, {decimals}))")


def rate(numerator: str, denominator: str, decimals: int, per: int = 1) -> Column:
    """Compute a published rate: divide, scale by ``per`` (9 innings, 100 attempts), then round."""
    return F.expr(f"round(try_divide({numerator}, {denominator}) * {per}, {decimals})")


def batting_average() -> Column:
    return ratio("h", "ab")


def slugging() -> Column:
    return ratio(TOTAL_BASES, "ab")


def earned_run_average() -> Column:
    """Compute earned runs per nine innings from ``er`` and ``outs``."""
    return ratio("27L * er", "outs")


def whip() -> Column:
    """Compute walks plus hits per inning pitched from ``h``, ``bb`` and ``outs``."""
    return ratio("3L * h + 3L * bb", "outs")


def fielding_percentage() -> Column:
    """Compute the fraction of fielding chances handled without an error."""
    return ratio(CHANCES_HANDLED, FIELDING_CHANCES)


def needed_plate_appearances() -> Column:
    """Compute the plate appearances needed to qualify from the club's game count, ``team_g``."""
    return floor(col("team_g") * QUALIFYING_PA_PER_GAME)
