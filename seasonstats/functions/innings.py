"""Conversions for innings pitched, recorded in thirds in the game log and rounded in documents.

Rounded innings are represented as integer thousandths so that sums don't depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, pmod, when

# Minimum fractional part of summed innings, in thousandths, for one, two and three extra outs.
OUT_THRESHOLDS = (300, 600, 900)

# Scorebook notation for one and two outs (.1 and .2), in thousandths of an inning.
SCOREBOOK_FRACTIONS = (100, 200)


def _round_to_integer(expr: str, exact_round_expr: str) -> Column:
    """Round ``expr`` to the nearest integer.

    Spark's ``round`` converts doubles to decimal strings, which is slow and only affects results
    near a rounding midpoint, so ``exact_round_expr`` is evaluated only for those values.
    """
    use_fast_path = f"abs({expr} - rint({expr})) < 0.49"
    return F.expr(f"bigint(rint(if({use_fast_path}, {expr}, {exact_round_expr})))")


def outs() -> Column:
    """Convert ``ip`` to outs, rounding half up."""
    return _round_to_integer("3 * ip", "round(3 * ip)")


def innings_thousandths() -> Column:
    """Round ``ip`` half up to three decimal places and convert it to integer thousandths."""
    return _round_to_integer("1000 * ip", "1000 * round(ip, 3)")


def thousandths_to_outs(sum_col: str) -> Column:
    """Convert a column of summed thousandths, such as 999 or 7334, to whole outs."""
    extra_outs = " + ".join(
        f"int(pmod({sum_col}, 1000) >= {cutoff})" for cutoff in OUT_THRESHOLDS
    )
    return F.expr(f"3 * floor({sum_col} / 1000) + {extra_outs}")


def published_innings(sum_col: str) -> Column:
    """Convert summed thousandths to the published format: an integer plus 0, 0.333 or 0.667."""
    total_outs = thousandths_to_outs(sum_col)
    return floor(total_outs / 3) + F.round(pmod(total_outs, 3) / 3, 3)


def in_scorebook_notation(col_name: str) -> Column:
    """Check whether a thousandths value uses scorebook notation (5.1, 5.2 vs. 5.333, 5.667)."""
    return F.expr(f"pmod({col_name}, 1000) IN {SCOREBOOK_FRACTIONS}")


def recorded_outs(col_name: str) -> Column:
    """Convert a single game line's thousandths to outs, supporting both notations."""
    from_scorebook = F.expr(
        f"3 * floor({col_name} / 1000) + pmod({col_name}, 1000) div 100"
    )
    from_thirds = _round_to_integer(
        f"3 * {col_name} / 1000", f"round(3 * {col_name} / 1000)"
    )
    return when(in_scorebook_notation(col_name), from_scorebook).otherwise(from_thirds)
