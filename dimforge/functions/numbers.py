"""Numeric expressions with explicit rounding and division rules.

Whole-number columns round halves away from zero; Spark's plain cast to an
integral type truncates, so every narrowing goes through ``round`` first.
Division by zero gives NULL instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str) -> Column:
    """Round a double to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(_col(c), 0)


def whole_decimal(c: Column | str) -> Column:
    """A double rounded half away from zero and stored as decimal(18,0)."""
    return F.round(_col(c), 0).cast("decimal(18,0)")


def scale_half_away(c: Column | str, factor: str) -> Column:
    """Exact ``c * factor`` in decimal arithmetic, rounded half away from zero to a long."""
    return F.round(_col(c).cast("decimal(20,0)") * F.lit(Decimal(factor)), 0).cast("long")


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integral division truncating toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", _col(numerator), F.nullif(_col(denominator), F.lit(0)))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    return _col(numerator).cast("double") / F.nullif(_col(denominator), F.lit(0)).cast("double")
