"""Column-level helpers shared by the operators.

All of them are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_code(c) -> Column:
    """Economy code as releases should carry it: trimmed and upper-case."""
    return F.upper(F.trim(col(c)))


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that it neither poisons sums nor counts as data."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def safe_div(num, den) -> Column:
    """num / den, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(col(num), col(den))


def clamp(c, lo, hi) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``greatest``/``least`` would not)."""
    x = col(c)
    lo_c = col(lo) if not isinstance(lo, (int, float)) else F.lit(float(lo))
    hi_c = col(hi) if not isinstance(hi, (int, float)) else F.lit(float(hi))
    return F.when(x < lo_c, lo_c).when(x > hi_c, hi_c).otherwise(x)


def sigmoid(q) -> Column:
    """Logistic function in the form that does not overflow to NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(q)))


def dot(a, b) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, v: acc + v)


def all_known_zero(cols: list[Column]) -> Column:
    """True iff every column is known and equal to 0 (three-valued AND)."""
    cond = None
    for c in cols:
        term = c == 0
        cond = term if cond is None else (cond & term)
    return F.coalesce(cond, F.lit(False))
