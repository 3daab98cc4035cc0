"""Numeric helpers: flags, logarithms and the normal tail."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flags_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast boolean flags to 1 for true and 0 for false, in one projection."""
    return df.withColumns({c: F.col(c).cast("int") for c in columns})


def log10_positive(value: Column, offset: float = 0.0) -> Column:
    """``log10(value + offset)``, NULL when the argument is not positive."""
    arg = value + F.lit(offset) if offset else value
    return F.when(arg > 0, F.log10(arg.cast("double")))


# Terms of the series and continued fraction below; 60 gives relative error
# under 1e-13 for arguments up to the point where exp(-x^2) underflows.
_ERFC_TERMS = 60


def _erfc_nonnegative(x: Column) -> Column:
    """erfc for x >= 0 from built-in expressions.

    Below 2 it uses the power series of erf (Abramowitz and Stegun 7.1.6);
    from 2 on, the continued fraction of erfc (7.1.14), which keeps full
    relative precision far into the tail where ``1 - erf`` would be 0. Both
    are folded over k = 60..1 with ``aggregate``, which keeps the expression
    small however many terms are used.
    """
    ks = F.sequence(F.lit(_ERFC_TERMS), F.lit(1), F.lit(-1))
    two_x2 = F.lit(2.0) * x * x
    series = F.aggregate(ks, F.lit(1.0), lambda acc, k: F.lit(1.0) + acc * two_x2 / (F.lit(2.0) * k + 1.0))
    small = F.lit(1.0) - F.lit(2.0 / math.sqrt(math.pi)) * x * F.exp(-x * x) * series
    fraction = F.aggregate(ks, x, lambda acc, k: x + (k / F.lit(2.0)) / acc)
    large = F.exp(-x * x) / (F.lit(math.sqrt(math.pi)) * fraction)
    return F.when(x < 2.0, small).otherwise(large)


def erfc(x: Column) -> Column:
    """Complementary error function of a double column; NULL stays NULL."""
    ax = F.abs(x)
    pos = _erfc_nonnegative(ax)
    return F.when(x >= 0, pos).otherwise(F.lit(2.0) - pos)
