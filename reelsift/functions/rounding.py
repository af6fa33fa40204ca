"""Half-up rounding of averages.

``round`` on a double rounds the binary value, so an average such as 8.025
that is stored as 8.02499999... would round down.  Averages are first cast to
``DECIMAL(28, 12)``, which removes such floating-point noise, and rounded half
up there.  Values that do not fit the decimal (NaN, infinity, 1e16 and above)
fall back to plain ``round``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a double half up to ``places`` decimals, returning a double."""
    c = F.col(c) if isinstance(c, str) else c
    exact = F.round(c.try_cast("decimal(28,12)"), places).cast("double")
    return F.coalesce(exact, F.round(c, places))


def rounded_mean(c: str | Column, places: int) -> Column:
    """Aggregate: mean of a column, summed as decimals and rounded half up once.

    Groups with a value that no ``DECIMAL(28, 15)`` holds (NaN, infinity, 1e13
    and above) round the plain average instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    value = c.try_cast("decimal(28,15)")
    mean = F.round(F.try_divide(F.try_sum(value), F.count(c)), places).cast("double")
    return F.coalesce(F.when(F.count(value) == F.count(c), mean), round_half_up(F.avg(c), places))
