"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_date(year: Column | str = "year", month: Column | str = "month") -> Column:
    """First day of the billing month; NULL for a NULL part or a month outside 1..12.

    ``make_date`` raises on month 13 under ANSI mode, so invalid months are
    screened first and give NULL instead of failing the job.
    """
    y = col_or_name(year)
    m = col_or_name(month)
    valid = y.isNotNull() & m.between(1, 12) & y.between(1, 9999)
    return F.when(valid, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def flags_set(flags: Iterable[str]) -> Column:
    """Number of true flags in a dummy group; NULL counts as false."""
    total = F.lit(0).cast("long")
    for f in flags:
        total = total + F.coalesce(F.col(f).cast("long"), F.lit(0).cast("long"))
    return total


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation over complete pairs; NULL for < 2 pairs or zero variance.

    ``F.corr`` raises DIVIDE_BY_ZERO on a constant column under ANSI mode;
    ``try_divide`` of the co-moments returns NULL instead.
    """
    yc, xc = col_or_name(y), col_or_name(x)
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, F.try_divide(sxy, denom))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint that is 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def without_nan(c: Column | str) -> Column:
    """Turns NaN into NULL so that it counts as missing, as in pandas."""
    cc = col_or_name(c)
    return F.nanvl(cc, F.lit(None).cast("double"))
