"""Aggregate expressions with well-defined results on degenerate groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both values are present.

    Null, not an error, when fewer than two pairs exist or either side has no
    variance: ANSI mode makes ``corr`` divide by zero on a constant column.
    The result is clamped to [-1, 1] against rounding drift.
    """
    x, y = _col(x), _col(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pairs(x: Column | str, y: Column | str) -> Column:
    """Number of rows where both values are present."""
    return F.regr_count(_col(y), _col(x))


def exact_percentiles(value: Column | str, qs: Sequence[float]) -> Column:
    """Exact percentiles, linearly interpolated at position q(m-1).

    The aggregation state is a value-to-count map, so it is small for values on
    a bounded scale such as grades and merges map-side before the shuffle.
    """
    return F.percentile(_col(value).cast("double"), [float(q) for q in qs])


def approx_percentiles(
    value: Column | str, qs: Sequence[float], accuracy: int = 10000
) -> Column:
    """Percentiles from a mergeable quantile sketch; rank error 1/accuracy."""
    return F.percentile_approx(_col(value).cast("double"), [float(q) for q in qs], accuracy)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
