"""Row filters, deduplication and derived features of the clean table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelake.functions.numbers import round_half_even

COPIES = "_copies"
REMOVED_BY = "_removed_by"


def all_in_range_or_null(columns: Sequence[str], low: float, high: float) -> Column:
    """True when every non-null value lies in [low, high]; nulls pass."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.col(c).between(low, high), F.lit(True))
    return cond


def in_range(column: str, low: float, high: float) -> Column:
    """True when the value lies in [low, high]; null is false."""
    return F.coalesce(F.col(column).between(low, high), F.lit(False))


def non_negative_or_null(column: str) -> Column:
    """True unless the value is negative; null passes."""
    return F.coalesce(F.col(column) >= 0, F.lit(True))


def row_mean(columns: Sequence[str], places: int = 2) -> Column:
    """Mean of the non-null values in a row, ties rounded to even; null if none."""
    total = sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns), F.lit(0.0))
    present = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    return round_half_even(F.try_divide(total, present), places)


def threshold_flag(column: str, threshold: float) -> Column:
    """1 when the value reaches ``threshold``, 0 below it, null when null."""
    return (F.col(column) >= threshold).cast("int")


def any_threshold_flag(columns: Sequence[str], threshold: float) -> Column:
    """1 when any value reaches ``threshold``; nulls count as below it."""
    return F.coalesce(F.greatest(*[F.col(c) for c in columns]) >= threshold, F.lit(False)).cast("int")


def ordinal_category(column: Column | str, name: str, levels: Sequence | None = None) -> Column:
    """The value unchanged, named ``name``, with its ordered levels in the
    column metadata (carried into Parquet files)."""
    meta = {"ordered": True}
    if levels is not None:
        meta["levels"] = list(levels)
    col = F.col(column) if isinstance(column, str) else column
    return col.alias(name, metadata=meta)


def bucketize(column: str, edges: Sequence[float], labels: Sequence[str], include_lowest: bool = True) -> Column:
    """Label right-closed intervals ``(edges[i], edges[i+1]]``.

    With ``include_lowest`` the first interval also holds its lower edge.
    Values outside every interval get null.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    c = F.col(column)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = (c >= lo) & (c <= hi) if (i == 0 and include_lowest) else (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
