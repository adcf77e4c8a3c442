"""Equi-matching of two tables on many keys, null equal to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matched_side(
    df: DataFrame, other_counts: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """The records of ``df`` whose key occurs on the other side.

    One row per matched record: the key values, the number of partners on the
    other side, and the record's other columns with ``suffix``. The join meets
    one row per key on the counts side, so a hot key is a skewed partition on
    the records side only, which adaptive execution splits.
    """
    partners = other_counts.select(*[F.col(k).alias(f"__o_{k}") for k in keys], F.col("rows").alias("partners"))
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(partners[f"__o_{k}"])
        cond = term if cond is None else cond & term
    rest = [c for c in df.columns if c not in keys]
    return df.join(partners, cond, "inner").select(
        *keys, F.col("partners").cast("long"), *[F.col(c).alias(f"{c}{suffix}") for c in rest]
    )
