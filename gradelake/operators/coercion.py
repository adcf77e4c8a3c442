"""Typing of staged records: text measures to numbers, trimming, union."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.numbers import parse_number, strip_outer_whitespace


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the named columns to doubles; junk, NaN and null become null.

    Absent columns are skipped. Column order is kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    todo = {c: parse_number(F.col(c), types[c]) for c in columns if c in types}
    return df.withColumns(todo) if todo else df


def trim_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip outer white space (not only spaces) from the named text columns.

    Case is kept and nulls stay null; absent columns are skipped.
    """
    present = set(df.columns)
    todo = {c: strip_outer_whitespace(F.col(c)) for c in columns if c in present}
    return df.withColumns(todo) if todo else df


def union_sources(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; missing columns are null, repeats stay."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
