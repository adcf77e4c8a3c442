"""Table-level assertions as aggregate expressions.

Each assertion is a boolean aggregate, so any number of tables (or saved runs
of one table) are checked by one grouped aggregation. A null compared fails:
every row-level predicate is coalesced to false before it is counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is(section_col: str, name: str) -> Column:
    return F.col(section_col) == F.lit(name)


def _none_fail(where: Column, predicate: Column) -> Column:
    """No row selected by ``where`` fails ``predicate`` (null fails)."""
    return F.count_if(where & ~F.coalesce(predicate, F.lit(False))) == 0


def has_rows(where: Column) -> Column:
    return F.count_if(where) > 0


def assert_sections(names: Sequence[str], section_col: str = "section") -> Column:
    """Every required section name occurs; extra names are fine."""
    cond = F.lit(True)
    for n in names:
        cond = cond & has_rows(_is(section_col, n))
    return cond


def assert_group_means(section: str, count_col: str, mean_col: str, section_col: str = "section") -> Column:
    """The section has rows, every count is positive and no mean is null."""
    where = _is(section_col, section)
    return has_rows(where) & _none_fail(where, (F.col(count_col) > 0) & F.col(mean_col).isNotNull())


def assert_covers_values(section: str, column: str, values: Sequence[str], section_col: str = "section") -> Column:
    """The section's ``column`` takes every one of ``values``."""
    cond = F.lit(True)
    for v in values:
        cond = cond & has_rows(_is(section_col, section) & (F.col(column) == F.lit(v)))
    return cond


def assert_corr_bounds(
    overall_section: str, overall_col: str, group_section: str, group_key: str, group_col: str,
    section_col: str = "section", min_groups: int = 2,
) -> Column:
    """Exactly one overall correlation, in [-1, 1]; at least ``min_groups``
    complete group correlations, all in [-1, 1]."""
    overall = _is(section_col, overall_section)
    groups = _is(section_col, group_section) & F.col(group_key).isNotNull() & F.col(group_col).isNotNull()
    return (
        (F.count_if(overall) == 1)
        & _none_fail(overall, F.col(overall_col).between(-1.0, 1.0))
        & (F.count_if(groups) >= min_groups)
        & _none_fail(groups, F.col(group_col).between(-1.0, 1.0))
    )


def assert_monotonic(
    section: str, key: str, columns: Sequence[str], section_col: str = "section", min_rows: int = 2
) -> Column:
    """Among the section's complete rows, at least ``min_rows`` remain and
    each is non-decreasing across ``columns``."""
    complete = _is(section_col, section)
    for c in [key, *columns]:
        complete = complete & F.col(c).isNotNull()
    mono = F.lit(True)
    for a, b in zip(columns, columns[1:]):
        mono = mono & (F.col(a) <= F.col(b))
    return (F.count_if(complete) >= min_rows) & _none_fail(complete, mono)


def assert_rank_bounds(section: str, rank_col: str, low: int, high: int, section_col: str = "section") -> Column:
    """The section has rows and every rank lies in [low, high]."""
    where = _is(section_col, section)
    return has_rows(where) & _none_fail(where, F.col(rank_col).between(low, high))


def check_table(df: DataFrame, checks: dict[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """Evaluate named assertions (per group of ``keys``) and their conjunction ``all_ok``."""
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    out = grouped.agg(*[c.alias(n) for n, c in checks.items()])
    every = F.lit(True)
    for n in checks:
        every = every & F.coalesce(F.col(n), F.lit(False))
    return out.withColumn("all_ok", every)
