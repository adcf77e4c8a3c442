"""Grouped statistics: means, spreads, correlations, percentiles, profiles.

Every operator is a single Spark aggregation (partial aggregation before the
shuffle, final after it) unless noted, so a hot group costs one small partial
state per task rather than one task holding the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.numbers import round_half_up
from gradelake.functions.stats import exact_percentiles, pairs, pearson
from gradelake.operators.joins import join_small, materialize


def percentile_name(q: float) -> str:
    """Column name of a percentile: 0.1 -> p10, 0.25 -> p25."""
    return f"p{int(round(q * 100))}"


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    places: int = 2,
    names: tuple[str, str, str] = ("avg_final", "total_students", "stddev_final"),
) -> DataFrame:
    """Mean, row count and sample standard deviation of ``value`` per group.

    The count includes rows whose value is null; mean and deviation skip them
    and are rounded half away from zero. Null keys form their own group.
    """
    mean_name, count_name, std_name = names
    return df.groupBy(*keys).agg(
        round_half_up(F.avg(value), places).alias(mean_name),
        F.count(F.lit(1)).alias(count_name),
        round_half_up(F.stddev_samp(value), places).alias(std_name),
    )


def correlations(
    df: DataFrame, pairs_: Sequence[tuple[str, str]], keys: Sequence[str] = (),
    names: Sequence[str] | None = None, with_pairs: bool = False,
) -> DataFrame:
    """Pearson correlation of each column pair, each skipping its own nulls."""
    names = list(names or [f"corr_{a.lower()}_{b.lower()}" for a, b in pairs_])
    exprs: list[Column] = []
    for (a, b), name in zip(pairs_, names):
        if with_pairs:
            exprs.append(pairs(a, b).cast("long").alias("pairs"))
        exprs.append(pearson(a, b).alias(name))
    return df.groupBy(*keys).agg(*exprs) if keys else df.agg(*exprs)


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    count_name: str | None = "n",
) -> DataFrame:
    """Exact, interpolated percentiles of ``value`` per group.

    Null values are skipped; a group with no values gets null percentiles. The
    optional count covers every row of the group.
    """
    arr = exact_percentiles(value, qs)
    aggs = [arr.alias("__p")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col("__p")[i].alias(percentile_name(q)) for i, q in enumerate(qs)]
    if count_name:
        cols.append(F.col(count_name))
    return out.select(*cols)


def conditional_means(
    df: DataFrame, index: str, column: str, value: str, levels: Sequence[str], places: int = 2
) -> DataFrame:
    """One row per ``index`` with the rounded mean of ``value`` for each level
    of ``column``: a pivot computed as one aggregation."""
    return df.groupBy(index).agg(
        *[
            round_half_up(F.avg(F.when(F.col(column) == F.lit(level), F.col(value))), places).alias(level)
            for level in levels
        ]
    )


def box_stats(
    df: DataFrame, key: str, value: str, whisker: float = 1.5,
) -> DataFrame:
    """Quartiles and whisker ends of ``value`` per group, as a box plot draws.

    Whiskers reach the furthest value within ``whisker`` interquartile ranges
    of the box, never inside it. Two aggregations: quartiles per group, then,
    joined to the values (broadcast if their size proves them small), the
    whisker ends.
    """
    values = df.select(key, F.col(value).cast("double").alias("__v")).where(
        F.col("__v").isNotNull()
    )
    quart = percentiles(values, [key], "__v", (0.25, 0.5, 0.75), count_name="n")
    quart = quart.select(
        key,
        F.col("p25").alias("q1"), F.col("p50").alias("median"), F.col("p75").alias("q3"),
        "n",
        (F.col("p25") - whisker * (F.col("p75") - F.col("p25"))).alias("__lo"),
        (F.col("p75") + whisker * (F.col("p75") - F.col("p25"))).alias("__hi"),
    )
    quart = materialize(quart)
    joined = join_small(values, quart, [key])
    ends = joined.groupBy(key).agg(
        F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("__wl"),
        F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("__wh"),
    )
    both = join_small(quart.frame, ends, [key])
    return both.select(
        key, "q1", "median", "q3",
        F.least(F.col("__wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("__wh"), F.col("q3")).alias("whisker_high"),
        F.col("n").cast("long").alias("n"),
    )


def box_outliers(
    df: DataFrame, stats: DataFrame, key: str, value: str
) -> DataFrame:
    """Rows of ``df`` whose value lies beyond the whiskers of their group."""
    fences = stats.select(key, F.col("whisker_low").alias("__wl"), F.col("whisker_high").alias("__wh"))
    joined = join_small(df.where(F.col(value).isNotNull()), fences, [key])
    return joined.where(
        (F.col(value) < F.col("__wl")) | (F.col(value) > F.col("__wh"))
    ).drop("__wl", "__wh")


def describe(
    df: DataFrame, columns: Sequence[str], name: str = "grade",
    qs: Sequence[float] = (0.25, 0.5, 0.75),
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Columns are unpivoted into ``(name, value)`` rows and aggregated together,
    one pass over the data.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), name, "__v"
    )
    stats = long.groupBy(name).agg(
        F.count("__v").alias("count"),
        F.avg("__v").alias("mean"),
        F.stddev_samp("__v").alias("std"),
        F.min("__v").alias("min"),
        exact_percentiles("__v", qs).alias("__q"),
        F.max("__v").alias("max"),
    )
    return stats.select(
        name, F.col("count").cast("long").alias("count"), "mean", "std", "min",
        *[F.col("__q")[i].alias(percentile_name(q)) for i, q in enumerate(qs)],
        "max",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per non-null value of each column, in long form."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def extent(df: DataFrame, column: str) -> DataFrame:
    """Row count and range of one column."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(column).alias(f"{column}_min"),
        F.max(column).alias(f"{column}_max"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column."""
    return df.select(column).distinct()
