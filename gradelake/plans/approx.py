"""Approximate statistics for very large groups: mergeable sketches.

Both queries aggregate fixed-size sketches (HyperLogLog++ registers, quantile
summaries) per task and merge them after the shuffle, so their memory does not
grow with the number of records in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.functions.stats import approx_percentiles
from gradelake.operators.aggregates import percentile_name
from gradelake.plans.records import gold_records


def distinct_key_estimate(columns, rsd: float) -> F.Column:
    """HyperLogLog++ estimate of distinct combinations of ``columns``.

    Each value is paired with its null flag: the sketch's hash skips nulls,
    which would otherwise make ``(null, 'a')`` and ``('a', null)`` collide.
    """
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.approx_count_distinct(F.struct(*parts), rsd=rsd)


def approx_distinct_students(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct student keys per school, with exact row counts."""
    gold = gold_records(spark, tables_dir)
    out = gold.groupBy("school").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_key_estimate(P.STUDENT_KEY, rsd).alias("__est"),
    )
    return out.select(
        "school", "rows", F.least(F.col("__est"), F.col("rows")).cast("long").alias("distinct_keys")
    )


def approx_grade_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Final-grade percentile bands per school and subject from quantile sketches.

    Rank error is at most ``1 / accuracy`` of the group size. Groups without a
    final grade are left out.
    """
    gold = gold_records(spark, tables_dir)
    qs = P.REPORT_PERCENTILES
    out = gold.groupBy("school", P.SUBJECT).agg(
        approx_percentiles(P.FINAL_GRADE, qs, accuracy).alias("__p"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("__p").isNotNull())
    return out.select(
        "school", P.SUBJECT,
        *[F.col("__p")[i].alias(percentile_name(q)) for i, q in enumerate(qs)],
        "n",
    )
