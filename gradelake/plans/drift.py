"""Landed files whose numbers are distributed unlike those of all other files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.operators.joins import join_small, materialize
from gradelake.plans.gold import MERGE_REDELIVERIES_SQL, merge_redeliveries

#: A distance above this, scaled by the numbers of values, is no chance (about one file in a thousand).
CRITICAL = 1.95


def distribution_distances(df: DataFrame, sample: str, groups: list[str], columns: list[str]) -> DataFrame:
    """For each ``sample`` and column, how far its values are distributed from those of the group's other samples.

    ``distance`` (Kolmogorov-Smirnov) is the greatest difference between the shares
    of values up to any number; ``file_values`` and ``other_values`` count the values
    of both sides. Rows shrink to counts per value before anything else. Shares of
    both sides only move apart at or just before a value of the sample, so each
    sample is compared there alone.
    """
    keys = [*groups, "column_name"]
    long = df.select(sample, *groups, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot([sample, *groups], columns, "column_name", "value")
    counts = materialize(long.groupBy(sample, *keys, "value").agg(F.count(F.lit(1)).alias("n"))).frame
    everywhere = counts.where("value is not null").groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("value"))
    everywhere = everywhere.select(*keys, "value", F.col("n").alias("all_here"), upto.alias("all_upto"))
    sizes = everywhere.groupBy(*keys).agg(F.max("all_upto").alias("all"))
    joined = join_small(join_small(counts, everywhere, [*keys, "value"], "left"), sizes, keys, "left")
    own = Window.partitionBy(sample, *keys)
    present = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    both = joined.withColumns({"own": present, "own_upto": F.sum(present).over(own.orderBy(F.col("value").asc_nulls_first())), "file_values": F.sum(present).over(own)})
    others = F.coalesce("all", F.lit(0)) - F.col("file_values")

    def apart(own_share, all_share):
        return F.abs(F.try_divide(own_share, F.col("file_values")) - F.try_divide(all_share - own_share, others))

    at = apart(F.col("own_upto"), F.col("all_upto"))
    before = apart(F.col("own_upto") - F.col("own"), F.col("all_upto") - F.col("all_here"))
    return both.groupBy(sample, *keys).agg(F.max("file_values").alias("file_values"), F.max(others).alias("other_values"), F.max(F.greatest(at, before)).alias("distance"))


def drifted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each file's ages, absences and grades with those of all other files of its subject.

    ``drifted`` marks distances that chance hardly explains, a sign of swapped
    columns or another scale. Redelivered lines count once, as last loaded. Distance
    and mark are null where a side has no values.
    """
    found = distribution_distances(merge_redeliveries(spark, tables_dir), "source_file", [P.SUBJECT], list(P.MEASURES))
    m, n = F.col("file_values"), F.col("other_values")
    return found.withColumn("drifted", F.col("distance") > CRITICAL * F.sqrt(F.try_divide(m + n, m * n)))


# SQL statement (DuckDB dialect) of the comparison, value by value over everything a subject has.
DRIFTED_FILES_SQL = f"""WITH gold AS ({MERGE_REDELIVERIES_SQL}),
long AS ({' UNION ALL '.join(f"SELECT source_file, subject, '{c}' AS column_name, {c} AS value FROM gold" for c in P.MEASURES)}),
files AS (SELECT source_file, subject, column_name, count(value) AS m FROM long GROUP BY ALL),
sizes AS (SELECT subject, column_name, count(value) AS size FROM long GROUP BY ALL),
points AS (SELECT subject, column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
own AS (SELECT source_file, subject, column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
grid AS (SELECT f.source_file, f.subject, f.column_name, f.m, s.size - f.m AS n,
    sum(coalesce(o.n, 0)) OVER w AS own_upto, sum(p.n) OVER w AS all_upto
  FROM files f JOIN sizes s ON s.subject IS NOT DISTINCT FROM f.subject AND s.column_name = f.column_name
  LEFT JOIN points p ON p.subject IS NOT DISTINCT FROM f.subject AND p.column_name = f.column_name
  LEFT JOIN own o ON o.source_file = f.source_file AND o.subject IS NOT DISTINCT FROM f.subject AND o.column_name = f.column_name AND o.value = p.value
  WINDOW w AS (PARTITION BY f.source_file, f.subject, f.column_name ORDER BY p.value)),
far AS (SELECT source_file, subject, column_name, m AS file_values, n AS other_values,
  max(abs(own_upto / nullif(m, 0) - (all_upto - own_upto) / nullif(n, 0))) AS distance FROM grid GROUP BY ALL)
SELECT *, distance > {CRITICAL} * sqrt((file_values + other_values) / nullif(file_values * other_values, 0)) AS drifted FROM far"""
