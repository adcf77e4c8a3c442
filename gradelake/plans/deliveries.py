"""Delivery and completeness profiles of the staged records.

Files are sometimes delivered again days later under the same name, and
attributes arrive empty or unreadable. These queries size both problems per
file and per attribute, each in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.functions.numbers import OUTER_WHITESPACE_SQL, parse_number, strip_outer_whitespace
from gradelake.functions.times import with_utc_date
from gradelake.operators.joins import materialize
from gradelake.plans.records import staged_records

SECONDS_PER_HOUR = 3600.0


def _hours_between(later: F.Column, earlier: F.Column) -> F.Column:
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return micros / (SECONDS_PER_HOUR * 1e6)


def file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, rows, how many times it was delivered, and
    the first and last load with their delay after extraction.

    A delivery of a line is one distinct load time of that (file, line); the
    file's deliveries are the most any of its lines received. Each line's loads are
    numbered in order as they are read, so a task keeps a row per file in memory,
    not one per line.
    """
    staged = staged_records(spark, tables_dir).select("source_file", "line_no", "extracted_at", "loaded_at")
    loads = Window.partitionBy("source_file", "line_no").orderBy(F.col("loaded_at").asc_nulls_last())
    numbered = staged.withColumns({"row": F.row_number().over(loads), "delivery": F.dense_rank().over(loads)})
    per_file = numbered.groupBy("source_file").agg(
        F.count_if(F.col("row") == 1).alias("lines"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.max(F.when(F.col("loaded_at").isNotNull(), F.col("delivery"))), F.lit(0)).cast("long").alias("deliveries"),
        F.min("extracted_at").alias("extracted_at"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_file.withColumns(
        {
            "first_delay_hours": _hours_between(F.col("first_loaded_at"), F.col("extracted_at")),
            "last_delay_hours": _hours_between(F.col("last_loaded_at"), F.col("extracted_at")),
        }
    )


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that repeat a line already loaded from the same file earlier, with the delay in hours.

    Contents aren't compared. Copies of a line's first load are not repeats;
    copies of a later load each give a row. First loads combine before their
    shuffle, and the join can split a line that was loaded very often.
    """
    line = ["source_file", "line_no"]
    loads = staged_records(spark, tables_dir).select(*line, "loaded_at")
    first = loads.groupBy(*line).agg(F.min("loaded_at").alias("first_loaded_at"))
    delay = _hours_between(F.col("loaded_at"), F.col("first_loaded_at")).alias("delay_hours")
    return loads.join(first, line).where("loaded_at > first_loaded_at").select(*line, "loaded_at", "first_loaded_at", delay)


def late_rows_by_school(spark: SparkSession, tables_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Per school: files, rows, rows loaded more than ``late_hours`` after
    their extraction, and the late share, to chase slow exporters.

    The late test is a timestamp comparison, so it does not depend on the
    session time zone; one aggregation with a distinct count of files.
    """
    staged = staged_records(spark, tables_dir).select("school", "source_file", "extracted_at", "loaded_at")
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(late_hours * SECONDS_PER_HOUR))
    late = F.col("loaded_at") > F.col("extracted_at") + limit
    return staged.groupBy("school").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
    ).withColumn("late_ratio", F.col("late_rows") / F.col("rows"))


def attribute_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attribute (and subject): rows, missing values, values present but
    not readable as numbers (measures only), and the share missing or
    unreadable."""
    staged = staged_records(spark, tables_dir)
    types = {f.name: f.dataType for f in staged.schema.fields}
    columns = list(P.ATTRIBUTES) + [P.SUBJECT]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        unreadable = (
            F.count_if(F.col(c).isNotNull() & parse_number(F.col(c), types[c]).isNull())
            if c in P.MEASURES
            else F.lit(0).cast("long")
        )
        aggs.append(unreadable.alias(f"{c}__bad"))
    wide = staged.agg(*aggs)
    long = wide.select(
        F.col("__rows").alias("rows"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__bad").alias("unreadable"),
                    )
                    for c in columns
                ]
            )
        ).alias("__c"),
    )
    return long.select(
        "__c.column_name",
        "rows",
        F.col("__c.nulls").cast("long").alias("nulls"),
        F.col("__c.unreadable").cast("long").alias("unreadable"),
        F.try_divide(F.col("__c.nulls") + F.col("__c.unreadable"), F.col("rows")).alias("missing_ratio"),
    )


# SQL statements (DuckDB dialect) of the profiles.
LATE_ROWS_BY_SCHOOL_SQL = """SELECT school, count(DISTINCT source_file) AS files, count(*) AS rows,
  count(*) FILTER (WHERE loaded_at > extracted_at + INTERVAL 24 HOURS) AS late_rows,
  count(*) FILTER (WHERE loaded_at > extracted_at + INTERVAL 24 HOURS) / count(*) AS late_ratio
FROM grade_records GROUP BY school"""

REDELIVERED_ROWS_SQL = """SELECT source_file, line_no, loaded_at, first_loaded_at,
  (epoch_us(loaded_at) - epoch_us(first_loaded_at)) / 3.6e9 AS delay_hours
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY source_file, line_no) AS first_loaded_at FROM grade_records)
WHERE loaded_at > first_loaded_at"""

FILE_DELIVERIES_SQL = """WITH per_line AS (
  SELECT source_file, line_no, count(*) AS rows, count(DISTINCT loaded_at) AS deliveries,
         min(extracted_at) AS extracted_at, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM grade_records GROUP BY source_file, line_no),
per_file AS (
  SELECT source_file, count(*) AS lines, CAST(sum(rows) AS BIGINT) AS rows, max(deliveries) AS deliveries,
         min(extracted_at) AS extracted_at, min(first_loaded_at) AS first_loaded_at,
         max(last_loaded_at) AS last_loaded_at
  FROM per_line GROUP BY source_file)
SELECT *, (epoch_us(first_loaded_at) - epoch_us(extracted_at)) / 3.6e9 AS first_delay_hours,
          (epoch_us(last_loaded_at) - epoch_us(extracted_at)) / 3.6e9 AS last_delay_hours
FROM per_file"""


def _bad_sql(c: str) -> str:
    text = f"regexp_replace({c}, '{OUTER_WHITESPACE_SQL}', '', 'g')"
    return (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce(regexp_full_match({text}, "
        f"'[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') AND TRY_CAST({text} AS DOUBLE) IS NOT NULL, false))"
    )


ATTRIBUTE_NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"{_bad_sql(c) if c in P.MEASURES else 'CAST(0 AS BIGINT)'} AS unreadable, "
    f"(count(*) FILTER (WHERE {c} IS NULL) + {_bad_sql(c) if c in P.MEASURES else '0'}) / count(*) AS missing_ratio "
    f"FROM grade_records"
    for c in list(P.ATTRIBUTES) + [P.SUBJECT]
)


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a school exported nothing, within the days that the whole table covers.

    One row per school and gap: first_day, last_day and days. The school's name is
    taken without outer white space; rows without one only widen the time covered.
    Rows shrink to one per school and day before they are compared.
    """
    records = with_utc_date(staged_records(spark, tables_dir), "extracted_at", "day")
    days = materialize(records.select(strip_outer_whitespace("school").alias("school"), "day").distinct()).frame
    covered = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    named = days.where("school <> ''")
    # The day after the last one closes a gap at the end.
    closed = named.union(named.select("school", F.date_add(F.lit(covered["last"]), 1)).distinct())
    before = F.lag("day", 1).over(Window.partitionBy("school").orderBy("day"))
    gap = closed.withColumn("first_day", F.coalesce(F.date_add(before, 1), F.lit(covered["first"]))).where("day > first_day")
    return gap.select("school", "first_day", F.date_sub("day", 1).alias("last_day"), F.datediff("day", "first_day").cast("long").alias("days"))


# SQL statement (DuckDB dialect) of the delivery gaps: the days that a school has no rows on, grouped by runs.
DELIVERY_GAPS_SQL = f"""WITH seen AS (SELECT DISTINCT regexp_replace(school, '{OUTER_WHITESPACE_SQL}', '', 'g') AS school, CAST(extracted_at AS DATE) AS day
  FROM grade_records),
covered AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen),
missing AS (SELECT school, day FROM (SELECT DISTINCT school FROM seen WHERE school <> '') CROSS JOIN covered EXCEPT SELECT school, day FROM seen),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY school ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT school, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM runs GROUP BY school, run"""
