"""The clean table: deduplicated, typed, trimmed, filtered and enriched records.

Deduplication is one aggregation over the 34 data columns that also counts
copies, so the audit numbers come from the same shuffle as the clean rows.
Each later step only marks the step that removes a row; one filter then keeps
the survivors, and the audit is a single aggregate of those marks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation
from pyspark.sql.types import DataType, StringType

from gradelake import presets as P
from gradelake.functions.numbers import OUTER_WHITESPACE_SQL, parse_number, round_half_even, whole_number
from gradelake.operators.cleaning import (
    COPIES,
    REMOVED_BY,
    all_in_range_or_null,
    any_threshold_flag,
    bucketize,
    non_negative_or_null,
    ordinal_category,
    row_mean,
    threshold_flag,
)
from gradelake.operators.coercion import trim_strings
from gradelake.plans.records import staged_records
from gradelake.workspace import output_path

log = logging.getLogger(__name__)

DATA_COLUMNS = P.ATTRIBUTES + (P.SUBJECT,)
TRIMMED = P.TEXT_ATTRIBUTES + (P.SUBJECT,)
FEATURES = ("G_avg", "passed", "study_load", "alc_heavy", "age_bin")
# Attributes that may account for the final grade.
FACTORS = tuple(c for c in P.ATTRIBUTES if c not in P.GRADES)
# Digits that a double holds exactly, whatever they are.
PLAIN_DIGITS = 15
AUDIT_STEPS = ("bad_grades", "bad_age", "null_age", "negative_absences")


def _measure(name: str, data_type: DataType) -> Column:
    """The column as a whole number, parsed once as the element of an array.

    Repeated wherever its value is used, the parsing of all measures makes methods
    that are too long for the JVM to compile. Expressions on arrays aren't compiled
    either, so text of a few digits, as nearly all of it is, is cast directly.
    """
    parsed = F.get(F.transform(F.array(parse_number(name, data_type)), lambda n: whole_number(n, name)), F.lit(0))
    if not isinstance(data_type, StringType):
        return parsed
    digits = (F.length(name) <= PLAIN_DIGITS) & (F.translate(name, "0123456789", "") == "")
    return F.when(digits, F.col(name).try_cast("long")).otherwise(parsed)


def marked_records(staged: DataFrame) -> DataFrame:
    """Distinct data rows, typed and trimmed, with their copy count and the
    cleaning step that removes each (null for rows that survive).

    The measures are typed in the deduplicating aggregation's result, that is
    once per distinct row after the shuffle rather than once per input row
    before it. The removal mark also depends on the copy count, which keeps
    a later filter on it above the aggregation, where it reads plain columns.
    """
    types = {f.name: f.dataType for f in staged.schema.fields}
    typed = {c: _measure(c, types[c]) for c in P.MEASURES}
    distinct = staged.groupBy(*DATA_COLUMNS).agg(
        F.count(F.lit(1)).alias(COPIES),
        *[expr.alias(f"__t_{c}") for c, expr in typed.items()],
    )
    out = distinct.select(
        *[F.col(f"__t_{c}").alias(c) if c in P.MEASURES else F.col(c) for c in DATA_COLUMNS],
        COPIES,
    )
    trimmed = trim_strings(out, TRIMMED)
    removed = F.when(
        F.col(COPIES) > 0,
        F.when(~all_in_range_or_null(P.GRADES, P.GRADE_MIN, P.GRADE_MAX), F.lit("bad_grades"))
        .when(F.col("age").isNull(), F.lit("null_age"))
        .when(~F.col("age").between(P.CLEAN_AGE_MIN, P.CLEAN_AGE_MAX), F.lit("bad_age"))
        .when(~non_negative_or_null("absences"), F.lit("negative_absences")),
    )
    return trimmed.withColumn(REMOVED_BY, removed)


def with_features(df: DataFrame) -> DataFrame:
    """Add G_avg, passed, study_load, alc_heavy and age_bin.

    ``study_load`` and ``age_bin`` are ordered categories: their levels are
    kept in the column metadata.
    """
    return df.select(
        "*",
        row_mean(P.GRADES, 2).alias("G_avg"),
        threshold_flag(P.FINAL_GRADE, P.PASS_MARK).alias("passed"),
        ordinal_category(F.col("studytime").cast("long"), "study_load", P.STUDY_LEVELS),
        any_threshold_flag(P.ALCOHOL_COLUMNS, P.HEAVY_ALCOHOL).alias("alc_heavy"),
        ordinal_category(bucketize("age", P.AGE_BAND_EDGES, P.AGE_BAND_LABELS), "age_bin", P.AGE_BAND_LABELS),
    )


def clean_frame(staged: DataFrame) -> DataFrame:
    """The clean rows with their five features (lazy)."""
    kept = marked_records(staged).where(F.col(REMOVED_BY).isNull())
    return with_features(kept.select(*DATA_COLUMNS))


def audit_counts(marked: DataFrame) -> list:
    """Aggregate expressions of the cleaning audit over marked rows."""
    return [
        F.sum(COPIES).cast("long").alias("rows_in"),
        F.sum(F.col(COPIES) - 1).cast("long").alias("duplicates"),
        *[F.count_if(F.col(REMOVED_BY) == s).cast("long").alias(s) for s in AUDIT_STEPS],
        F.count_if(F.col(REMOVED_BY).isNull()).cast("long").alias("rows_out"),
    ]


AUDIT_COLUMNS = ("rows_in", "duplicates", "bad_grades", "bad_age", "null_age", "negative_absences", "rows_out")


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering cleaning, removed at each step, and surviving."""
    marked = marked_records(staged_records(spark, tables_dir))
    return marked.agg(*audit_counts(marked)).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in AUDIT_COLUMNS]
    )


def clean_and_enrich(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean table and its audit row; return the clean table.

    The audit counts are observed while the clean table is written, so the
    records are deduplicated once for both.
    """
    root = (out_dir or output_path(spark, tables_dir, "clean")).rstrip("/")
    marked = marked_records(staged_records(spark, tables_dir))
    obs = Observation("cleaning_audit")
    observed = marked.observe(obs, *audit_counts(marked))
    clean = with_features(observed.where(F.col(REMOVED_BY).isNull()).select(*DATA_COLUMNS))
    clean.write.mode("overwrite").parquet(f"{root}/records")
    counts = {c: int(obs.get.get(c) or 0) for c in AUDIT_COLUMNS}
    spark.createDataFrame([tuple(counts[c] for c in AUDIT_COLUMNS)], ", ".join(f"{c} bigint" for c in AUDIT_COLUMNS)).write.mode(
        "overwrite"
    ).parquet(f"{root}/audit")
    log.info("cleaning audit: %s", counts)
    return spark.read.parquet(f"{root}/records")


def clean_rows(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """The clean rows: read from a clean table written by ``clean_and_enrich``
    when ``clean_dir`` names one, otherwise computed from the staged records."""
    if clean_dir:
        return spark.read.parquet(f"{clean_dir.rstrip('/')}/records")
    return clean_frame(staged_records(spark, tables_dir))


def pass_rate_by_subject(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Per subject: mean grades, mean pass flag and pass rate in percent."""
    clean = clean_rows(spark, tables_dir, clean_dir)
    means = ["G1", "G2", "G3", "G_avg", "passed"]
    return clean.groupBy(P.SUBJECT).agg(
        *[round_half_even(F.avg(c), 2).alias(c) for c in means],
        round_half_even(F.avg("passed") * 100.0, 1).alias("pass_rate_pct"),
    )


def pass_rate_by_school_subject(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Pass rate and mean final grade per school and subject."""
    clean = clean_rows(spark, tables_dir, clean_dir)
    return clean.groupBy("school", P.SUBJECT).agg(
        F.count(F.lit(1)).alias("students"),
        round_half_even(F.avg(P.FINAL_GRADE), 2).alias("mean_g3"),
        round_half_even(F.avg("passed") * 100.0, 1).alias("pass_rate_pct"),
    )


def outcomes_by_feature(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Final-grade mean and pass rate per subject for each level of the
    derived features age band, study load and heavy alcohol use.

    The three features are unpivoted into ``(feature, level)`` rows and
    aggregated together in one pass.
    """
    clean = clean_rows(spark, tables_dir, clean_dir)
    features = ["age_bin", "study_load", "alc_heavy"]
    long = clean.select(
        P.SUBJECT, P.FINAL_GRADE, "passed", *[F.col(f).cast("string").alias(f) for f in features]
    ).unpivot([P.SUBJECT, P.FINAL_GRADE, "passed"], features, "feature", "level")
    return long.groupBy("feature", "level", P.SUBJECT).agg(
        F.count(F.lit(1)).alias("students"),
        round_half_even(F.avg(P.FINAL_GRADE), 2).alias("mean_g3"),
        round_half_even(F.avg("passed") * 100.0, 1).alias("pass_rate_pct"),
    )


def grade_factors(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Per subject and attribute, the share of the final grade's variation that lies between the attribute's levels.

    Rows without the attribute or the final grade don't count; they are left out of
    the sums, as a filter would parse every staged row's grade once more. Grades are
    summed per level before the shuffle; all later steps see one row per level.
    ``explained`` is null where all final grades are the same.
    """
    clean = clean_rows(spark, tables_dir, clean_dir)
    grade = F.col(P.FINAL_GRADE).cast("double").alias("grade")
    long = clean.select(P.SUBJECT, grade, *[F.col(c).cast("string").alias(c) for c in FACTORS]).unpivot(
        [P.SUBJECT, "grade"], list(FACTORS), "attribute", "level"
    )
    levels = long.where(F.col("level").isNotNull()).groupBy(P.SUBJECT, "attribute", "level").agg(
        F.count("grade").alias("n"), F.sum("grade").alias("total"), (F.var_pop("grade") * F.count("grade")).alias("within"),
    ).where("n > 0")
    whole = Window.partitionBy(P.SUBJECT, "attribute")
    mean = F.sum("total").over(whole) / F.sum("n").over(whole)
    between = levels.withColumn("between", F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2))
    return between.groupBy(P.SUBJECT, "attribute").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("levels"),
        F.try_divide(F.sum("between"), F.sum("between") + F.sum("within")).alias("explained"),
    )


# SQL statement (DuckDB dialect) of the cleaning steps: distinct data rows with their
# copies, measures typed, text trimmed, and the step that removes each row.
def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '{OUTER_WHITESPACE_SQL}', '', 'g')"


def _int_sql(c: str) -> str:
    text = _trim_sql(c)
    return (
        f"CAST(CASE WHEN regexp_full_match({text}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN TRY_CAST({text} AS DOUBLE) END AS BIGINT)"
    )


_DATA = ", ".join(DATA_COLUMNS)
_MARKED_SQL = f"""WITH d AS (SELECT {_DATA}, count(*) AS copies FROM grade_records GROUP BY ALL),
t AS (SELECT * REPLACE ({', '.join(f'{_int_sql(c)} AS {c}' for c in P.MEASURES)},
                        {', '.join(f'{_trim_sql(c)} AS {c}' for c in TRIMMED)}) FROM d),
marked AS (SELECT *, CASE
    WHEN NOT (coalesce(G1 BETWEEN 0 AND 20, true) AND coalesce(G2 BETWEEN 0 AND 20, true)
              AND coalesce(G3 BETWEEN 0 AND 20, true)) THEN 'bad_grades'
    WHEN age IS NULL THEN 'null_age'
    WHEN NOT (age BETWEEN 15 AND 22) THEN 'bad_age'
    WHEN NOT coalesce(absences >= 0, true) THEN 'negative_absences' END AS removed_by FROM t),
clean AS (
  SELECT {_DATA},
    round_even(((coalesce(G1, 0) + coalesce(G2, 0) + coalesce(G3, 0))::DOUBLE
      / nullif((G1 IS NOT NULL)::INT + (G2 IS NOT NULL)::INT + (G3 IS NOT NULL)::INT, 0)) * 100, 0) / 100 AS G_avg,
    CAST(G3 >= 10 AS INTEGER) AS passed,
    studytime AS study_load,
    CAST(coalesce(Dalc >= 3, false) OR coalesce(Walc >= 3, false) AS INTEGER) AS alc_heavy,
    CASE WHEN age BETWEEN 14 AND 16 THEN '15-16' WHEN age > 16 AND age <= 18 THEN '17-18'
         WHEN age > 18 AND age <= 22 THEN '19-22' END AS age_bin
  FROM marked WHERE removed_by IS NULL)"""

CLEAN_AND_ENRICH_SQL = f"{_MARKED_SQL}\nSELECT * FROM clean"

CLEANING_AUDIT_SQL = f"""{_MARKED_SQL}
SELECT CAST(sum(copies) AS BIGINT) AS rows_in, CAST(sum(copies - 1) AS BIGINT) AS duplicates,
  count(*) FILTER (WHERE removed_by = 'bad_grades') AS bad_grades,
  count(*) FILTER (WHERE removed_by = 'bad_age') AS bad_age,
  count(*) FILTER (WHERE removed_by = 'null_age') AS null_age,
  count(*) FILTER (WHERE removed_by = 'negative_absences') AS negative_absences,
  count(*) FILTER (WHERE removed_by IS NULL) AS rows_out
FROM marked"""


def _even_sql(expr: str, places: int) -> str:
    return f"round_even(({expr}) * {10 ** places}, 0) / {10 ** places}"


PASS_RATE_BY_SUBJECT_SQL = f"""{_MARKED_SQL}
SELECT subject, {', '.join(f'{_even_sql(f"avg({c})", 2)} AS {c}' for c in ('G1', 'G2', 'G3', 'G_avg', 'passed'))},
       {_even_sql('avg(passed) * 100.0', 1)} AS pass_rate_pct
FROM clean GROUP BY subject"""

PASS_RATE_BY_SCHOOL_SUBJECT_SQL = f"""{_MARKED_SQL}
SELECT school, subject, count(*) AS students, {_even_sql('avg(G3)', 2)} AS mean_g3,
       {_even_sql('avg(passed) * 100.0', 1)} AS pass_rate_pct
FROM clean GROUP BY school, subject"""

OUTCOMES_BY_FEATURE_SQL = _MARKED_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS level, subject, count(*) AS students, "
    f"{_even_sql('avg(G3)', 2)} AS mean_g3, {_even_sql('avg(passed) * 100.0', 1)} AS pass_rate_pct "
    f"FROM clean GROUP BY {f}, subject"
    for f in ("age_bin", "study_load", "alc_heavy")
)

_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT subject, '{c}' AS attribute, CAST({c} AS VARCHAR) AS level, CAST(G3 AS DOUBLE) AS grade FROM clean" for c in FACTORS
)
GRADE_FACTORS_SQL = f"""{_MARKED_SQL}, rated AS (SELECT * FROM ({_LEVELS_SQL}) WHERE level IS NOT NULL AND grade IS NOT NULL),
means AS (SELECT *, avg(grade) OVER (PARTITION BY subject, attribute) AS mean,
  avg(grade) OVER (PARTITION BY subject, attribute, level) AS level_mean FROM rated)
SELECT subject, attribute, count(*) AS records, count(DISTINCT level) AS levels,
  sum((level_mean - mean) ** 2) / nullif(sum((grade - mean) ** 2), 0) AS explained
FROM means GROUP BY subject, attribute"""
