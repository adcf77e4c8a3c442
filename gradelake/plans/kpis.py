"""KPI tables over the typed student records.

Each query is one aggregation over a pruned scan; the KPI tables of the
reporting cadence are saved under a run timestamp, keeping earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.functions.numbers import round_half_up
from gradelake.functions.stats import exact_percentiles, pearson
from gradelake.operators import aggregates as A
from gradelake.operators.joins import materialize, work_scope
from gradelake.plans.records import TYPED_RECORDS_SQL, gold_records
from gradelake.sinks import read_run, write_run_snapshot
from gradelake.workspace import output_path, run_stamp

KEYS = ("school", P.SUBJECT)


def _save(
    spark: SparkSession, tables_dir: str, df: DataFrame, name: str, run_ts: str | None, out_dir: str | None
) -> DataFrame:
    run_ts = run_ts or run_stamp()
    path = out_dir or output_path(spark, tables_dir, "kpi", name)
    write_run_snapshot(df, path, run_ts)
    return read_run(spark, path, run_ts)


def school_subject_grade_stats_frame(gold: DataFrame) -> DataFrame:
    """Mean final grade, rows and sample deviation per school and subject."""
    return A.group_stats(gold, KEYS, P.FINAL_GRADE)


CORRELATED = (("G1", "G3"), ("G2", "G3"), ("G1", "G2"))


def grade_correlations_frame(gold: DataFrame) -> DataFrame:
    """Pearson correlations between the three period grades."""
    return A.correlations(gold, list(CORRELATED))


def grade_percentiles_with_count_frame(gold: DataFrame) -> DataFrame:
    """Exact p10, p50, p90 of the final grade per subject, with row counts."""
    return A.percentiles(gold, [P.SUBJECT], P.FINAL_GRADE, P.KPI_PERCENTILES, count_name="n")


def school_subject_grade_stats(
    spark: SparkSession, tables_dir: str, run_ts: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """First KPI table, saved under ``run_ts``."""
    df = school_subject_grade_stats_frame(gold_records(spark, tables_dir))
    return _save(spark, tables_dir, df, "school_subject_grade_stats", run_ts, out_dir)


def grade_correlations(
    spark: SparkSession, tables_dir: str, run_ts: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Second KPI table, saved under ``run_ts``."""
    df = grade_correlations_frame(gold_records(spark, tables_dir))
    return _save(spark, tables_dir, df, "grade_correlations", run_ts, out_dir)


def grade_percentiles_with_count(
    spark: SparkSession, tables_dir: str, run_ts: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Third KPI table, saved under ``run_ts``."""
    df = grade_percentiles_with_count_frame(gold_records(spark, tables_dir))
    return _save(spark, tables_dir, df, "grade_percentiles_with_count", run_ts, out_dir)


def kpi_groups(gold: DataFrame) -> DataFrame:
    """One aggregation with grouping sets holding all three KPI tables.

    School-subject statistics, per-subject percentiles and the overall
    correlations share one scan and one shuffle; ``__set`` tells the groups
    apart (one bit per grouping column, school first: 0 = school and
    subject, 2 = subject, 3 = overall).
    """
    sub = P.SUBJECT
    return (
        gold.select("school", sub, "G1", "G2", "G3")
        .groupingSets([["school", sub], [sub], []], "school", sub)
        .agg(
            F.grouping_id().alias("__set"),
            round_half_up(F.avg("G3"), 2).alias("avg_final"),
            F.count(F.lit(1)).alias("n"),
            round_half_up(F.stddev_samp("G3"), 2).alias("stddev_final"),
            exact_percentiles("G3", P.KPI_PERCENTILES).alias("__p"),
            *[pearson(a, b).alias(f"corr_{a.lower()}_{b.lower()}") for a, b in CORRELATED],
        )
    )


def kpi_tables(groups: DataFrame) -> dict[str, DataFrame]:
    """The three KPI tables cut from ``kpi_groups``."""
    sub = P.SUBJECT
    return {
        "school_subject_grade_stats": groups.where(F.col("__set") == 0).select(
            "school", sub, "avg_final", F.col("n").alias("total_students"), "stddev_final"
        ),
        "grade_correlations": groups.where(F.col("__set") == 3).select(
            *[f"corr_{a.lower()}_{b.lower()}" for a, b in CORRELATED]
        ),
        "grade_percentiles_with_count": groups.where(F.col("__set") == 2).select(
            sub,
            *[F.col("__p")[i].alias(A.percentile_name(q)) for i, q in enumerate(P.KPI_PERCENTILES)],
            "n",
        ),
    }


def kpi_set(
    spark: SparkSession, tables_dir: str, run_ts: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Compute and save the three KPI tables under one run timestamp.

    The records are aggregated once; the grouped result (one row per group)
    is written to the shared folder and each KPI table is cut from it.
    Returns one row per saved table: its name, the run, its location and rows.
    """
    run_ts = run_ts or run_stamp()
    root = (out_dir or output_path(spark, tables_dir, "kpi")).rstrip("/")
    listing = []
    with work_scope(spark):
        groups = materialize(kpi_groups(gold_records(spark, tables_dir))).frame
        for name, df in kpi_tables(groups).items():
            folder = write_run_snapshot(df, f"{root}/{name}", run_ts)
            listing.append((name, run_ts, folder, spark.read.parquet(folder).count()))
    return spark.createDataFrame(listing, "table string, run_ts string, location string, rows bigint")


def school_grade_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact final-grade percentile bands per school and subject, with sizes."""
    return A.percentiles(gold_records(spark, tables_dir), KEYS, P.FINAL_GRADE, P.REPORT_PERCENTILES, count_name="n")


def school_grade_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """G1-G3 correlation per school and subject, with usable pairs."""
    return A.correlations(
        gold_records(spark, tables_dir), [("G1", "G3")], keys=KEYS, with_pairs=True
    )


def school_subject_mean_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School by subject matrix of mean final grade (the report's bar chart).

    One aggregation per school with a conditional mean per subject, so the
    matrix takes a single shuffle.
    """
    gold = gold_records(spark, tables_dir).where(F.col(P.SUBJECT).isin(*P.SUBJECTS))
    return A.conditional_means(gold, "school", P.SUBJECT, P.FINAL_GRADE, P.SUBJECTS)


def grade_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of the final grade per subject."""
    gold = gold_records(spark, tables_dir).where(F.col(P.SUBJECT).isNotNull())
    return A.box_stats(gold, P.SUBJECT, P.FINAL_GRADE)


def grade_box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose final grade lies beyond their subject's whiskers."""
    gold = gold_records(spark, tables_dir).where(F.col(P.SUBJECT).isNotNull())
    stats = A.box_stats(gold, P.SUBJECT, P.FINAL_GRADE)
    rows = gold.select("source_file", "line_no", "loaded_at", "school", P.SUBJECT, P.FINAL_GRADE)
    return A.box_outliers(rows, stats, P.SUBJECT, P.FINAL_GRADE)


def profile_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and age range of the records."""
    return A.extent(gold_records(spark, tables_dir), "age")


def profile_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each stored value of subject, school and sex."""
    return A.value_counts(gold_records(spark, tables_dir), [P.SUBJECT, "school", "sex"])


def grade_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each period grade."""
    return A.describe(gold_records(spark, tables_dir), list(P.GRADES), name="grade")


# SQL statements (DuckDB dialect, over views named after the tables) of the queries
# above, used by the tests as an independent statement of their results.
_GOLD = f"WITH gold AS ({TYPED_RECORDS_SQL})"


def _corr_sql(x: str, y: str) -> str:
    sxx, syy, sxy = (f"regr_{k}({y}, {x})" for k in ("sxx", "syy", "sxy"))
    return f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END"


SCHOOL_SUBJECT_GRADE_STATS_SQL = f"""{_GOLD}
SELECT school, subject, round(avg(G3) * 100) / 100 AS avg_final, count(*) AS total_students,
       round(stddev_samp(G3) * 100) / 100 AS stddev_final
FROM gold GROUP BY school, subject"""

GRADE_CORRELATIONS_SQL = f"""{_GOLD}
SELECT {_corr_sql('G1', 'G3')} AS corr_g1_g3, {_corr_sql('G2', 'G3')} AS corr_g2_g3,
       {_corr_sql('G1', 'G2')} AS corr_g1_g2
FROM gold"""

GRADE_PERCENTILES_WITH_COUNT_SQL = f"""{_GOLD}
SELECT subject, quantile_cont(G3, 0.1) AS p10, quantile_cont(G3, 0.5) AS p50,
       quantile_cont(G3, 0.9) AS p90, count(*) AS n
FROM gold GROUP BY subject"""

SCHOOL_GRADE_PERCENTILES_SQL = f"""{_GOLD}
SELECT school, subject, quantile_cont(G3, 0.1) AS p10, quantile_cont(G3, 0.25) AS p25,
       quantile_cont(G3, 0.5) AS p50, quantile_cont(G3, 0.75) AS p75, quantile_cont(G3, 0.9) AS p90,
       count(*) AS n
FROM gold GROUP BY school, subject"""

SCHOOL_GRADE_CORRELATIONS_SQL = f"""{_GOLD}
SELECT school, subject, CAST(regr_count(G3, G1) AS BIGINT) AS pairs, {_corr_sql('G1', 'G3')} AS corr_g1_g3
FROM gold GROUP BY school, subject"""

SCHOOL_SUBJECT_MEAN_MATRIX_SQL = f"""{_GOLD}
SELECT school,
       round(avg(G3) FILTER (WHERE subject = 'Math') * 100) / 100 AS "Math",
       round(avg(G3) FILTER (WHERE subject = 'Portuguese') * 100) / 100 AS "Portuguese"
FROM gold WHERE subject IN ('Math', 'Portuguese') GROUP BY school"""

_BOX = f"""{_GOLD},
v AS (SELECT * FROM gold WHERE subject IS NOT NULL AND G3 IS NOT NULL),
q AS (SELECT subject, quantile_cont(G3, 0.25) AS q1, quantile_cont(G3, 0.5) AS median,
             quantile_cont(G3, 0.75) AS q3, count(*) AS n FROM v GROUP BY subject),
box AS (
  SELECT q.subject, q1, median, q3,
         least(min(v.G3) FILTER (WHERE v.G3 >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
         greatest(max(v.G3) FILTER (WHERE v.G3 <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high, n
  FROM q JOIN v ON v.subject = q.subject GROUP BY q.subject, q1, median, q3, n)"""

GRADE_BOX_STATS_SQL = f"{_BOX}\nSELECT subject, q1, median, q3, whisker_low, whisker_high, n FROM box"

GRADE_BOX_OUTLIERS_SQL = f"""{_BOX}
SELECT v.source_file, v.line_no, v.loaded_at, v.school, v.subject, v.G3
FROM v JOIN box ON v.subject = box.subject
WHERE v.G3 < box.whisker_low OR v.G3 > box.whisker_high"""

PROFILE_EXTENT_SQL = f"""{_GOLD}
SELECT count(*) AS rows, min(age) AS age_min, max(age) AS age_max FROM gold"""

PROFILE_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM grade_records "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("subject", "school", "sex")
)

GRADE_DESCRIBE_SQL = _GOLD + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grade, count({g}) AS count, avg({g}) AS mean, stddev_samp({g}) AS std, "
    f"min({g}) AS min, quantile_cont({g}, 0.25) AS p25, quantile_cont({g}, 0.5) AS p50, "
    f"quantile_cont({g}, 0.75) AS p75, max({g}) AS max FROM gold"
    for g in P.GRADES
)
