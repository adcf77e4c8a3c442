"""Structural checks of saved daily reports, and what changed between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.operators.aggregates import percentile_name
from gradelake.operators.assertions import (
    assert_corr_bounds,
    assert_covers_values,
    assert_group_means,
    assert_monotonic,
    assert_rank_bounds,
    assert_sections,
    check_table,
)
from gradelake.operators.stacking import extract_section
from gradelake.sinks import latest_run
from gradelake.sources.tables import read_table

SAVED_REPORTS = "report_runs"
MEANS, OVERALL, BY_SUBJECT, BANDS, TOP = P.REPORT_SECTIONS


def report_checks() -> dict[str, Column]:
    """The six report assertions, by name."""
    return {
        "sections": assert_sections(P.REPORT_SECTIONS),
        "avg": assert_group_means(MEANS, "n", "avg_g3"),
        "subjects": assert_covers_values(MEANS, P.SUBJECT, P.SUBJECTS),
        "corr": assert_corr_bounds(OVERALL, "corr_g1_g3_overall", BY_SUBJECT, P.SUBJECT, "corr_g1_g3"),
        "percentiles": assert_monotonic(BANDS, P.SUBJECT, [percentile_name(q) for q in P.REPORT_PERCENTILES]),
        "ranks": assert_rank_bounds(TOP, "rk", 1, P.REPORT_TOP_K),
    }


def validate_report_frame(report: DataFrame) -> DataFrame:
    """One row per check of one report, plus ``all``: (check, passed)."""
    checks = report_checks()
    wide = check_table(report, checks)
    names = list(checks) + ["all_ok"]
    return wide.unpivot([], names, "check", "passed").select(
        F.when(F.col("check") == "all_ok", F.lit("all")).otherwise(F.col("check")).alias("check"),
        F.coalesce(F.col("passed"), F.lit(False)).alias("passed"),
    )


def validate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the newest saved daily report."""
    return validate_report_frame(latest_run(read_table(spark, tables_dir, SAVED_REPORTS)))


def validate_all_report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every saved daily report run in one grouped aggregation."""
    checks = report_checks()
    out = check_table(read_table(spark, tables_dir, SAVED_REPORTS), checks, keys=["run_ts"])
    return out.select(
        "run_ts",
        *[F.col(n).alias(f"{n}_ok") for n in checks],
        "all_ok",
    )


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school's mean final grade and record count per saved report and subject, with the change since the last one.

    The last one is the newest earlier run that has this school and subject. Of
    several rows for them in one run, the one with the most records counts, then
    the highest mean.
    """
    group = ["school", P.SUBJECT]
    means = extract_section(read_table(spark, tables_dir, SAVED_REPORTS), MEANS, ["run_ts", *group, "avg_g3", "n"])
    runs = means.groupBy("run_ts", *group).agg(F.max(F.struct("n", "avg_g3")).alias("row")).select("run_ts", *group, "row.avg_g3", "row.n")
    earlier = Window.partitionBy(*group).orderBy("run_ts")
    return runs.select(
        "*",
        F.lag("run_ts").over(earlier).alias("previous_run_ts"),
        (F.col("avg_g3") - F.lag("avg_g3").over(earlier)).alias("avg_g3_change"),
        (F.col("n") - F.lag("n").over(earlier)).alias("n_change"),
    )


def latest_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the newest saved daily report, repeats kept."""
    return latest_run(read_table(spark, tables_dir, SAVED_REPORTS))


# SQL statement (DuckDB dialect) of the report checks, one row per saved run.
_RUN_CHECKS_SQL = """
SELECT run_ts,
  count(*) FILTER (WHERE section = 'avg_g3_by_school_subject') > 0
  AND count(*) FILTER (WHERE section = 'corr_overall') > 0
  AND count(*) FILTER (WHERE section = 'corr_by_subject') > 0
  AND count(*) FILTER (WHERE section = 'percentiles_g3') > 0
  AND count(*) FILTER (WHERE section = 'top10_g3_by_subject') > 0 AS sections_ok,
  count(*) FILTER (WHERE section = 'avg_g3_by_school_subject') > 0
  AND count(*) FILTER (WHERE section = 'avg_g3_by_school_subject'
                       AND NOT coalesce(n > 0 AND avg_g3 IS NOT NULL, false)) = 0 AS avg_ok,
  count(*) FILTER (WHERE section = 'avg_g3_by_school_subject' AND subject = 'Math') > 0
  AND count(*) FILTER (WHERE section = 'avg_g3_by_school_subject' AND subject = 'Portuguese') > 0 AS subjects_ok,
  count(*) FILTER (WHERE section = 'corr_overall') = 1
  AND count(*) FILTER (WHERE section = 'corr_overall'
                       AND NOT coalesce(corr_g1_g3_overall BETWEEN -1 AND 1, false)) = 0
  AND count(*) FILTER (WHERE section = 'corr_by_subject' AND subject IS NOT NULL AND corr_g1_g3 IS NOT NULL) >= 2
  AND count(*) FILTER (WHERE section = 'corr_by_subject' AND subject IS NOT NULL AND corr_g1_g3 IS NOT NULL
                       AND NOT (corr_g1_g3 BETWEEN -1 AND 1)) = 0 AS corr_ok,
  count(*) FILTER (WHERE section = 'percentiles_g3' AND subject IS NOT NULL AND p10 IS NOT NULL
                   AND p25 IS NOT NULL AND p50 IS NOT NULL AND p75 IS NOT NULL AND p90 IS NOT NULL) >= 2
  AND count(*) FILTER (WHERE section = 'percentiles_g3' AND subject IS NOT NULL AND p10 IS NOT NULL
                       AND p25 IS NOT NULL AND p50 IS NOT NULL AND p75 IS NOT NULL AND p90 IS NOT NULL
                       AND NOT (p10 <= p25 AND p25 <= p50 AND p50 <= p75 AND p75 <= p90)) = 0 AS percentiles_ok,
  count(*) FILTER (WHERE section = 'top10_g3_by_subject') > 0
  AND count(*) FILTER (WHERE section = 'top10_g3_by_subject'
                       AND NOT coalesce(rk BETWEEN 1 AND 10, false)) = 0 AS ranks_ok
FROM {source} GROUP BY run_ts"""

VALIDATE_ALL_REPORT_RUNS_SQL = f"""WITH c AS ({_RUN_CHECKS_SQL.format(source='report_runs')})
SELECT *, sections_ok AND avg_ok AND subjects_ok AND corr_ok AND percentiles_ok AND ranks_ok AS all_ok FROM c"""

LATEST_REPORT_RUN_SQL = """SELECT * FROM report_runs WHERE run_ts = (SELECT max(run_ts) FROM report_runs)"""

VALIDATE_REPORT_SQL = f"""WITH latest AS ({LATEST_REPORT_RUN_SQL}),
c AS ({_RUN_CHECKS_SQL.format(source='latest')})
SELECT 'sections' AS "check", sections_ok AS passed FROM c
UNION ALL SELECT 'avg', avg_ok FROM c
UNION ALL SELECT 'subjects', subjects_ok FROM c
UNION ALL SELECT 'corr', corr_ok FROM c
UNION ALL SELECT 'percentiles', percentiles_ok FROM c
UNION ALL SELECT 'ranks', ranks_ok FROM c
UNION ALL SELECT 'all', sections_ok AND avg_ok AND subjects_ok AND corr_ok AND percentiles_ok AND ranks_ok FROM c"""

REPORT_CHANGES_SQL = """WITH runs AS (
  SELECT run_ts, school, subject, avg_g3, n FROM report_runs WHERE section = 'avg_g3_by_school_subject'
  QUALIFY row_number() OVER (PARTITION BY run_ts, school, subject ORDER BY n DESC NULLS LAST, avg_g3 DESC NULLS LAST) = 1)
SELECT *, lag(run_ts) OVER w AS previous_run_ts, avg_g3 - lag(avg_g3) OVER w AS avg_g3_change, n - lag(n) OVER w AS n_change
FROM runs WINDOW w AS (PARTITION BY school, subject ORDER BY run_ts)"""
