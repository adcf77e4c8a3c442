"""Best records per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.operators.ranking import descending, top_k_per_group
from gradelake.plans.records import TYPED_RECORDS_SQL, gold_records


def top_students_per_school_subject(spark: SparkSession, tables_dir: str, k: int = P.REPORT_TOP_K) -> DataFrame:
    """The ``k`` best records by G3, G2, G1 within each school and subject.

    Fully tied records are ordered by load order, so reruns agree.
    """
    gold = gold_records(spark, tables_dir).select(
        "school", P.SUBJECT, "G1", "G2", "G3", "source_file", "line_no", "sex", "age", "loaded_at"
    )
    ranked = top_k_per_group(
        gold,
        ["school", P.SUBJECT],
        descending("G3", "G2", "G1") + [F.col(c).asc() for c in P.LOAD_ORDER],
        k,
    )
    return ranked.select("school", P.SUBJECT, "rk", "G1", "G2", "G3", "source_file", "line_no", "sex", "age")


# SQL statement (DuckDB dialect) of the top-k query, with the same tie-break.
TOP_STUDENTS_PER_SCHOOL_SUBJECT_SQL = f"""WITH gold AS ({TYPED_RECORDS_SQL})
SELECT school, subject, rk, G1, G2, G3, source_file, line_no, sex, age FROM (
  SELECT *, row_number() OVER (
    PARTITION BY school, subject
    ORDER BY G3 DESC NULLS LAST, G2 DESC NULLS LAST, G1 DESC NULLS LAST, loaded_at, source_file, line_no
  ) AS rk FROM gold)
WHERE rk <= 10"""
