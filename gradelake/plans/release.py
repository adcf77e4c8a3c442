"""Student records prepared for open publication."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.functions.numbers import OUTER_WHITESPACE_SQL
from gradelake.operators.coercion import trim_strings
from gradelake.operators.joins import join_small, work_scope
from gradelake.plans.gold import MERGE_REDELIVERIES_SQL, newest_lines
from gradelake.sinks import write_parquet
from gradelake.workspace import output_path

log = logging.getLogger(__name__)

#: Fewest released records that share what could identify a student.
LEAST_RECORDS = 10
AGE_BANDS = {"15-16": (15, 16), "17-18": (17, 18), "19-22": (19, 22)}
IDENTIFYING = ["school", "sex", "age", "address"]
# Columns blanked one after the other in records that too few others equal.
BLANKED = ["age", "address", "school"]
RELEASED = ["school", "sex", "age", "age_band", "address", "blanked", P.SUBJECT, "absences", "G1", "G2", "G3"]


def blanked_columns(records: DataFrame, k: int) -> DataFrame:
    """How many of ``BLANKED`` each combination of identifying values must lose; those that stay too rare are left out.

    Records are counted per combination before anything else, so the later
    steps see one row for each, however many records share it.
    """
    band = F.lit(None).cast("string")
    for name, (low, high) in AGE_BANDS.items():
        band = F.when(F.col("age").between(low, high), name).otherwise(band)
    found = records.groupBy(*IDENTIFYING).agg(F.count(F.lit(1)).alias("n")).withColumns({"age_band": band, "blanked": F.lit(None).cast("int")})
    for step in range(len(BLANKED) + 1):
        shown = [c for c in [*IDENTIFYING, "age_band"] if c not in BLANKED[:step]]
        left = F.sum(F.when(F.col("blanked").isNull(), F.col("n"))).over(Window.partitionBy(*shown))
        found = found.withColumn("left", left).withColumn("blanked", F.coalesce("blanked", F.when(F.col("left") >= k, step)))
    return found.where("blanked is not null").select(*IDENTIFYING, "age_band", "blanked")


def anonymous_release(spark: SparkSession, tables_dir: str, k: int = LEAST_RECORDS, out_dir: str | None = None) -> DataFrame:
    """Overwrite a table of records in which school, sex, age and address never point to fewer than ``k``; return it.

    Each line counts once, in its newest version. Records that fewer than ``k``
    share lose their exact age (the band stays), then their address, then their
    school; those still too rare are withheld.
    """
    path = (out_dir or output_path(spark, tables_dir, "anonymous")).rstrip("/")
    with work_scope(spark):
        records = trim_strings(newest_lines(spark, tables_dir), [*P.TEXT_ATTRIBUTES, P.SUBJECT])
        open_records = join_small(records, blanked_columns(records, k), IDENTIFYING)
        shown = {c: F.when(F.col("blanked") <= i, F.col(c)) for i, c in enumerate(BLANKED)}
        released, info = write_parquet(open_records.withColumns(shown).select(*RELEASED), path)
    log.info("%d records released to %s", info["rows"], path)
    return released


def _step_sql(step: int) -> str:
    shown = ", ".join(c for c in [*IDENTIFYING, "age_band"] if c not in BLANKED[:step])
    return (
        f"s{step + 1} AS (SELECT * REPLACE (coalesce(blanked, CASE WHEN sum(CASE WHEN blanked IS NULL THEN 1 ELSE 0 END) "
        f"OVER (PARTITION BY {shown}) >= {LEAST_RECORDS} THEN {step} END) AS blanked) FROM s{step})"
    )


_TRIMMED_SQL = ", ".join(f"regexp_replace({c}, '{OUTER_WHITESPACE_SQL}', '', 'g') AS {c}" for c in ("school", "sex", "address", P.SUBJECT))
_BANDS_SQL = " ".join(f"WHEN age BETWEEN {low} AND {high} THEN '{name}'" for name, (low, high) in AGE_BANDS.items())
# SQL statement (DuckDB dialect) of the released records, row by row.
ANONYMOUS_RELEASE_SQL = f"""WITH s0 AS (
  SELECT * REPLACE ({_TRIMMED_SQL}), CASE {_BANDS_SQL} END AS age_band, CAST(NULL AS INTEGER) AS blanked FROM ({MERGE_REDELIVERIES_SQL})),
{', '.join(_step_sql(i) for i in range(len(BLANKED) + 1))}
SELECT CASE WHEN blanked < 3 THEN school END AS school, sex, CASE WHEN blanked < 1 THEN age END AS age, age_band,
  CASE WHEN blanked < 2 THEN address END AS address, blanked, subject, absences, G1, G2, G3
FROM s{len(BLANKED) + 1} WHERE blanked IS NOT NULL"""
