"""The staged student records and their typed (gold) form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelake.functions.numbers import OUTER_WHITESPACE_SQL
from gradelake import presets as P
from gradelake.operators.coercion import coerce_numeric
from gradelake.sources.tables import read_table

STAGED_TABLE = "grade_records"


def staged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged records as landed: text measures, untrimmed text, repeats kept."""
    return read_table(spark, tables_dir, STAGED_TABLE)


def typed(df: DataFrame) -> DataFrame:
    """Grades, age and absences parsed to doubles; every other column unchanged."""
    return coerce_numeric(df, P.MEASURES)


def gold_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staged records. A projection over the scan, so columns a query
    does not use are never read."""
    return typed(staged_records(spark, tables_dir))


def _number_sql(column: str) -> str:
    text = f"regexp_replace({column}, '{OUTER_WHITESPACE_SQL}', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN TRY_CAST({text} AS DOUBLE) END"
    )


# SQL statement (DuckDB dialect) of the typed records: grades, age and absences parsed
# from text in decimal notation; every other column unchanged.
TYPED_RECORDS_SQL = (
    "SELECT * REPLACE ("
    + ", ".join(f"{_number_sql(c)} AS {c}" for c in P.MEASURES)
    + ") FROM grade_records"
)

# SQL statement of publish_gold: the typed records themselves.
PUBLISH_GOLD_SQL = TYPED_RECORDS_SQL
