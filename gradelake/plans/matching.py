"""Cross-subject matching: students enrolled in both Math and Portuguese."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.operators.joins import materialize, work_scope
from gradelake.operators.matching import matched_side
from gradelake.plans.records import TYPED_RECORDS_SQL, gold_records
from gradelake.workspace import output_path

MATH, PORTUGUESE = P.SUBJECTS


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    gold = gold_records(spark, tables_dir)
    return (
        gold.where(F.col(P.SUBJECT) == MATH),
        gold.where(F.col(P.SUBJECT) == PORTUGUESE),
    )


def match_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count Math-Portuguese record pairs equal on the thirteen match keys.

    Pairs are counted from per-key row counts on each side (a key held by
    ``m`` Math rows and ``p`` Portuguese rows gives ``m * p`` pairs), so a
    key shared by many records never expands into its pairs. The counts of
    both sides come from one aggregate, written once. The matched records of
    both sides are written, keyed, for review.
    """
    math, por = _sides(spark, tables_dir)
    keys = list(P.MATCH_KEYS)
    root = (out_dir or output_path(spark, tables_dir, "matching")).rstrip("/")
    with work_scope(spark):
        both = gold_records(spark, tables_dir).groupBy(*keys).agg(
            F.count_if(F.col(P.SUBJECT) == MATH).alias("math_rows"),
            F.count_if(F.col(P.SUBJECT) == PORTUGUESE).alias("portuguese_rows"),
        )
        counts = materialize(both.where("math_rows > 0 or portuguese_rows > 0")).frame
        shared = counts.where("math_rows > 0 and portuguese_rows > 0")
        # Each side is its own write with one join, so adaptive execution can
        # split a hot key's partition; the two folders form one table by ``side``.
        for side, records, partners in (("x", math, "portuguese_rows"), ("y", por, "math_rows")):
            others = shared.select(*keys, F.col(partners).alias("rows"))
            matched_side(records, others, keys, f"_{side}").write.mode("overwrite").parquet(f"{root}/matched/side={side}")
        got = counts.agg(
            F.sum(F.col("math_rows") * F.col("portuguese_rows")).alias("matched_pairs"),
            F.sum("math_rows").alias("math_rows"),
            F.sum("portuguese_rows").alias("portuguese_rows"),
        ).first()
    return spark.createDataFrame(
        [tuple(int(got[c] or 0) for c in ("matched_pairs", "math_rows", "portuguese_rows"))],
        "matched_pairs bigint, math_rows bigint, portuguese_rows bigint",
    )


# SQL statement (DuckDB dialect): pairs from per-key counts, keys equal null to null.
_KEYS = ", ".join(P.MATCH_KEYS)
MATCH_SOURCES_SQL = f"""WITH gold AS ({TYPED_RECORDS_SQL}),
l AS (SELECT {_KEYS}, count(*) AS n FROM gold WHERE subject = 'Math' GROUP BY ALL),
r AS (SELECT {_KEYS}, count(*) AS n FROM gold WHERE subject = 'Portuguese' GROUP BY ALL)
SELECT CAST(coalesce((SELECT sum(l.n * r.n) FROM l JOIN r ON {' AND '.join(f'l.{k} IS NOT DISTINCT FROM r.{k}' for k in P.MATCH_KEYS)}), 0) AS BIGINT) AS matched_pairs,
       CAST(coalesce((SELECT sum(n) FROM l), 0) AS BIGINT) AS math_rows,
       CAST(coalesce((SELECT sum(n) FROM r), 0) AS BIGINT) AS portuguese_rows"""
