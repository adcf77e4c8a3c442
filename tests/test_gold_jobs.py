"""Consolidated gold folders, day summaries, predictions and links, on small hand-made records."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.plans import clean, drift, prediction, records


def _rounded(frame):
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in frame.collect())


def test_predictions_come_close_and_never_see_the_grade(spark, medium, scratch):
    table = spark.read.parquet(f"{medium}/grade_records.parquet")
    later = F.col("loaded_at") >= F.lit("2026-10-01").cast("timestamp_ntz")
    table.withColumn("G3", F.when(later, F.lit("1")).otherwise(F.col("G3"))).write.parquet(f"{scratch}/grade_records.parquet")
    prediction.predict_final_grades(spark, medium).write.parquet(f"{scratch}/found")
    found, other = spark.read.parquet(f"{scratch}/found"), prediction.predict_final_grades(spark, scratch)
    assert found.count() == table.where(later).count() and found.where("predicted_g3 is null or predicted_g3 not between 0 and 20 or at_risk <> (predicted_g3 < 10)").isEmpty()
    assert found.agg(F.sum("predicted_g3")).first()[0] == pytest.approx(other.agg(F.sum("predicted_g3")).first()[0], rel=1e-9)
    error, variance = duckdb.sql(f"""SELECT avg((predicted_g3 - g) ** 2), var_pop(g) FROM (SELECT DISTINCT * FROM '{scratch}/found/*.parquet')
        JOIN (SELECT source_file, line_no, loaded_at, try_cast(G3 AS DOUBLE) AS g FROM '{medium}/grade_records.parquet') USING (source_file, line_no, loaded_at)
        WHERE g BETWEEN 0 AND 20""").fetchall()[0]
    assert error <= variance / 2


def test_nothing_to_learn_from(spark, small):
    found = prediction.predict_final_grades(spark, small, dt.datetime(2000, 1, 1))
    assert {r.predicted_g3 for r in found.select("predicted_g3").distinct().collect()} == {10.0}


def test_files_with_moved_grades_drift(spark):
    rows = [(f"f{i}", "Math", float((7 * i + j) % 20 + (9 if i == 3 else 0)) if i != 5 else None) for i in range(8) for j in range(200)]
    found = {r.source_file: r for r in drift.distribution_distances(spark.createDataFrame(rows, "source_file string, subject string, G3 double"), "source_file", ["subject"], ["G3"]).collect()}
    assert found["f3"].distance > 0.4 and found["f2"].distance < 0.1 and found["f5"].distance is None and found["f5"].file_values == 0


def test_very_large_grades_are_out_of_range(spark, small):
    staged = spark.read.parquet(f"{small}/grade_records.parquet").limit(1).withColumns({c: F.lit("10") for c in P.GRADES} | {"age": F.lit("17"), "absences": F.lit("1e30")})
    marks = {g: clean.marked_records(staged.withColumn("G3", F.lit(g))).first()[clean.REMOVED_BY] for g in ("10", "1e30", "-1e30", "1e999")}
    assert marks == {"10": None, "1e30": "bad_grades", "-1e30": "bad_grades", "1e999": "bad_grades"}
    with pytest.raises(Exception, match="not whole"):
        clean.marked_records(staged.withColumn("G3", F.lit("12.5"))).collect()
