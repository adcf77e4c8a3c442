"""Cases that once lost data without an error."""

import os

from pyspark.sql import functions as F
from gradelake.functions.numbers import parse_number, strip_outer_whitespace
from gradelake.plans.deliveries import redelivered_rows
from gradelake.sinks import read_run, write_run_snapshot
from gradelake.streaming.jobs import stream_intake_by_day


def test_no_break_spaces_are_stripped(spark):
    row = spark.createDataFrame([("\xa017", "\xa0QZ ")], "n string, t string")
    assert tuple(row.select(parse_number("n"), strip_outer_whitespace("t")).first()) == (17.0, "QZ")


def test_rerun_without_rows_replaces_its_run_only(spark, scratch):
    rows = spark.range(3)
    write_run_snapshot(rows, scratch, "20260101_000000")
    write_run_snapshot(rows, scratch, "20260102_000000")
    write_run_snapshot(rows.where("id < 0"), scratch, "20260102_000000")
    assert [read_run(spark, scratch, r).count() for r in ("20260101_000000", "20260102_000000")] == [3, 0]


def test_stream_reads_a_table_of_part_files(spark, small, scratch):
    whole = spark.read.parquet(f"{small}/grade_records.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/grade_records.parquet")
    count = F.sum("rows")
    assert stream_intake_by_day(spark, scratch).agg(count).first() == stream_intake_by_day(spark, small).agg(count).first() == (whole.count(),)


def test_redelivered_lines_by_hand(spark, scratch):
    """Made-up loads of two lines: one delivered three times, its last load written twice."""
    at = "timestamp'2026-01-0{} 12:00:00'".format
    loads = [(1, 1), (1, 2), (1, 4), (1, 4), (2, 3)]
    rows = " union all ".join(f"select 'f' source_file, {line}L line_no, {at(day)} loaded_at" for line, day in loads)
    spark.sql(rows).write.parquet(f"{scratch}/grade_records.parquet")
    found = redelivered_rows(spark, scratch).select("line_no", "delay_hours").collect()
    assert sorted(tuple(r) for r in found) == [(1, 24.0), (1, 72.0), (1, 72.0)]
