"""Generic sources and sinks: CSV scans, SQL over views, run snapshots, ledger."""

import os
from gradelake.sinks import append_run_ledger, latest_run, read_ledger, read_run, write_csv, write_run_snapshot
from gradelake.sources.tables import scan_csv, scan_parquet, sql_over_view, with_source_path


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_csv_with_schema_and_null_tokens(spark, scratch):
    write_text(f"{scratch}/a.csv", 'school;G3;note\nGP;"15";NA\n MS ;NaN;x\n')
    df = scan_csv(spark, f"{scratch}/a.csv", "school string, G3 string, note string", ";", ("", "NA", "NaN", "null"))
    assert [tuple(r) for r in df.collect()] == [("GP", "15", None), (" MS ", None, "x")]


def test_csv_round_trip_keeps_spaces_and_nulls(spark, scratch):
    src = spark.createDataFrame([(" a ", None, 'say "hi"'), ("b\t", "", "x;y")], "a string, b string, c string")
    path = write_csv(src, f"{scratch}/out")
    back = scan_csv(spark, path, "a string, b string, c string")
    assert sorted(tuple(r) for r in back.collect()) == sorted([(" a ", None, 'say "hi"'), ("b\t", None, "x;y")])


def test_sql_over_view_and_file_names(spark, small):
    df = with_source_path(scan_parquet(spark, f"{small}/dq_runs.parquet"))
    out = sql_over_view(spark, df, "ledger", "SELECT count(*) AS n, max(filename) AS f FROM ledger").first()
    assert out["n"] == 48 and out["f"].endswith("dq_runs.parquet")


def test_run_snapshots_keep_earlier_runs_and_replace_same_run(spark, scratch):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    write_run_snapshot(a, f"{scratch}/t", "20260101_000000")
    write_run_snapshot(a, f"{scratch}/t", "20260102_000000")
    write_run_snapshot(b, f"{scratch}/t", "20260102_000000")
    assert read_run(spark, f"{scratch}/t", "20260101_000000").count() == 1
    assert read_run(spark, f"{scratch}/t", "20260102_000000").count() == 2
    newest = latest_run(spark.read.parquet(f"{scratch}/t"))
    assert {r["run_ts"] for r in newest.collect()} == {"20260102_000000"}


def test_ledger_merges_old_rows_without_new_column(spark, scratch):
    old = spark.createDataFrame([("20250101_000000", "PASS")], "run_ts string, status string")
    append_run_ledger(spark, f"{scratch}/ledger", old)
    new = spark.createDataFrame([("20260101_000000", "FAIL", True)], "run_ts string, status string, uniqueness_enabled boolean")
    ledger = append_run_ledger(spark, f"{scratch}/ledger", new)
    got = {r["run_ts"]: r["uniqueness_enabled"] for r in read_ledger(spark, f"{scratch}/ledger").collect()}
    assert got == {"20250101_000000": None, "20260101_000000": True}
    assert ledger.count() == 2
