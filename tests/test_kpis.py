"""The KPI set: three tables from one aggregation, saved under their run."""

from gradelake.plans import kpis
from tests.helpers import assert_same, duck


def test_kpi_set_tables_match_reference_sql(spark, small, scratch):
    listing = {r["table"]: r for r in kpis.kpi_set(spark, small, run_ts="20260101_000000", out_dir=scratch).collect()}
    con = duck(small)
    for name, sql in [
        ("school_subject_grade_stats", kpis.SCHOOL_SUBJECT_GRADE_STATS_SQL),
        ("grade_correlations", kpis.GRADE_CORRELATIONS_SQL),
        ("grade_percentiles_with_count", kpis.GRADE_PERCENTILES_WITH_COUNT_SQL),
    ]:
        saved = spark.read.parquet(listing[name]["location"])
        assert saved.count() == listing[name]["rows"]
        assert_same(saved, con, sql)


def test_kpi_set_keeps_earlier_runs(spark, small, scratch):
    kpis.kpi_set(spark, small, run_ts="20260101_000000", out_dir=scratch)
    kpis.kpi_set(spark, small, run_ts="20260102_000000", out_dir=scratch)
    runs = spark.read.parquet(f"{scratch}/grade_correlations").select("run_ts").distinct().count()
    assert runs == 2


def test_kpi_scan_reads_records_once(spark, small):
    from gradelake.plans.records import gold_records

    plan = kpis.kpi_groups(gold_records(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
