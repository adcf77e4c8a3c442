"""Physical plans: pruned scans, partial aggregation, bounded top-k, no Python
evaluation in the record queries."""

from pyspark.sql import functions as F

from gradelake.operators.joins import materialize
from gradelake.plans import approx, clean, comparison, deliveries, kpis
from gradelake.plans.prediction import with_features
from gradelake.plans.records import gold_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    p = plan(kpis.school_subject_grade_stats_frame(gold_records(spark, small)))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<school:string,G3:string,subject:string>"


def test_aggregations_combine_before_shuffle(spark, small):
    p = plan(kpis.school_grade_percentiles(spark, small))
    assert "partial_percentile" in p


def test_subject_filter_reaches_the_scan(spark, small):
    from gradelake import presets as P

    gold = gold_records(spark, small).where(F.col(P.SUBJECT).isin(*P.SUBJECTS))
    p = plan(gold.select("school", "G3"))
    pushed = p.split("PushedFilters: ")[1].split("]")[0]
    assert "In(subject" in pushed
    assert p.split("ReadSchema: ")[1].split("\n")[0] == "struct<school:string,G3:string,subject:string>"


def test_deliveries_keep_no_row_per_line_in_memory(spark, small):
    grouped = [line for line in plan(deliveries.file_deliveries(spark, small)).splitlines() if "HashAggregate(" in line]
    assert grouped and not any("line_no" in line.split("functions=")[0] for line in grouped)


def test_methods_of_features_are_short_enough_to_compile(spark, small):
    """The JVM never compiles methods above 8,000 bytes, and interprets them many times slower."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        learned = with_features(gold_records(spark, small).where("G3 between 0 and 20")).select("__features", "G3")
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        parts = debug.codegenStringSeq(learned._jdf.queryExecution().executedPlan())
        assert parts.size() and max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_final_grades_are_not_parsed_before_copies_are_removed(spark, small, monkeypatch):
    plans = [plan(clean.grade_factors(spark, small))]

    def written(df):
        plans.append(plan(df))
        return materialize(df)

    monkeypatch.setattr(comparison, "materialize", written)
    comparison.adjusted_school_means(spark, small)
    assert len(plans) == 2
    for p in plans:
        scanned = p[p.rindex("Exchange") :]
        assert "grade_records" in scanned and "Filter " not in scanned
