"""Cleaning steps and derived features on hand-written rows."""


import pytest
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.operators.cleaning import any_threshold_flag, bucketize, row_mean, threshold_flag
from gradelake.plans import clean
from gradelake.plans.clean import AUDIT_COLUMNS, DATA_COLUMNS, audit_counts, clean_frame, marked_records


def staged(spark, rows):
    """Staged rows with every attribute; ``rows`` gives overrides per row."""
    base = {c: None for c in P.ATTRIBUTES}
    base.update(school="GP", sex="F", age="16", G1="10", G2="11", G3="12", absences="2", studytime=2, Dalc=1, Walc=1)
    full = []
    for i, over in enumerate(rows):
        r = dict(base, **over)
        full.append(tuple([f"f{i}.csv", i + 1] + [r[c] for c in P.ATTRIBUTES] + [r.get("subject", "Math")]))
    types = {c: ("bigint" if c in P.INTEGER_ATTRIBUTES else "string") for c in P.ATTRIBUTES}
    schema = ", ".join(["source_file string", "line_no bigint"] + [f"{c} {types[c]}" for c in P.ATTRIBUTES] + ["subject string"])
    return spark.createDataFrame(full, schema)


def test_rows_differing_by_a_tab_survive_dedup_then_trim_equal(spark):
    df = staged(spark, [{"school": "GP"}, {"school": "GP\t"}, {"school": "GP"}])
    out = clean_frame(df).collect()
    assert [r["school"] for r in out] == ["GP", "GP"]


def test_filters_keep_null_grades_and_absences_but_drop_null_age(spark):
    rows = [
        {"G1": "-1"}, {"G2": "21"}, {"G3": "0"}, {"G3": "20"}, {"G3": None},
        {"age": "14"}, {"age": "15"}, {"age": "22"}, {"age": "23"}, {"age": None},
        {"absences": "-1"}, {"absences": "0"}, {"absences": None},
    ]
    df = staged(spark, [dict(r, famrel=i) for i, r in enumerate(rows)])
    kept = {r["famrel"] for r in clean_frame(df).collect()}
    assert kept == {2, 3, 4, 6, 7, 11, 12}
    marked = marked_records(df)
    audit = marked.agg(*audit_counts(marked)).first().asDict()
    assert audit == {
        "rows_in": 13, "duplicates": 0, "bad_grades": 2, "bad_age": 2,
        "null_age": 1, "negative_absences": 1, "rows_out": 7,
    }
    assert audit["rows_in"] - sum(audit[c] for c in AUDIT_COLUMNS[1:6]) == audit["rows_out"]


def test_features(spark):
    df = spark.createDataFrame(
        [(10, None, 13, 2, 3, 1, 16), (None, None, None, 4, None, None, 13), (9, 9, 9, 1, 1, 2, 17), (9, 9, 10, 1, 1, 1, 23)],
        "G1 int, G2 int, G3 int, studytime int, Dalc int, Walc int, age int",
    )
    out = df.select(
        row_mean(["G1", "G2", "G3"]).alias("avg"),
        threshold_flag("G3", 10).alias("passed"),
        any_threshold_flag(["Dalc", "Walc"], 3).alias("heavy"),
        bucketize("age", P.AGE_BAND_EDGES, P.AGE_BAND_LABELS).alias("band"),
    ).collect()
    assert [r["avg"] for r in out] == [11.5, None, 9.0, 9.33]
    assert [r["passed"] for r in out] == [1, None, 0, 1]
    assert [r["heavy"] for r in out] == [1, 0, 0, 0]
    assert [r["band"] for r in out] == ["15-16", None, "17-18", None]




def test_age_band_edges(spark):
    ages = [13, 14, 16, 17, 18, 19, 22, 23]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(bucketize("age", P.AGE_BAND_EDGES, P.AGE_BAND_LABELS)).collect()]
    assert got == [None, "15-16", "15-16", "17-18", "17-18", "19-22", "19-22", None]


def test_clean_table_columns(spark, small):
    from gradelake.plans.records import staged_records

    cols = clean_frame(staged_records(spark, small)).columns
    assert cols == list(P.ATTRIBUTES) + ["subject", "G_avg", "passed", "study_load", "alc_heavy", "age_bin"]



def test_ordered_categories_keep_their_levels(spark, small):
    from gradelake.plans.records import staged_records

    schema = clean_frame(staged_records(spark, small)).schema
    assert schema["age_bin"].metadata == {"ordered": True, "levels": ["15-16", "17-18", "19-22"]}
    assert schema["study_load"].metadata["levels"] == [1, 2, 3, 4]


def test_outcomes_from_a_written_clean_table(spark, small, scratch):
    from gradelake.plans.clean import clean_and_enrich, pass_rate_by_subject
    from tests.helpers import sorted_rows

    clean_and_enrich(spark, small, out_dir=scratch)
    from_table = pass_rate_by_subject(spark, small, clean_dir=scratch).collect()
    computed = pass_rate_by_subject(spark, small).collect()
    assert sorted_rows(from_table) == sorted_rows(computed)
    audit = spark.read.parquet(f"{scratch}/audit").first()
    assert audit["rows_out"] == spark.read.parquet(f"{scratch}/records").count()


def test_generated_methods_are_short_enough_to_compile(spark):
    """The JVM never compiles methods above 8,000 bytes, and interprets them many times slower."""
    staged = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in DATA_COLUMNS])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = clean_frame(staged)._jdf.queryExecution().executedPlan()
        parts = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$").codegenStringSeq(plan)
        assert parts.size() and max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_measures_of_plain_digits_are_cast_without_the_full_parser(spark, monkeypatch):
    """The parser takes most of the cleaning's time, and few values need it."""
    monkeypatch.setattr(clean, "parse_number", lambda *_: F.raise_error(F.lit("parsed in full")).cast("double"))
    assert marked_records(staged(spark, [{"absences": "007"}])).select("age", "G3", "absences").first() == (16, 12, 7)
    with pytest.raises(Exception, match="parsed in full"):
        marked_records(staged(spark, [{"absences": " 7"}])).collect()


def test_measures_in_other_notations_keep_their_values(spark):
    values = {"0": 0, "999999999999999": 999999999999999, "9007199254740993": 9007199254740992, "9" * 30: (1 << 63) - 1024,
              "": None, " 7\t": 7, "7\0": None, "+7": 7, "7.0": 7, "1e1": 10, "\u0667": None, "x": None}
    found = marked_records(staged(spark, [{"absences": v, "guardian": str(i)} for i, v in enumerate(values)]))
    assert {int(r.guardian): r.absences for r in found.collect()} == dict(enumerate(values.values()))
