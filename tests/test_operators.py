"""Small operators: matrix of means, ordering, distinct values, unions."""

from pyspark.sql import functions as F

from gradelake.operators.aggregates import conditional_means, distinct_values
from gradelake.operators.coercion import coerce_numeric, union_sources


def test_matrix_of_means_has_a_column_for_every_level(spark):
    long = spark.createDataFrame([("GP", "Math", 1.0), ("GP", "Math", 2.0), ("GP", "Portuguese", 2.0), ("MS", "Math", 3.0)], "s string, subj string, v double")
    wide = {r["s"]: (r["Math"], r["Portuguese"]) for r in conditional_means(long, "s", "subj", "v", ["Math", "Portuguese"]).collect()}
    assert wide == {"GP": (1.5, 2.0), "MS": (3.0, None)}


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([("x", "15")], "school string, age string")
    b = spark.createDataFrame([("1e1", "y", "Math")], "age string, school string, subject string")
    out = coerce_numeric(union_sources([a.withColumn("source", F.lit("a")), b]), ["age", "G3"])
    got = sorted((r["school"], r["age"], r["source"], r["subject"]) for r in out.collect())
    assert got == [("x", 15.0, "a", None), ("y", 10.0, None, "Math")]


def test_distinct_values(spark):
    df = spark.createDataFrame([("Math",), ("Math",), (None,), ("Portuguese",)], "subject string")
    assert sorted(r[0] for r in distinct_values(df, "subject").collect() if r[0]) == ["Math", "Portuguese"]
    assert distinct_values(df, "subject").where(F.col("subject").isNull()).count() == 1
