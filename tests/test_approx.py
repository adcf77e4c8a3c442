"""Sketch-based queries stay within their stated error."""

import pandas as pd

from gradelake.plans import approx
from gradelake.plans.records import gold_records


def test_distinct_students_within_error(spark, medium):
    est = {r["school"]: (r["rows"], r["distinct_keys"]) for r in approx.approx_distinct_students(spark, medium).collect()}
    keys = ["school", "sex", "age", "subject", "G1", "G2", "G3", "absences"]
    pdf = gold_records(spark, medium).select(*keys).toPandas()
    exact = pdf.drop_duplicates().groupby("school", dropna=False).size()
    rows = pdf.groupby("school", dropna=False).size()
    within = 0
    for school, n in exact.items():
        got_rows, got = est[None if pd.isna(school) else school]
        assert got_rows == rows[school]
        assert got <= got_rows
        within += abs(got - n) <= 0.1 * n
    assert within >= 0.95 * len(exact)


def test_grade_percentiles_rank_error(spark, medium):
    out = approx.approx_grade_percentiles(spark, medium).collect()
    pdf = gold_records(spark, medium).select("school", "subject", "G3").toPandas()
    groups = {k: g["G3"].dropna().to_numpy() for k, g in pdf.groupby(["school", "subject"], dropna=False)}
    for r in out[:300]:
        key = (r["school"] if r["school"] is not None else float("nan"), r["subject"] if r["subject"] is not None else float("nan"))
        values = next(v for k, v in groups.items() if all((a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(k, key)))
        m = len(values)
        for q, col in ((0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = r[col]
            assert (values <= v).sum() >= (q - 0.01) * m
            assert (values >= v).sum() >= (1 - q - 0.01) * m
        assert r["p10"] <= r["p25"] <= r["p50"] <= r["p75"] <= r["p90"]
