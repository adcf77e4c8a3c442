"""Patterns of failing records against all intersections of them."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from gradelake.plans.failures import UNCHECKED, WORD, _holding, failure_patterns
from gradelake.plans.records import staged_records


def items(row):
    return frozenset(c if row[c] is None else f"{c}={row[c]}" for c in UNCHECKED)


def written(spark, df, folder):
    df.write.parquet(f"{folder}/grade_records.parquet")
    return folder


def test_patterns_equal_all_intersections(spark, small, scratch):
    some = staged_records(spark, small).orderBy("source_file", "line_no", "loaded_at").limit(60)
    records = [r.asDict() for r in some.collect()]
    # Made up for the test: nine records fail for an impossible age, the others pass.
    for i, r in enumerate(records):
        r |= {"school": "GP", "subject": "Math", "age": "99" if i < 9 else "16", "absences": "0", "G1": "10", "G2": "10", "G3": "10"}
        r |= {"Mjob": None} if i % 4 == 0 else {}
    failing, passing = [items(r) for r in records[:9]], [items(r) for r in records[9:]]
    expected = {}
    for n in range(2, 10):  # 0.2 of nine records are two
        for rows in combinations(failing, n):
            if shared := frozenset.intersection(*rows):
                expected[tuple(sorted(shared))] = (sum(shared <= r for r in failing), sum(shared <= r for r in passing))
    tables = written(spark, spark.createDataFrame([tuple(r.values()) for r in records], some.schema), scratch)
    found = failure_patterns(spark, tables).collect()
    assert len(found) == len(expected)
    assert {tuple(r["pattern"]): (r["failed_rows"], r["passed_rows"]) for r in found} == expected
    assert all(r["failed_share"] == r["failed_rows"] / 9 and r["passed_share"] == r["passed_rows"] / 51 for r in found)


def test_no_failing_records_no_patterns(spark, small, scratch):
    assert failure_patterns(spark, written(spark, staged_records(spark, small).where(F.lit(False)), scratch)).count() == 0


def test_records_of_many_patterns_are_counted_by_bits(spark):
    rng = np.random.default_rng(1)
    flags, records = rng.random((300, 70)) < 0.8, rng.integers(1, 1000, 300)
    patterns = rng.random((40, 70)) < 0.05
    patterns[:, 0] |= ~patterns.any(axis=1)
    words = [[sum(1 << i for i, f in enumerate(row[at : at + WORD].tolist()) if f) for at in (0, WORD)] for row in flags]
    rows = spark.createDataFrame(list(zip(words, records.tolist(), strict=True)), "held array<long>, records long")
    assert _holding(rows, patterns).tolist() == [int(records[flags[:, p].all(axis=1)].sum()) for p in patterns]
