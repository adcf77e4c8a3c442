"""Cross-subject matching against a brute-force pair count."""

import os

from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.plans import matching
from gradelake.plans.records import gold_records


def test_pair_count_matches_brute_force(spark, small, scratch):
    got = matching.match_sources(spark, small, out_dir=scratch).first()
    gold = gold_records(spark, small).select(*P.MATCH_KEYS, "subject").toPandas()
    keys = list(P.MATCH_KEYS)
    as_text = gold[keys].astype(object).where(gold[keys].notna(), "<null>").astype(str)
    math = as_text[gold.subject == "Math"]
    por = as_text[gold.subject == "Portuguese"]
    pairs = math.groupby(keys).size().rename("m").reset_index().merge(
        por.groupby(keys).size().rename("p").reset_index(), on=keys
    )
    assert got["matched_pairs"] == int((pairs.m * pairs.p).sum())
    assert (got["math_rows"], got["portuguese_rows"]) == (len(math), len(por))
    matched = spark.read.parquet(os.path.join(scratch, "matched"))
    sides = {r["side"]: r["count"] for r in matched.groupBy("side").count().collect()}
    assert sides.get("x", 0) == int(pairs.m.sum()) and sides.get("y", 0) == int(pairs.p.sum())


def test_null_keys_match_and_repeats_multiply(spark, scratch):
    out = matching.match_sources(spark, with_shared_keys(spark, scratch), out_dir=f"{scratch}/out").first()
    assert (out["matched_pairs"], out["math_rows"], out["portuguese_rows"]) == (4, 3, 3)


def with_shared_keys(spark, folder):
    """Three records a subject; two of each have the same keys, one of them null."""
    rows = [(s, k, j) for s in P.SUBJECTS for k, j in (("a", None), ("a", None), (s, "x"))]
    given = spark.createDataFrame(rows, f"subject string, {P.MATCH_KEYS[0]} string, {P.MATCH_KEYS[1]} string")
    rest = {c: F.lit(None).cast("string") for c in P.ATTRIBUTES if c not in given.columns}
    given.withColumns(rest).write.parquet(f"{folder}/grade_records.parquet")
    return folder
