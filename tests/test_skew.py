"""A key holding a third of all rows: first-of-key work spreads evenly over
tasks instead of landing in one, and the result is exact."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from gradelake.operators import joins


@contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed(spark, n=30_000):
    # Made-up rows: key "hot" holds a third of them, the rest are spread out.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string"))).alias("k"),
        F.col("id").alias("pos"),
        F.lit("x" * 50).alias("payload"),
    )


def test_matched_records_split_a_hot_key(spark):
    from gradelake.operators.matching import matched_side

    left = skewed(spark).select("k", F.col("pos").alias("a"))
    right = skewed(spark, 9_000).select("k", F.col("pos").alias("b"))
    with settings(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        got, plans = {}, []
        for side, (df, other) in {"x": (left, right), "y": (right, left)}.items():
            out = matched_side(df, other.groupBy("k").agg(F.count("*").alias("rows")), ["k"], f"_{side}")
            rows = out.collect()
            got[side] = (len(rows), sum(r["partners"] for r in rows))
            plans.append(out._jdf.queryExecution().executedPlan().toString())

    def key(i):
        return "hot" if i % 3 == 0 else f"k{i % 5000}"

    lk = [key(i) for i in range(30_000)]
    rk = [key(i) for i in range(9_000)]
    lc = {k: lk.count(k) for k in set(lk)}
    rc = {k: rk.count(k) for k in set(rk)}
    pairs = sum(lc[k] * rc[k] for k in lc if k in rc)
    assert got["x"] == (sum(lc[k] for k in lc if k in rc), pairs)
    assert got["y"] == (sum(rc[k] for k in rc if k in lc), pairs)
    assert "skew=true" in plans[0]


def test_only_small_sides_are_sent_to_every_task(spark, monkeypatch):
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit("a long text that repeats").alias("text"))
    few, many = joins.materialize(rows.limit(5)), joins.materialize(rows)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    for side, expected in ((few, 5), (many, 200)):
        joined = joins.join_small(spark.range(1000).select(F.col("id").alias("k")), side, ["k"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == (side is few) and joined.count() == expected
