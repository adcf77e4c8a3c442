"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from gradelake.operators.joins import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``least``, the smallest v of each u.

    The minima are partially aggregated and written first, so a node with very
    many neighbours only meets a join that adaptive execution can split.
    """
    least = materialize(edges.groupBy("u").agg(F.min("v").alias("least"))).frame
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns u and v, integers).

    ``component`` is the smallest node that can be reached. Alternates the
    large-star and small-star steps, which halve distances to the smallest node,
    until the edges no longer change. Loops (u = v) keep their node; an empty
    table gives an empty table.
    """
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    now, before = edges.where("u <> v"), None
    while True:
        both = now.select("u", "v").union(now.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v"))
        down = materialize(large.where("u <> v").distinct()).frame
        small = _with_least(down).select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
        seen = Observation()
        now = materialize(
            small.select("e.u", "e.v").where("u <> v").distinct().observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("mark"))
        ).frame
        after = seen.get
        if after == before:
            break
        before = after
    return nodes.join(now.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
