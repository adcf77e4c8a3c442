"""Joins of a large table with a small, size-checked one.

A side meant to be small is first written as a table in the shared folder
while its rows are counted. Later steps read that table, so the side is
computed once and its lineage is cut. Spark broadcasts the side if its files are
within ``spark.sql.autoBroadcastJoinThreshold``. As repetitive rows can take a
hundred times as much memory as their files, a side of many rows is never
broadcast but shuffled, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

import contextlib
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


#: Rows up to which a side of a join may be sent whole to every task.
BROADCAST_ROWS = 10_000


def _delete(spark, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


@dataclass(frozen=True)
class Materialized:
    """A table written once to the shared folder, with its row count."""

    frame: DataFrame
    rows: int
    path: str

    @property
    def side(self) -> DataFrame:
        """The table as one side of a join with a table at least as large: merged if it has many rows."""
        return self.frame.hint("merge") if self.rows > BROADCAST_ROWS else self.frame

    def discard(self) -> None:
        """Delete the table, once nothing reads it any more."""
        _delete(self.frame.sparkSession, self.path)


_scopes = threading.local()


@contextlib.contextmanager
def work_scope(spark):
    """Delete, on leaving, the work tables ``materialize`` wrote inside.

    Use it only around steps whose results no longer read those tables,
    such as jobs that return what they wrote to their own outputs.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    made: list[str] = []
    stack.append(made)
    try:
        yield
    finally:
        stack.pop()
        for path in made:
            _delete(spark, path)


def materialize(df: DataFrame) -> Materialized:
    """Write ``df`` to a new folder under the session's shared folder, count
    its rows during the write, and return the table read back."""
    from gradelake.workspace import fresh_path

    spark = df.sparkSession
    path = fresh_path(spark, "work")
    for made in getattr(_scopes, "stack", None) or []:
        made.append(path)
    obs = Observation("materialize")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(obs.get.get("rows") or 0)
    return Materialized(spark.read.schema(df.schema).parquet(path), rows, path)


def join_small(
    big: DataFrame,
    small: DataFrame | Materialized,
    on: list[str],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is written first unless it is already. Keys match null to
    null when ``null_safe``.
    """
    side = small if isinstance(small, Materialized) else materialize(small)
    right = side.side
    if not null_safe:
        return big.join(right, on=on, how=how)
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in on],
        *[c for c in right.columns if c not in on],
    )
    cond = None
    for c in on:
        term = big[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return big.join(renamed, on=cond, how=how).drop(*[f"__r_{c}" for c in on])
