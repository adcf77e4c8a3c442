"""A gold table that holds each file line once, kept current from the stream of staged records.

The table is divided into buckets. A batch rewrites only the buckets that it
touches, as a new version beside the old one, and then records which version of
each bucket counts. A job that stops in between leaves the former state, and the
batch is merged again after the restart; merging it twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators.ranking import top_k_per_group
from gradelake.plans.gold import MERGE_REDELIVERIES_SQL
from gradelake.plans.records import STAGED_TABLE, typed
from gradelake.streaming.jobs import _run, _stream_key, staged_source, staged_stream
from gradelake.workspace import default_path, path_exists, table_path

#: Buckets of the table. Choose it for a new table so that one task can sort a bucket.
BUCKETS = 64
#: Neighbouring lines of a file that share a bucket, so that a small file touches one and a huge one many.
LINES_TOGETHER = 100_000
STATE = "batch_id bigint, bucket int, version bigint, buckets int"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("source_file", F.floor(F.col("line_no") / LINES_TOGETHER)), F.lit(buckets)).cast("int")


class UpsertedTable:
    """The stored table under ``root``: versions of its buckets, and which of them count."""

    def __init__(self, spark: SparkSession, root: str, schema, buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.buckets = spark, root.rstrip("/"), schema, buckets

    def _versions(self, before: int | None = None) -> dict[int, int]:
        """The version that counts of each bucket, after the last batch or the last one ``before`` a batch."""
        if not path_exists(self.spark, f"{self.root}/state"):
            return {}
        rows = self.spark.read.schema(STATE).option("recursiveFileLookup", "true").parquet(f"{self.root}/state").collect()
        rows = [r for r in rows if before is None or r["batch_id"] < before]
        if any(r["buckets"] != self.buckets for r in rows):
            raise ValueError(f"{self.root} has {rows[0]['buckets']} buckets, not {self.buckets}")
        last = max((r["batch_id"] for r in rows), default=None)
        return {r["bucket"]: r["version"] for r in rows if r["batch_id"] == last}

    def _read(self, versions: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/data/version={version}/__bucket={bucket}" for bucket, version in versions.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Put the newest version of each line of ``batch`` and the table into the table."""
        touched = [r[0] for r in batch.select(_bucket(self.buckets)).distinct().collect()]
        before = self._versions(before=batch_id)
        stored = self._read({b: v for b, v in before.items() if b in touched})
        both = stored.unionByName(batch.select(*stored.columns)).withColumn("__bucket", _bucket(self.buckets)).repartition("__bucket")
        newest = top_k_per_group(both, ["__bucket", "source_file", "line_no"], [F.col("loaded_at").desc()], 1, rank="__version")
        newest.drop("__version").write.mode("overwrite").partitionBy("__bucket").parquet(f"{self.root}/data/version={batch_id}")
        state = [(batch_id, b, v, self.buckets) for b, v in (before | dict.fromkeys(touched, batch_id)).items()]
        # Two places in turn: while one is written, the other holds the state before.
        self.spark.createDataFrame(state, STATE).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/state/{batch_id % 2}")

    def read(self) -> DataFrame:
        return self._read(self._versions())


def stream_gold_upsert_job(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge the staged records that are new since the last run into the table; return it.

    A line that is delivered again replaces its earlier version, by nulls too. A
    version older than the stored one changes nothing, however late it comes, and
    lines that a later delivery lacks stay. ``table_dir`` holds the progress as
    well. Replaced versions of buckets stay in ``data`` for readers that still use
    them; remove them by age.
    """
    stream = typed(staged_stream(spark, source_dir, glob, max_files_per_trigger))
    root = table_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        UpsertedTable(batch.sparkSession, root, stream.schema, buckets).merge(batch, batch_id)

    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint"))
    return UpsertedTable(spark, root, stream.schema, buckets).read()


def stream_gold_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a gold table with each file line once current from the staged-record files of ``tables_dir``."""
    source, glob = staged_source(spark, tables_dir)
    root = default_path(spark, "streams", "gold_upsert", _stream_key(table_path(tables_dir, STAGED_TABLE)))
    return stream_gold_upsert_job(spark, source, root, glob)


# SQL statement (DuckDB dialect) of the table once the whole stream is merged.
STREAM_GOLD_UPSERT_SQL = MERGE_REDELIVERIES_SQL
