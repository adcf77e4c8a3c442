"""Streaming jobs over staged records arriving as Parquet files.

Each job reads a folder of staged-record files as a file stream and keeps a
result current with Structured Streaming. Progress lives in a checkpoint
folder: a stopped job started again with the same folders resumes after the
last committed batch, so every input row counts exactly once.

- ``stream_gold_ingest`` appends typed rows to the gold table through the
  Parquet file sink, which commits each batch atomically with its log.
- ``stream_quality_counts`` and ``stream_intake_by_day`` write each batch's
  partial counts to their own folder, keyed by batch id, from
  ``foreachBatch``. A batch replayed after a failure overwrites its own
  partials, so replays never double-count. The running result is the sum of
  the partials, a small aggregate; late rows simply add to their day.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.functions.times import utc_date
from gradelake.operators.quality import FAILED
from gradelake.plans.quality import quality_matrix
from gradelake.plans.records import STAGED_TABLE, TYPED_RECORDS_SQL, typed
from gradelake.workspace import default_path, is_folder, path_exists, table_path


def _stream_key(source_dir: str) -> str:
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]


def staged_source(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the staged table, which is one file or a folder of part files."""
    path = table_path(tables_dir, STAGED_TABLE)
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, path.rpartition("/")[2])


def staged_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Staged records of the Parquet files in ``source_dir`` as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a batch.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(writer):
    """Process every file present at start, in batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_gold_ingest_job(
    spark: SparkSession,
    source_dir: str,
    gold_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append typed staged records to the gold table, resuming from the checkpoint.

    Runs until the files present at start are processed, then returns the
    gold table.
    """
    stream = typed(staged_stream(spark, source_dir, glob, max_files_per_trigger))
    writer = (
        stream.writeStream.format("parquet")
        .option("path", gold_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    _run(writer)
    return spark.read.parquet(gold_dir)


def stream_gold_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a gold table current from the staged-record files of ``tables_dir``."""
    source, glob = staged_source(spark, tables_dir)
    root = default_path(spark, "streams", "gold_ingest", _stream_key(table_path(tables_dir, STAGED_TABLE)))
    return stream_gold_ingest_job(spark, source, f"{root}/gold", f"{root}/checkpoint", glob)


# Batches between compactions of the partial tables.
COMPACT_EVERY = 100


class PartialCounts:
    """Per-batch partial counts kept in a folder, summed on read.

    Batch ``b`` writes ``partials/batch_id=b`` (overwritten if the batch is
    replayed). Every ``compact_every`` batches the partials up to that batch
    are summed into ``compacted/upto=b``; a reader takes the newest
    compaction plus the later partials, so the number of files read stays
    bounded however long the stream runs.
    """

    def __init__(self, root: str, keys: list[str], sums: list[str], schema: str, compact_every: int = COMPACT_EVERY):
        self.root = root.rstrip("/")
        self.keys, self.sums, self.schema = keys, sums, schema
        self.compact_every = compact_every

    @property
    def partials(self) -> str:
        return f"{self.root}/partials"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    def sink(self, partial):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            partial(batch).write.mode("overwrite").parquet(f"{self.partials}/batch_id={batch_id}")
            if batch_id > 0 and batch_id % self.compact_every == 0:
                merged = self._merge(self._read(spark, upto=batch_id))
                merged.write.mode("overwrite").parquet(f"{self.compacted}/upto={batch_id}")

        return write_batch

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*[F.sum(c).cast("long").alias(c) for c in self.sums])

    def _read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        base, done = self._latest_compaction(spark, upto)
        if path_exists(spark, self.partials):
            parts = spark.read.parquet(self.partials).where(F.col("batch_id") > done)
            if upto is not None:
                parts = parts.where(F.col("batch_id") <= upto)
            parts = parts.select(*self.keys, *self.sums)
        else:
            parts = spark.createDataFrame([], self.schema)
        return parts if base is None else base.select(*self.keys, *self.sums).unionByName(parts)

    def _latest_compaction(self, spark: SparkSession, upto: int | None) -> tuple[DataFrame | None, int]:
        if not path_exists(spark, self.compacted):
            return None, -1
        marks = spark.read.parquet(self.compacted).select("upto").distinct()
        if upto is not None:
            marks = marks.where(F.col("upto") < upto)
        newest = marks.agg(F.max("upto")).first()[0]
        if newest is None:
            return None, -1
        return spark.read.parquet(f"{self.compacted}/upto={newest}"), int(newest)

    def totals(self, spark: SparkSession) -> DataFrame:
        """Every committed batch's counts, summed per key."""
        return self._merge(self._read(spark))


def quality_partials(batch: DataFrame) -> DataFrame:
    """Rows and rows failing the default rules per UTC load day and subject."""
    types = {f.name: f.dataType for f in batch.schema.fields}
    matrix = quality_matrix(typed(batch))
    return matrix.groupBy(
        utc_date(F.col("loaded_at"), types["loaded_at"]).alias("load_date"), P.SUBJECT
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(FAILED)).cast("long").alias("failed_rows"),
    )


def stream_quality_counts_job(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Update quality counts per load day and subject from the stream."""
    state = state_dir.rstrip("/")
    stream = staged_stream(spark, source_dir, glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_quality_state(state, compact_every).sink(quality_partials)).option(
        "checkpointLocation", f"{state}/checkpoint"
    )
    _run(writer)
    return quality_counts(spark, state)


def _quality_state(state_dir: str, compact_every: int = COMPACT_EVERY) -> PartialCounts:
    return PartialCounts(
        state_dir, ["load_date", P.SUBJECT], ["rows", "failed_rows"],
        "load_date date, subject string, rows bigint, failed_rows bigint", compact_every,
    )


def quality_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The running quality counts: the sum of every committed batch's partials."""
    return _quality_state(state_dir).totals(spark)


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running quality counts over the staged-record files of ``tables_dir``."""
    source, glob = staged_source(spark, tables_dir)
    root = default_path(spark, "streams", "quality_counts", _stream_key(table_path(tables_dir, STAGED_TABLE)))
    return stream_quality_counts_job(spark, source, root, glob)


def intake_partials(batch: DataFrame, late_after: _dt.timedelta) -> DataFrame:
    """Rows and late rows per UTC extraction day, subject and file."""
    types = {f.name: f.dataType for f in batch.schema.fields}
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(late_after.total_seconds()))
    late = F.col("loaded_at") > F.col("extracted_at") + limit
    return batch.groupBy(
        utc_date(F.col("extracted_at"), types["extracted_at"]).alias("extract_date"), P.SUBJECT, "source_file"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
    )


def stream_intake_by_day_job(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    glob: str = "*.parquet",
    late_after: _dt.timedelta = _dt.timedelta(hours=24),
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Update records, files and late records per extraction day and subject."""
    state = state_dir.rstrip("/")
    stream = staged_stream(spark, source_dir, glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        _intake_state(state, compact_every).sink(lambda b: intake_partials(b, late_after))
    ).option("checkpointLocation", f"{state}/checkpoint")
    _run(writer)
    return intake_counts(spark, state)


def _intake_state(state_dir: str, compact_every: int = COMPACT_EVERY) -> PartialCounts:
    return PartialCounts(
        state_dir, ["extract_date", P.SUBJECT, "source_file"], ["rows", "late_rows"],
        "extract_date date, subject string, source_file string, rows bigint, late_rows bigint", compact_every,
    )


def intake_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The running intake counts from every committed batch's partials.

    A file seen in several batches counts once for its day and subject.
    """
    per_file = _intake_state(state_dir).totals(spark)
    return per_file.groupBy("extract_date", P.SUBJECT).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )


def stream_intake_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running intake counts over the staged-record files of ``tables_dir``."""
    source, glob = staged_source(spark, tables_dir)
    root = default_path(spark, "streams", "intake_by_day", _stream_key(table_path(tables_dir, STAGED_TABLE)))
    return stream_intake_by_day_job(spark, source, root, glob)


# SQL statement (DuckDB dialect) of the results once the whole stream is processed.
STREAM_GOLD_INGEST_SQL = TYPED_RECORDS_SQL

STREAM_QUALITY_COUNTS_SQL = f"""WITH gold AS ({TYPED_RECORDS_SQL})
SELECT CAST(loaded_at AS DATE) AS load_date, subject, count(*) AS rows,
  count(*) FILTER (WHERE NOT (school IS NOT NULL AND subject IS NOT NULL
    AND coalesce(G1 BETWEEN 0 AND 20, false) AND coalesce(G2 BETWEEN 0 AND 20, false)
    AND coalesce(G3 BETWEEN 0 AND 20, false) AND coalesce(absences >= 0, false)
    AND coalesce(age BETWEEN 10 AND 30, false))) AS failed_rows
FROM gold GROUP BY ALL"""

STREAM_INTAKE_BY_DAY_SQL = """SELECT CAST(extracted_at AS DATE) AS extract_date, subject, count(*) AS rows,
  count(DISTINCT source_file) AS files,
  count(*) FILTER (WHERE loaded_at > extracted_at + INTERVAL 24 HOURS) AS late_rows
FROM grade_records GROUP BY ALL"""
