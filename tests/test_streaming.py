"""Streaming jobs: batches, stops and restarts count every row exactly once."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from gradelake.plans.records import staged_records
from gradelake.streaming import jobs
from tests.helpers import sorted_rows


def split_into_files(spark, tables_dir, folder, parts):
    """Write the staged records as ``parts`` files in load order."""
    df = staged_records(spark, tables_dir).withColumn(
        "__part", F.ntile(parts).over(Window.orderBy("loaded_at", "source_file", "line_no"))
    )
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:02d}")
        df.where(F.col("__part") == i).drop("__part").write.parquet(path)
        paths.append(path)
    return paths


def test_gold_ingest_resumes_without_loss_or_repeat(spark, small, scratch):
    staging = os.path.join(scratch, "parts")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = split_into_files(spark, small, staging, 4)

    def land(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(landing, f"{i}-{name}"))

    gold, ckpt = os.path.join(scratch, "gold"), os.path.join(scratch, "ckpt")
    land(0)
    land(1)
    first = jobs.stream_gold_ingest_job(spark, landing, gold, ckpt, max_files_per_trigger=1).count()
    land(2)
    land(3)
    again = jobs.stream_gold_ingest_job(spark, landing, gold, ckpt, max_files_per_trigger=1)
    rerun = jobs.stream_gold_ingest_job(spark, landing, gold, ckpt, max_files_per_trigger=1)
    expected = staged_records(spark, small).count()
    assert 0 < first < expected
    assert again.count() == expected == rerun.count()
    assert again.select("source_file", "line_no").distinct().count() == (
        staged_records(spark, small).select("source_file", "line_no").distinct().count()
    )


def test_counts_survive_restart(spark, small, scratch):
    staging = os.path.join(scratch, "parts")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = split_into_files(spark, small, staging, 5)
    state_q, state_i = os.path.join(scratch, "q"), os.path.join(scratch, "i")
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"{i}-{name}"))
        jobs.stream_quality_counts_job(spark, landing, state_q, max_files_per_trigger=1, compact_every=2)
        jobs.stream_intake_by_day_job(spark, landing, state_i, max_files_per_trigger=1, compact_every=2)
    batch_q = jobs.stream_quality_counts_job(spark, small, os.path.join(scratch, "qb"), glob="grade_records.parquet")
    batch_i = jobs.stream_intake_by_day_job(spark, small, os.path.join(scratch, "ib"), glob="grade_records.parquet")
    assert os.path.isdir(os.path.join(state_q, "compacted"))
    assert sorted_rows(jobs.quality_counts(spark, state_q).collect()) == sorted_rows(batch_q.collect())
    assert sorted_rows(jobs.intake_counts(spark, state_i).collect()) == sorted_rows(batch_i.collect())
