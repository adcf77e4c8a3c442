"""The merged gold table from a stream, in any order of batches and with restarts."""

import os

from pyspark.sql import functions as F
from gradelake.plans.records import staged_records
from gradelake.streaming.upsert import UpsertedTable


def test_only_touched_buckets_are_rewritten(spark, small, scratch):
    records = staged_records(spark, small)
    table = UpsertedTable(spark, f"{scratch}/gold", records.schema, 8)
    table.merge(records, 0)
    table.merge(records.where(F.col("source_file") == records.first()["source_file"]), 1)
    rewritten = [d for d in os.listdir(f"{scratch}/gold/data/version=1") if d.startswith("__bucket=")]
    assert len(rewritten) == 1 < len(os.listdir(f"{scratch}/gold/data/version=0"))
