"""Sinks: table overwrite, CSV export, run snapshots and the run ledger.

Outputs are folders of files written by the executors; nothing is gathered on
the driver. Readers get a fresh scan of what was written, which also cuts the
lineage of the computation behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


def write_parquet(df: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Overwrite a Parquet table; return it read back with its row and column counts.

    The row count is observed while writing, so it costs no extra pass.
    """
    obs = Observation("write_parquet")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(obs.get.get("rows", 0) or 0)
    out = df.sparkSession.read.parquet(path)
    return out, {"path": path, "rows": rows, "columns": len(out.columns)}


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: Sequence[str] = ()) -> str:
    """Overwrite a folder of UTF-8 CSV files with a header.

    Values are written as they are: no trimming, quotes escaped by doubling,
    nulls as empty fields and empty text quoted.
    """
    writer = (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_run_snapshot(df: DataFrame, path: str, run_ts: str, column: str = "run_ts") -> str:
    """Save ``df`` as the run ``run_ts`` of a table partitioned by run.

    Earlier runs stay; writing the same ``run_ts`` again replaces only that
    run, also when there are no rows any more. Returns the folder of this run.
    """
    folder = run_folder(path, run_ts, column)
    df.drop(column).write.mode("overwrite").parquet(folder)
    return folder


def run_folder(path: str, run_ts: str, column: str = "run_ts") -> str:
    return f"{path.rstrip('/')}/{column}={run_ts}"


def read_run(spark: SparkSession, path: str, run_ts: str, column: str = "run_ts") -> DataFrame:
    """Rows of one saved run, without the run column."""
    return spark.read.parquet(run_folder(path, run_ts, column))


def append_run_ledger(spark: SparkSession, path: str, row: DataFrame) -> DataFrame:
    """Append summary rows to a ledger table, creating it if absent.

    The ledger is read with merged schemas, so rows written before a column
    existed read that column as null.
    """
    row.write.mode("append").parquet(path)
    return read_ledger(spark, path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def latest_run(df: DataFrame, column: str = "run_ts") -> DataFrame:
    """The rows of the newest run: those whose ``column`` is the greatest.

    Run stamps sort as text in time order. The maximum is one aggregate; the
    rows are then selected by a semi join against that single value.
    """
    newest = df.agg(F.max(column).alias("__newest"))
    return df.join(F.broadcast(newest), F.col(column) == F.col("__newest"), "left_semi")
