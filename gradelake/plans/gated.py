"""The gated run: gold from landed files, then the daily report, then quality.

Steps run in order in one session; an error in a step ends the run and later
steps do not start. With ``stop_on_fail`` a FAIL verdict raises after the
report and the quality outputs are written, so they can be inspected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gradelake import presets as P
from gradelake.plans.landing import build_gold_job
from gradelake.plans.quality import POSITION, QualityPaths, execute_quality_run
from gradelake.plans.report import daily_report_frame, save_report
from gradelake.sinks import run_folder
from gradelake.sources.tables import with_row_position
from gradelake.workspace import output_path, run_stamp

log = logging.getLogger(__name__)


class QualityGateFailed(RuntimeError):
    """The quality verdict was FAIL and the run was asked to stop."""


def gated_run(
    spark: SparkSession,
    landing_root: str,
    run_ts: str | None = None,
    enable_uniqueness: bool = False,
    stop_on_fail: bool = True,
    out_dir: str | None = None,
    threshold: float = P.DQ_THRESHOLD,
) -> DataFrame:
    """Build gold, write the daily report, run quality and gate on the verdict.

    Returns one row: ``dq_status``, ``runs_log`` (the ledger location) and
    ``last_report`` (the report this run wrote).
    """
    run_ts = run_ts or run_stamp()
    root = (out_dir or output_path(spark, landing_root, "runs")).rstrip("/")
    _, gold_info = build_gold_job(spark, landing_root, f"{root}/gold")
    gold = spark.read.parquet(gold_info["path"])
    report_path = f"{root}/reports/daily"
    save_report(spark, daily_report_frame(gold), run_ts, report_path)
    paths = QualityPaths.under(f"{root}/quality")
    positioned = with_row_position(spark.read.parquet(gold_info["path"]), POSITION)
    _, info = execute_quality_run(spark, positioned, run_ts, paths, enable_uniqueness, threshold)
    if info["status"] == "FAIL" and stop_on_fail:
        raise QualityGateFailed(
            f"quality run {run_ts} failed: {info['failed_rows']} of {info['rows']} rows"
        )
    return spark.createDataFrame(
        [(info["status"], paths.ledger, run_folder(report_path, run_ts))],
        "dq_status string, runs_log string, last_report string",
    )
