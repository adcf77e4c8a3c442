"""Run one gradelake job from the command line.

    python -m gradelake daily_report /data/tables --run-ts 20260101_120000 --out /data/reports/daily
    python -m gradelake gated_run /landing --uniqueness --out /data/runs
    python -m gradelake school_grade_percentiles /data/tables --show 20

The first argument names the job, the second its input: a folder of Parquet
tables, or a landing folder for the landed-file jobs. Results are printed
(``--show``) or, for jobs that write, their outputs go to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from gradelake.plans import (
    approx,
    clean,
    comparison,
    deliveries,
    drift,
    failures,
    gated,
    gold,
    kpis,
    landing,
    landing_checks,
    linking,
    matching,
    periods,
    prediction,
    quality,
    ranking,
    release,
    report,
    validation,
)
from gradelake.streaming import jobs as streaming
from gradelake.streaming import upsert

JOBS = {
    f.__name__: f
    for f in (
        kpis.school_subject_grade_stats, kpis.grade_correlations, kpis.grade_percentiles_with_count,
        kpis.kpi_set, kpis.school_grade_percentiles, kpis.school_grade_correlations,
        kpis.school_subject_mean_matrix, kpis.grade_box_stats, kpis.grade_box_outliers,
        kpis.profile_extent, kpis.profile_value_counts, kpis.grade_describe,
        ranking.top_students_per_school_subject, report.daily_report,
        validation.validate_report, validation.validate_all_report_runs, validation.latest_report_run,
        gold.publish_gold, clean.clean_and_enrich, clean.cleaning_audit, clean.pass_rate_by_subject,
        clean.pass_rate_by_school_subject, clean.outcomes_by_feature,
        quality.run_quality, quality.run_quality_with_uniqueness, quality.dq_quarantine,
        quality.dq_rule_breakdown, quality.quality_by_source_file, quality.quality_by_school,
        quality.quality_by_load_week,
        quality.student_keys, quality.duplicate_student_keys, quality.update_run_ledger,
        quality.latest_dq_status, matching.match_sources, approx.approx_grade_percentiles,
        approx.approx_distinct_students, deliveries.file_deliveries, deliveries.attribute_null_rates,
        deliveries.late_rows_by_school,
        landing.file_catalog, landing.pick_source_members, landing.label_source_files,
        landing.build_staging, landing.build_gold, gated.gated_run,
        gold.merge_redeliveries, gold.consolidate_gold, gold.query_gold, landing_checks.check_landed_files,
        release.anonymous_release, comparison.adjusted_school_means, periods.period_report, prediction.predict_final_grades,
        quality.quality_status_at_load, deliveries.delivery_gaps, drift.drifted_files, linking.link_students,
        streaming.stream_gold_ingest, upsert.stream_gold_upsert, failures.failure_patterns, streaming.stream_quality_counts, streaming.stream_intake_by_day,
    )
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gradelake", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder of Parquet tables, or landing folder")
    parser.add_argument("--run-ts", help="run stamp yyyyMMdd_HHmmss (default: now, UTC)")
    parser.add_argument("--out", help="output location for jobs that write")
    parser.add_argument("--uniqueness", action="store_true", help="gated_run: add the uniqueness rule")
    parser.add_argument("--no-stop", action="store_true", help="gated_run: do not fail on a FAIL verdict")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    options = {
        "run_ts": args.run_ts,
        "out_dir": args.out,
        "enable_uniqueness": args.uniqueness or None,
        "stop_on_fail": False if args.no_stop else None,
    }
    kwargs = {k: v for k, v in options.items() if v is not None and k in accepted}
    spark = SparkSession.builder.appName(f"gradelake-{args.job}").getOrCreate()
    result = job(spark, args.input, **kwargs)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
