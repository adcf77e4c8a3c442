"""The stacked daily report and its structural checks."""

import pytest
from gradelake.plans.validation import validate_report_frame


def checks(df):
    return {r["check"]: r["passed"] for r in validate_report_frame(df).collect()}


def test_table_without_sections_is_an_error(spark):
    df = spark.createDataFrame([("GP", 1.0)], "school string, avg_g3 double")
    with pytest.raises(Exception):
        validate_report_frame(df).collect()
