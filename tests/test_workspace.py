"""Default output locations live under the session's shared folder."""

import re

from gradelake.workspace import default_path, fresh_path, output_path, run_stamp, shared_root


def test_defaults_sit_under_the_shared_folder(spark):
    root = shared_root(spark)
    assert default_path(spark, "kpi").startswith(root)


def test_output_path_is_stable_per_input_and_differs_between_inputs(spark):
    a1 = output_path(spark, "/data/a", "gold")
    a2 = output_path(spark, "/data/a/", "gold")
    b = output_path(spark, "/data/b", "gold")
    assert a1 == a2 and a1 != b


def test_fresh_paths_are_new(spark):
    assert fresh_path(spark, "work") != fresh_path(spark, "work")


def test_run_stamp_format():
    assert re.fullmatch(r"\d{8}_\d{6}", run_stamp())
