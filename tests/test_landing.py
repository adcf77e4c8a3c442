"""Landed files: catalog, picking and labelling by name, staging and gold.

The files are written by the test. Their rows are made up for the test: a
Latin-1 file, a quoted file, swapped headers, CR line ends and an empty line.
"""

import io
import os
import zipfile

import pytest

from gradelake import presets as P

HEADER = ";".join(P.ATTRIBUTES)


def row(school, age="16", g3="12", yes="yes", order=P.ATTRIBUTES):
    values = {c: "1" for c in P.ATTRIBUTES}
    values.update(school=school, sex="F", age=age, G1="10", G2="11", G3=g3, absences="2", higher=yes, Mjob="other")
    return ";".join(values[c] for c in order)


def write(path, lines, encoding="utf-8", end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write("".join(line + end for line in lines).encode(encoding))


def make_landing(root):
    drop1 = os.path.join(root, "incoming/2026/01/01/drop_a")
    write(f"{drop1}/student-mat.csv", [HEADER, row("GP"), row("MS", age=" 17")])
    swapped = ("sex", "school") + P.ATTRIBUTES[2:]
    write(f"{drop1}/student-por.csv", [";".join(swapped), row("GP", order=swapped), ""], end="\r\n")
    write(f"{drop1}/old/student-mat-backup.csv", [HEADER, row("XX")])
    write(f"{drop1}/student.txt", ["notes only"])
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("grades_a.csv", "\n".join([HEADER, row("Z1"), row("Z2"), row("Z3")]) + "\n")
        quoted = ";".join(f'"{c}"' for c in P.ATTRIBUTES)
        zf.writestr(
            "grades_b.csv",
            ("\n".join([quoted, ";".join(f'"{v}"' for v in row("Zé", yes="não").split(";"))]) + "\n").encode("latin-1"),
        )
    os.makedirs(os.path.join(root, "incoming/2026/01/02"), exist_ok=True)
    with open(os.path.join(root, "incoming/2026/01/02/drop_b.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("only.csv", HEADER + "\n" + row("Q1") + "\n")
    with open(os.path.join(root, "incoming/2026/01/02/drop_c.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    return root


@pytest.fixture()
def root(scratch):
    return make_landing(os.path.join(scratch, "landing"))


def test_gated_run_passes_and_stops_on_fail(spark, scratch):
    from gradelake.plans.gated import QualityGateFailed, gated_run

    good = os.path.join(scratch, "good")
    drop = os.path.join(good, "incoming/2026/01/01/drop_a")
    write(f"{drop}/student-mat.csv", [HEADER] + [row(f"S{i}") for i in range(60)])
    write(f"{drop}/student-por.csv", [HEADER] + [row(f"S{i}") for i in range(60)])
    out = gated_run(spark, good, run_ts="20260101_000000", out_dir=os.path.join(scratch, "run1")).first()
    assert out["dq_status"] == "PASS"
    assert spark.read.parquet(out["last_report"]).count() > 0

    bad = os.path.join(scratch, "bad")
    drop = os.path.join(bad, "incoming/2026/01/01/drop_a")
    write(f"{drop}/student-mat.csv", [HEADER] + [row(f"S{i}", g3="25") for i in range(10)] + [row("T")] * 10)
    write(f"{drop}/student-por.csv", [HEADER] + [row(f"S{i}") for i in range(20)])
    run2 = os.path.join(scratch, "run2")
    with pytest.raises(QualityGateFailed):
        gated_run(spark, bad, run_ts="20260101_000001", out_dir=run2, stop_on_fail=True)
    assert spark.read.parquet(f"{run2}/reports/daily/run_ts=20260101_000001").count() > 0
    assert spark.read.parquet(f"{run2}/quality/quarantine/run_ts=20260101_000001").count() == 10
    ledger = spark.read.parquet(f"{run2}/quality/runs_log").first()
    assert (ledger["status"], ledger["failed_rows"], ledger["rows"]) == ("FAIL", 10, 40)
    unique = gated_run(spark, bad, run_ts="20260101_000002", out_dir=run2, stop_on_fail=False,
                       enable_uniqueness=True).first()
    assert unique["dq_status"] == "FAIL"
    q = spark.read.parquet(f"{run2}/quality/quarantine/run_ts=20260101_000002")
    assert q.count() == 10 + 9
