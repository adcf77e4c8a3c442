"""Checks of landed files, on files made up for the test."""

import os
import zipfile

from gradelake import presets as P
from gradelake.plans.landing_checks import check_landed_files

HEADER = ";".join(P.ATTRIBUTES)
ROW = ";".join(["1"] * len(P.ATTRIBUTES))


def test_files_with_wrong_columns_or_broken_lines_are_found(spark, scratch):
    """The files are made up and partly broken on purpose."""
    quoted = ROW.replace("1", '"a;""b"""', 1)
    files = {
        "good.csv": f"﻿{HEADER}\r\n{ROW}\r\n\r\n{quoted}\r\n".encode(),
        "lines.CSV": "\n".join([HEADER, ROW, f'"{ROW}', f"{ROW};1", ROW.replace("1", '"a"b', 1), 'x"y' + ROW[1:]]).encode(),
        "columns.csv": f'{HEADER.replace("school", "School", 1)};"G3";é'.encode("latin-1"),
        "header.csv": f'"{HEADER}\n1\n{ROW}\n'.encode(),
    }
    landing = f"{scratch}/landing"
    os.mkdir(landing)
    for name, content in files.items():
        with open(f"{landing}/{name}", "wb") as out:
            out.write(content)
    with zipfile.ZipFile(f"{landing}/drop.zip", "w") as archive:
        archive.writestr("good.csv", files["good.csv"])
        archive.writestr("notes.txt", "no table")
    found = {(r.archive, r.member): tuple(r)[2:] for r in check_landed_files(spark, landing, f"{scratch}/out").collect()}
    assert found == {
        (None, "good.csv"): ([], [], 2, 0, True),
        ("drop.zip", "good.csv"): ([], [], 2, 0, True),
        (None, "lines.CSV"): ([], [], 5, 3, False),
        (None, "columns.csv"): (["school"], ["School", "é"], 0, 0, False),
        (None, "header.csv"): (sorted(P.ATTRIBUTES), [""], 2, 1, False),
    }
    broken = spark.read.parquet(f"{scratch}/out/broken_lines").where("member = 'lines.CSV'").orderBy("line_no").collect()
    assert [(r.line_no, bytes(r.line)) for r in broken] == [(i + 1, files["lines.CSV"].split(b"\n")[i]) for i in (2, 3, 4)]
