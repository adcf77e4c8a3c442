"""Expected grades of schools against a plain least-squares fit of the whole table."""

import numpy as np
import pandas as pd
import pytest

from gradelake.plans import comparison
from gradelake.plans.clean import clean_rows


def plain_means(clean: pd.DataFrame) -> dict:
    clean, found = clean[clean.G3.notna()], {}
    for subject, rows in clean.groupby("subject", dropna=False):
        text = rows[list(comparison.BACKGROUND)].astype(object).where(rows[list(comparison.BACKGROUND)].notna(), None)
        columns = pd.get_dummies(text.map(lambda v: "null" if v is None else f"={v}")).to_numpy(float)
        grades = rows.G3.to_numpy(float)
        fitted = columns @ np.linalg.lstsq(columns, grades, rcond=None)[0]
        means = pd.DataFrame({"school": rows.school.to_numpy(), "g": grades, "e": fitted}).groupby("school", dropna=False)
        for school, part in means:
            found[_name(subject), _name(school)] = (len(part), part.g.mean(), part.e.mean())
    return found


def _name(value):
    return None if pd.isna(value) else value


def test_expected_means_equal_a_plain_fit(spark, small):
    want = plain_means(clean_rows(spark, small).toPandas())
    got = {(r.subject, r.school): tuple(r)[2:] for r in comparison.adjusted_school_means(spark, small).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row == pytest.approx(want[key], rel=1e-8)


def test_both_means_have_the_same_total(spark, medium):
    rows = comparison.adjusted_school_means(spark, medium).toPandas()
    totals = rows.assign(g=rows.records * rows.mean_g3, e=rows.records * rows.expected_g3).groupby("subject", dropna=False)[["g", "e"]].sum()
    assert totals.g.to_numpy() == pytest.approx(totals.e.to_numpy(), rel=1e-9)


def test_no_records_give_no_schools(spark, small, scratch):
    clean_rows(spark, small).limit(0).write.parquet(f"{scratch}/records")
    assert comparison.adjusted_school_means(spark, small, clean_dir=scratch).count() == 0
