"""Fair comparison of schools: final grades beside those that students' backgrounds would let one expect."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.operators.joins import materialize
from gradelake.plans.clean import clean_rows
from gradelake.workspace import ship_package

# What a student brings along: all attributes but the school and what happened there.
BACKGROUND = tuple(c for c in P.ATTRIBUTES if c not in ("school", "absences", *P.GRADES))
#: Most distinct values of all attributes together. With more of them, they are no categories, and the fit is refused.
MOST_VALUES = 5_000
# Cells of the matrix of records and values that a task holds at once.
CELLS = 2_000_000
PRODUCTS = pa.schema({"subject": pa.string(), "at": pa.int64(), "products": pa.list_(pa.float64())})


def _columns(values: dict[str, list[str]]) -> int:
    return sum(len(v) + 1 for v in values.values())


def _indicators(batch: pa.RecordBatch, values: dict[str, list[str]]) -> np.ndarray:
    """Per record and attribute, the column of its value in the fit; the first column of an attribute is null."""
    found, start = [], 0
    for name, known in values.items():
        at = pc.index_in(batch.column(name), value_set=pa.array(known, pa.string()))
        found.append(pc.fill_null(at, -1).to_numpy(zero_copy_only=False) + 1 + start)
        start += len(known) + 1
    return np.stack(found, axis=1)


def _by_subject(batch: pa.RecordBatch) -> Iterator[tuple[str | None, np.ndarray]]:
    subjects = np.array(batch.column(P.SUBJECT).to_pylist(), dtype=object)
    for subject in set(subjects):
        yield subject, np.flatnonzero(subjects == subject)


def _products(batches, values: dict[str, list[str]]):
    """Per subject, the sums of products of all columns of the fit, the grade being the last, one row for each."""
    size, sums = _columns(values) + 1, {}
    for batch in batches:
        at, grades = _indicators(batch, values), batch.column("grade").to_numpy()
        for subject, rows in _by_subject(batch):
            total = sums.setdefault(subject, np.zeros((size, size)))
            for start in range(0, len(rows), step := max(1, CELLS // size)):
                part = rows[start : start + step]
                x = np.zeros((len(part), size))
                x[np.arange(len(part))[:, None], at[part]] = 1
                x[:, -1] = grades[part]
                total += x.T @ x
    for subject, total in sums.items():
        yield pa.RecordBatch.from_pydict({"subject": [subject] * size, "at": range(size), "products": list(total)}, PRODUCTS)


def effects(products: np.ndarray) -> np.ndarray:
    """The least-squares effect of each column on the last one.

    Effects aren't unique, as an attribute's columns add up to one; these are
    the smallest. The fitted grades are unique.
    """
    scale = np.sqrt(np.diag(products)[:-1])
    scale[scale == 0] = 1
    found, axes = np.linalg.eigh(products[:-1, :-1] / np.outer(scale, scale))
    kept = found > len(found) * np.finfo(float).eps * found[-1]
    return axes[:, kept] @ (axes[:, kept].T @ (products[:-1, -1] / scale) / found[kept]) / scale


def _expected(batches, values: dict[str, list[str]], fits: dict[str | None, np.ndarray]):
    for batch in batches:
        at, expected = _indicators(batch, values), np.empty(batch.num_rows)
        for subject, rows in _by_subject(batch):
            expected[rows] = fits[subject][at[rows]].sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(P.SUBJECT), batch.column("school"), batch.column("grade"), pa.array(expected)],
            names=[P.SUBJECT, "school", "grade", "expected"],
        )


def adjusted_school_means(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Per subject and school: records, their mean final grade, and the mean expected from the students' backgrounds.

    Within a subject, a record's expected grade is the least-squares fit of the
    final grade by one effect per value of each background attribute, null being
    a value. Tasks add up products of these columns, so the fit needs one pass
    and its size depends on the number of values, not of records.
    """
    ship_package(spark)
    clean = clean_rows(spark, tables_dir, clean_dir)
    grade = F.col(P.FINAL_GRADE).cast("double").alias("grade")
    written = materialize(clean.select(P.SUBJECT, "school", grade, *[F.col(c).cast("string").alias(c) for c in BACKGROUND])).frame
    records = written.where(F.col("grade").isNotNull())  # asked of the clean rows, this would parse every staged row's grade once more
    values = {c: sorted(found) for c, found in records.agg(*[F.collect_set(c).alias(c) for c in BACKGROUND]).first().asDict().items()}
    if _columns(values) > MOST_VALUES:
        raise ValueError(f"the background attributes have {_columns(values)} values; at most {MOST_VALUES} can be categories")
    products = records.mapInArrow(partial(_products, values=values), "subject string, at long, products array<double>")
    summed = products.groupBy("subject", "at").agg(vector_to_array(Summarizer.sum(array_to_vector("products"))).alias("products"))
    rows: dict[str | None, dict[int, list[float]]] = {}
    for r in summed.collect():
        rows.setdefault(r["subject"], {})[r["at"]] = r["products"]
    fits = {subject: effects(np.array([found[i] for i in range(len(found))])) for subject, found in rows.items()}
    scored = records.mapInArrow(partial(_expected, values=values, fits=fits), "subject string, school string, grade double, expected double")
    return scored.groupBy(P.SUBJECT, "school").agg(
        F.count(F.lit(1)).alias("records"), F.avg("grade").alias("mean_g3"), F.avg("expected").alias("expected_g3")
    )
