"""Whitening and vector codes against plain numpy versions, on small random vectors."""

import hashlib

import numpy as np
import pytest

from gradelake.llm import vector_codes, whitening

ROWS = "vec_id long, embedding array<float>, label int, x string"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    mixing = draw.normal(size=(32, 32)) * np.linspace(0.1, 2, 32)
    return [list(map(float, np.float32(v))) for v in draw.normal(size=(150, 32)) @ mixing]


def table(spark, vectors):
    """Rows with odd ones among them: repeated vectors, null ones and parts, and an extra column named x."""
    rows = [(7 * i, v, i % 3 or None, "x") for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [None, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]]]
    return spark.createDataFrame([(-1 - i, v, 1, "x") for i, v in enumerate(odd)] + rows, ROWS)


def test_whitening_without_spread(spark):
    dependent = spark.createDataFrame([(i, [i, 2 * i, 5, i % 2]) for i in range(9)], "vec_id long, x array<long>")
    own = whitening.fit_whitening(dependent)
    assert len(own.deviations) == 2 and own.identity_error < 1e-9
    assert not len(whitening.fit_whitening(dependent.where("vec_id = 3")).deviations)
    assert whitening.fit_whitening(dependent.limit(0)) is None
    with pytest.raises(ValueError, match="components"):
        whitening.fit_whitening(dependent.selectExpr("slice(x, 1, 1 + int(vec_id % 2)) as x"))


def test_equal_deviations_are_all_found(spark):
    corners = spark.createDataFrame([(i, [s if j == i // 2 else 0 for j in range(4)]) for i in range(8) for s in [3 - 6 * (i % 2)]], "vec_id long, x array<long>")
    own = whitening.fit_whitening(corners)
    assert np.allclose(own.deviations, 1.5) and np.allclose(own.explained, 0.25) and own.identity_error < 1e-9


def plain_codes(x, parts, entries, rounds):
    parts = x.reshape(len(x), parts, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = np.stack([np.square(parts[:, i, None] - b).sum(axis=2) for i, b in enumerate(books)], axis=1)
        codes = apart.argmin(axis=2)
        if step < rounds:
            for i, k in {(i, k) for row in codes for i, k in enumerate(row)}:
                own = parts[codes[:, i] == k, i]
                books[i, k] = own.sum(axis=0) // len(own)
    return codes, apart.min(axis=2).sum(axis=1), books


def test_codes_equal_a_full_search(spark, vectors, scratch):
    table(spark, vectors).write.parquet(f"{scratch}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, scratch).orderBy("vec_id").collect()
    codes, errors, books = plain_codes(np.floor(256 * np.array([*vectors, vectors[0], vectors[0]])).astype(np.int64), 16, 64, 2)
    assert [r.code for r in found] == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert [r.error for r in found] == errors.tolist()
    assert [r.label_error for r in found] == [errors[i % 3 :: 3].sum() for i in range(len(found))]
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def test_few_or_no_vectors_have_codes(spark):
    few = spark.createDataFrame([(2, None, [4, 4]), (1, None, [0, 9]), (3, 1, [4, 4])], "vec_id long, label int, x array<long>")
    codes, books = vector_codes.compress(few, parts=2)
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} == {(1, "0000", 0), (2, "0101", 0), (3, "0101", 0)} and books.shape == (2, 3, 1)
    assert vector_codes.compress(few.limit(0), parts=2)[0].count() == 0


def test_bounds_spare_distances():
    draw = np.random.default_rng(2)
    parts, entries = draw.integers(-900, 900, (500, 4)), draw.integers(-900, 900, (64, 4))
    entries[9] = entries[3]  # a tie
    pivots = vector_codes.choose_pivots(entries)
    code, apart, tried = vector_codes.nearest_entries(parts, vector_codes._distances(parts, pivots), entries, pivots)
    everything = np.square(parts[:, None] - entries).sum(axis=2)
    assert (code == everything.argmin(axis=1)).all() and (apart == everything.min(axis=1)).all()
    assert tried < everything.size / 3
