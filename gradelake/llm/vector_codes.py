"""Compression of vectors to short codes: one codebook entry for each part of a vector.

Codebooks are learned by rounds of assigning parts to their nearest entry and
moving entries to the middle of their parts. The search for the nearest entry
(LAESA) uses a few fixed pivots: each part's distances to them are computed once.
However entries move, the difference between a part's and an entry's distance to
a pivot is a lower bound of the distance between the two. Entries are tried in
the order of their bounds, until no bound leaves room for a nearer one.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.vectors import common_length, matrix, usable, whole
from gradelake.llm.words import in_tasks
from gradelake.operators.joins import join_small, materialize
from gradelake.workspace import table_path

#: Components become whole numbers: floor(SCALE * x).
SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Pivots of each part position.
PIVOTS = 3
#: Largest component whose squared distances are exact.
LARGEST = 1 << 28


def _distances(parts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each part to each of the others."""
    return np.sqrt(np.square(parts[:, None].astype(np.float64) - others[None]).sum(axis=2))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: the first, then each time the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of each part, the squared distance to it, and how many distances were computed.

    Squared distances are whole numbers; ties go to the lower index.
    """
    bounds, from_pivots = np.zeros((len(parts), len(entries))), _distances(entries, pivots)
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - from_pivots[None, :, p]), out=bounds)
    # A little less, so that rounding never rules out an entry that is just as near.
    bounds = np.square(np.maximum(bounds * (1 - 1e-9) - 1e-6, 0))
    order = np.argsort(bounds, axis=1, kind="stable")
    best, code = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    open_, tried = np.arange(len(parts)), 0
    for rank in range(len(entries)):
        entry = order[open_, rank]
        near = bounds[open_, entry] <= best[open_]
        open_, entry = open_[near], entry[near]
        if not len(open_):
            break
        tried += len(open_)
        apart = np.square(parts[open_] - entries[entry]).sum(axis=1)
        better = (apart < best[open_]) | ((apart == best[open_]) & (entry < code[open_]))
        best[open_[better]], code[open_[better]] = apart[better], entry[better]
    return code, best, tried


def _to_pivots(batches, pivots: np.ndarray):
    for batch in batches:
        vectors = matrix(batch.column("x"))
        if np.abs(vectors).max(initial=0) > LARGEST:
            raise ValueError(f"components beyond {LARGEST // SCALE} can't be compared exactly")
        parts = vectors.reshape(len(vectors), len(pivots), -1)
        found = np.stack([_distances(parts[:, i], p) for i, p in enumerate(pivots)], axis=1).reshape(len(vectors), -1)
        lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "to_pivots"])


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray):
    """Parts, codes and squared distances, each by vector and part position."""
    parts = matrix(batch.column("x")).reshape(batch.num_rows, len(codebooks), -1)
    to_pivots = matrix(batch.column("to_pivots")).reshape(batch.num_rows, len(codebooks), -1)
    found = [nearest_entries(parts[:, i], to_pivots[:, i], codebooks[i], pivots[i]) for i in range(len(codebooks))]
    return parts, *(np.stack([f[k] for f in found], axis=1) for k in (0, 1))


def _moved(batches, codebooks: np.ndarray, pivots: np.ndarray):
    """For each entry, its number of parts and their sum."""
    places, entries, width = codebooks.shape
    total = np.zeros((places * entries, width + 1), np.int64)
    for batch in batches:
        parts, codes, _ = _assigned(batch, codebooks, pivots)
        at = (codes + np.arange(places) * entries).ravel()
        np.add.at(total, at, np.concatenate([parts, np.ones_like(parts[:, :, :1])], axis=2).reshape(len(at), -1))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["place", "value"])


def _coded(batches, codebooks: np.ndarray, pivots: np.ndarray):
    for batch in batches:
        _, codes, apart = _assigned(batch, codebooks, pivots)
        text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()), pa.array(apart.sum(axis=1))], names=["vec_id", "label", "code", "error"])


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors, and the codebooks (part position, entry, component) that they point into.

    ``vectors`` needs vec_id, label and x, arrays of whole numbers of one length that
    ``parts`` divides. Codebooks start as the parts of the vectors with the smallest
    vec_ids, so fewer vectors than ``entries`` (256 at most) give fewer entries. An
    entry moves to its parts' mean, rounded down; one without parts stays. Returns
    vec_id, label, code (two hexadecimal digits a part) and error, the squared
    distance between a vector and what its code stands for. No vectors give no codes.
    """
    first = vectors.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    dims = common_length(vectors, "x")
    if dims % parts:
        raise ValueError(f"{dims} components can't be cut into {parts} equal parts")
    types = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    kind = f"vec_id {types['vec_id']}, label {types['label']}"
    if not dims:
        return vectors.sparkSession.createDataFrame([], f"{kind}, code string, error long"), np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([r.x for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    pivots = np.stack([choose_pivots(c) for c in codebooks])
    known = materialize(in_tasks(vectors.select("vec_id", "label", "x"), partial(_to_pivots, pivots=pivots), f"{kind}, x array<long>, to_pivots array<double>")).frame
    for _ in range(rounds):
        found = in_tasks(known, partial(_moved, codebooks=codebooks, pivots=pivots), "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
        total = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (codebooks.shape[2] + 1), np.int64)
        for r in found.collect():  # as many rows as the codebooks have numbers, at most
            total[r.place] = r.value
        total = total.reshape(*codebooks.shape[:2], -1)
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)
    return in_tasks(known, partial(_coded, codebooks=codebooks, pivots=pivots), f"{kind}, code string, error long"), codebooks


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The code and error of every usable embedding, with the error of all that share its label.

    Null vectors and those with null or non-finite components are left out; null labels count as equal.
    """
    embeddings = spark.read.parquet(table_path(tables, "embeddings")).where(usable(F.col("embedding")))
    codes, codebooks = compress(embeddings.select("vec_id", "label", whole(F.col("embedding"), SCALE).alias("x")))
    codes = materialize(codes).frame
    by_label = join_small(codes, codes.groupBy("label").agg(F.sum("error").alias("label_error")), ["label"])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return by_label.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
