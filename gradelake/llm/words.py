"""Words and stable 64-bit hashes, for code that runs inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradelake.workspace import ship_package

#: Words remembered by one task before its memory is emptied again.
REMEMBERED = 300_000
#: Bytes of rows that a function over Arrow batches gets at once; a longer row comes alone.
PART_BYTES = 4 << 20


class Remembered(dict):
    """A function of one word whose results are kept, up to a fixed number."""

    def __init__(self, function, most: int = REMEMBERED):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.function(word)
        return value


def word_hash(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[bytes], size: int, hashes: Remembered) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    Fewer words give one hash of the whole sequence; no words give none.
    """
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(h))
    run = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - size + 1 + i]
    return np.unique(mixed(run))


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list]]]:
    """Each Arrow batch with its columns as Python lists."""
    for batch in batches:
        yield batch, [c.to_pylist() for c in batch.columns]


def _release_memory() -> None:
    """Give unused memory back to the system, as later stages of a session use the same Python processes."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems have it
    if trim:
        trim(0)


def _in_parts(batches: Iterable[pa.RecordBatch], function: Callable):
    """``function`` over the rows in parts of a few megabytes, so that what it makes of them stays small too."""
    _release_memory()
    yield from function(part for batch in batches for part in _parts(batch))
    _release_memory()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = max(1, PART_BYTES * batch.num_rows // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, size):
        yield batch.slice(start, size)


def in_tasks(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df`` through a function over Arrow batches, which finds this package in every task."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(_in_parts, function=function), schema)
