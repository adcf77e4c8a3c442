"""Passages that repeat across documents, found by content-defined chunking.

A gear rolling hash decides from the text itself where chunks end, so an
insertion only changes the chunks around it. Chunks with equal digests repeat.
From there the texts of two documents that share a chunk are compared character
by character, which gives the exact passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradelake.llm.words import in_tasks, mixed
from gradelake.operators.joins import materialize
from gradelake.workspace import table_path

#: The rolling hash sees the last 32 bytes; a chunk may end where its highest bits are zero.
CUT_BITS = 5
SMALLEST, LARGEST = 24, 1024
#: Characters from which on a repeated run counts as a passage.
PASSAGE = 120
#: Characters compared at first on each side of equal chunks; where all are equal, more follow.
AROUND = 256

_LAST_WORD = re.compile(r"\s\S*\Z")
#: A random number for each byte.
_GEAR = mixed(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def cuts(text: bytes) -> list[int]:
    """Byte positions where chunks end, the last being the text's end."""
    data = np.frombuffer(text, np.uint8)
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):  # each step doubles the bytes that the hash covers
        longer = gear.copy()
        longer[shift:] += gear[:-shift] << np.uint32(shift)
        gear = longer
    whole = np.append((data[1:] & 0xC0) != 0x80, True)  # never inside a character
    ends, last = [], 0
    for end in (np.flatnonzero((gear >> np.uint32(32 - CUT_BITS) == 0) & whole) + 1).tolist() + [len(text)]:
        while end - last > LARGEST:
            last += LARGEST
            while last < end and text[last] & 0xC0 == 0x80:
                last += 1
            ends.append(last)
        if end - last >= SMALLEST or end == len(text) > last:
            ends.append(end)
            last = end
    return ends


def _chunks(batches: Iterable[pa.RecordBatch]):
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            ids, starts, ends, digests = [], [], [], []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                if not text:
                    continue
                found = cuts(text)
                letters = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
                places = [0, *letters[np.array(found) - 1].tolist()]
                ids += [doc] * len(found)
                starts += places[:-1]
                ends += places[1:]
                digests += [blake2b(text[a:b], digest_size=16).digest() for a, b in zip([0, *found], found, strict=False)]
            arrays = [pa.array(ids, part.column(0).type), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "end", "digest"])


def _shared(pieces: DataFrame) -> DataFrame:
    """Pieces (doc_id, start, end, digest) that several documents have.

    Each comes with another document that has it: the first one, or the last one
    for the first itself. ``shift`` leads from a place to that in the other.
    """
    place = F.struct("doc_id", "start")
    counted = pieces.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("copies"))
    repeated = materialize(counted.where("first.doc_id < last.doc_id")).frame
    found = pieces.join(repeated, "digest").withColumn("there", F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("last")).otherwise(F.col("first")))
    return found.select("doc_id", "start", "end", "digest", F.col("there.doc_id").alias("other"), (F.col("there.start") - F.col("start")).alias("shift"), "copies")


def _joined(spans: DataFrame, *same: str) -> DataFrame:
    """Overlapping or touching spans that are equal in the columns ``same`` as one."""
    by_place = Window.partitionBy(*same).orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("new", F.when(apart, 1).otherwise(0)).withColumn("run", F.sum("new").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    rest = {"other"} - {*same}
    return runs.groupBy(*same, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.max("copies").alias("copies"), *[F.min_by(c, "start").alias(c) for c in rest]
    ).drop("run")


def _around(place: Column, width: Column) -> Column:
    """A place with up to ``width`` characters of the text before and after it."""
    before = F.substr("text", F.greatest(place["start"] - width, F.lit(0)) + 1, F.least(place["start"], width))
    return F.struct(place["start"].alias("start"), place["end"].alias("end"), before.alias("before"), F.substr("text", place["end"] + 1, width).alias("after"))


def _equal(one: str, other: str) -> tuple[int, bool]:
    """How many first characters are equal, without a word cut short and outer white space, and whether all are."""
    n, most = 0, min(len(one), len(other))
    while n < most:
        middle = (n + most + 1) // 2
        n, most = (middle, most) if one[n:middle] == other[n:middle] else (n, middle - 1)
    cut = None if one[n : n + 1].isspace() or n == len(one) else _LAST_WORD.search(one, 0, n)
    return len(one[: cut.start() if cut else n].rstrip()), n == len(one)


def _compared(batches: Iterable[pa.RecordBatch], width: int):
    """Move both ends of each span outwards over what is equal in the two texts."""
    for batch in batches:
        before, after, more = [], [], []
        for a, b, c, d in zip(*[batch.column(n).to_pylist() for n in ("before", "before_there", "after", "after_there")], strict=True):
            (left, all_left), (right, all_right) = _equal(a[::-1], b[::-1]), _equal(c, d)
            more.append((all_left and len(a) == width) or (all_right and len(c) == width))
            before.append(len(a) if more[-1] and all_left else left)
            after.append(len(c) if more[-1] and all_right else right)
        before, after = np.array(before, np.int32), np.array(after, np.int32)
        arrays = [batch.column("doc_id"), pa.array(batch.column("start").to_numpy() - before), pa.array(batch.column("end").to_numpy() + after)]
        arrays += [batch.column(n) for n in ("other", "shift", "copies")] + [pa.array(more, pa.bool_())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "end", "other", "shift", "copies", "more"])


def _extended(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Spans as long as their document and the other one agree.

    Only the characters around the spans are brought together, ever more of them for those that go on.
    """
    left, done, width = materialize(spans), [], AROUND

    def around(place: Column) -> Column:
        return _around(place, F.lit(width))

    while left.rows:
        there = left.frame.select(F.col("other").alias("doc_id"), (F.col("start") + F.col("shift")).alias("start"), (F.col("end") + F.col("shift")).alias("end"))
        places = left.frame.select("doc_id", "start", "end").union(there).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("places"))
        texts = docs.join(materialize(places).frame, "doc_id")
        texts = materialize(texts.select("doc_id", F.inline(F.transform("places", around)))).frame
        other = texts.select(
            F.col("doc_id").alias("other"), F.col("start").alias("start_there"), F.col("end").alias("end_there"),
            F.col("before").alias("before_there"), F.col("after").alias("after_there"),
        )
        both = left.frame.join(texts, ["doc_id", "start", "end"]).withColumn("start_there", F.col("start") + F.col("shift")).withColumn("end_there", F.col("end") + F.col("shift"))
        both = both.join(other, ["other", "start_there", "end_there"])
        kind = "doc_id long, start int, end int, other long, shift int, copies long, more boolean"
        found = materialize(in_tasks(both, partial(_compared, width=width), kind)).frame
        done.append(found.where("not more").drop("more"))
        left, width = materialize(found.where("more").drop("more")), width * 8
    return reduce(DataFrame.union, done, left.frame)


def repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Passages of ``passage`` characters or more that more than one document has.

    ``docs`` needs doc_id (integer, unique) and text; other columns are ignored.
    Returns per passage doc_id, start and end (code points), first_doc_id (the
    smallest doc_id that has its first chunk), copies (how often its most frequent
    chunk occurs) and kept: true where the document itself is the first. Passages
    reach as far as the texts agree, in whole words, and those that overlap are one if they are equal in kept. Documents
    without such passages, null and empty texts have no rows. Text that repeats
    only within one document isn't reported.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = materialize(in_tasks(docs.select("doc_id", F.col("text").cast("binary")), _chunks, "doc_id long, start int, end int, digest binary")).frame
    single = materialize(_shared(chunks)).frame
    # A chunk's first document may have that chunk only, so neighbours are looked up together too.
    by_place = Window.partitionBy("doc_id").orderBy("start")
    following = F.lead(F.struct("start", "end", "digest")).over(by_place)
    pairs = single.select("doc_id", "start", "end", "digest", following.alias("next")).where(F.col("next.start") == F.col("end"))
    pairs = pairs.select("doc_id", "start", F.col("next.end").alias("end"), F.concat("digest", "next.digest").alias("digest"))
    spans = _joined(single.union(_shared(materialize(pairs).frame)), "doc_id", "other", "shift")
    exact = _extended(spans.select("doc_id", "start", "end", "other", "shift", "copies"), docs).where(F.col("end") - F.col("start") >= passage)
    passages = _joined(exact.withColumn("kept", F.col("other") > F.col("doc_id")), "doc_id", "kept")
    return passages.select("doc_id", "start", "end", F.least("doc_id", "other").alias("first_doc_id"), "copies", "kept")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that repeat across the documents table."""
    return repeated_passages(spark.read.parquet(table_path(tables, "documents")))
