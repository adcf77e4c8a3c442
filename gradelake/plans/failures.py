"""What records that fail the quality rules have in common."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.operators.joins import materialize
from gradelake.operators.quality import FAILED
from gradelake.plans.quality import DEFAULT_RULES, quality_matrix
from gradelake.plans.records import staged_records, typed
from gradelake.workspace import ship_package

#: Attributes that no default rule checks.
UNCHECKED = tuple(c for c in P.ATTRIBUTES if c not in {rule.column for rule in DEFAULT_RULES})
#: Patterns that are held against a batch of rows at once.
PATTERN_BLOCK = 512
#: Rows whose flags are held as bits at once.
ROW_BLOCK = 1 << 17
#: Flags in one whole number.
WORD = 63
SCHEMA = "pattern array<string>, failed_rows bigint, passed_rows bigint, failed_share double, passed_share double"


@dataclass(frozen=True)
class _Branch:
    """Items to look for together, and the last one that was added."""

    items: np.ndarray
    added: int


def _flags(held: pd.Series, n_items: int) -> np.ndarray:
    """One row of flags, 0 or 1 for each item, for each row of whole numbers that hold them as bits."""
    words = np.array(held.to_list(), "<i8").reshape(len(held), -1)
    bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")
    return bits.reshape(len(held), -1, 64)[:, :, :WORD].reshape(len(held), -1)[:, :n_items]


def _holding(rows: DataFrame, patterns: np.ndarray) -> np.ndarray:
    """For each pattern, how many records hold all of it.

    A task keeps one bit per row for each item, and for each binary digit of the
    rows' numbers of records, so a pattern takes a few operations for 64 rows.
    """
    n_items = patterns.shape[1]
    members = [np.flatnonzero(p) for p in patterns]

    def packed(columns: np.ndarray) -> np.ndarray:
        bits = np.packbits(columns, axis=1)
        return np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))).view(np.uint64)

    def add(total: np.ndarray, flags: list[np.ndarray], records: list[np.ndarray]) -> None:
        items, counts = packed(np.concatenate(flags).T), np.concatenate(records)
        places = np.arange(int(counts.max()).bit_length())
        digits = packed((counts >> places[:, None] & 1).astype(np.uint8))
        for i, some in enumerate(members):
            whole = np.bitwise_and.reduce(items[some], axis=0)
            total[i] += int((np.bitwise_count(whole & digits).sum(axis=1, dtype=np.int64) << places).sum())

    def count(batches):
        total, flags, records = np.zeros(len(patterns), np.int64), [], []
        for batch in batches:
            if batch.empty:
                continue
            flags.append(_flags(batch["held"], n_items))
            records.append(batch["records"].to_numpy(np.int64))
            if sum(map(len, records)) >= ROW_BLOCK:
                add(total, flags, records)
                flags, records = [], []
        if records:
            add(total, flags, records)
        yield pd.DataFrame({"pattern": np.arange(len(total)), "records": total})

    out = np.zeros(len(patterns), np.int64)
    for pattern, records in rows.mapInPandas(count, "pattern long, records long").groupBy("pattern").agg(F.sum("records")).collect():
        out[pattern] = records
    return out


def _held_with(rows: DataFrame, patterns: np.ndarray) -> np.ndarray:
    """For each pattern and item, how many records hold the whole pattern and the item.

    ``rows`` has held (a flag for each item, as bits) and records. Each task sends one line
    of counts a pattern, so what meets afterwards doesn't grow with the records.
    """
    n_items = patterns.shape[1]

    def count(batches):
        total = np.zeros(patterns.shape, np.int64)
        for batch in batches:
            held = _flags(batch["held"], n_items).astype(np.float32)
            records = batch["records"].to_numpy(np.float64)[:, None]
            for at in range(0, len(patterns), PATTERN_BLOCK):
                some = patterns[at : at + PATTERN_BLOCK].astype(np.float32)
                whole = held @ some.T == some.sum(axis=1)
                total[at : at + PATTERN_BLOCK] += ((whole * records).T @ held).astype(np.int64)
        yield pd.DataFrame({"pattern": np.arange(len(total)), "counts": list(total)})

    parts = rows.mapInPandas(count, "pattern long, counts array<long>")
    sums = parts.groupBy("pattern").agg(F.array(*[F.sum(F.get("counts", F.lit(i))) for i in range(n_items)]).alias("counts"))
    out = np.zeros(patterns.shape, np.int64)
    for pattern, counts in sums.collect():
        out[pattern] = counts
    return out


def closed_patterns(rows: DataFrame, n_items: int, n_records: int, min_share: float) -> list[tuple[np.ndarray, int]]:
    """All sets of items that enough records hold and that no further item always comes with, with their records.

    Sets grow by one item a step, and each is completed by the items that all its
    records share. A completed set counts only where it adds nothing before the
    item it grew by, so each is found once, however many ways lead to it.
    """
    found = []
    branches = [_Branch(np.zeros(n_items, bool), -1)]
    while branches:
        together = _held_with(rows, np.array([b.items for b in branches]))
        following = []
        for branch, counts in zip(branches, together, strict=True):
            records = int(counts[branch.items].min()) if branch.items.any() else n_records
            complete = counts == records
            if (complete & ~branch.items)[: max(branch.added, 0)].any():
                continue
            if complete.any():
                found.append((complete, records))
            for item in np.flatnonzero(~complete & (counts / n_records >= min_share)):
                if item > branch.added:
                    grown = complete.copy()
                    grown[item] = True
                    following.append(_Branch(grown, int(item)))
        branches = following
    return found


def failure_patterns(spark: SparkSession, tables_dir: str, min_share: float = 0.2) -> DataFrame:
    """Combinations of attribute values that at least ``min_share`` of the failing records hold.

    Each comes with its share among failing and among passing records: where they
    differ, the combination points to the cause. Of combinations that the same
    failing records hold, only the longest is listed. A missing value counts as a
    value, written as the attribute's name alone. Without failing records there is
    no pattern.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    ship_package(spark)
    matrix = quality_matrix(staged_records(spark, tables_dir).transform(typed))
    values = matrix.select(FAILED, *[F.col(c).cast("string").alias(c) for c in UNCHECKED])
    n_failed, n_passed = values.agg(F.count_if(FAILED), F.count_if(~F.col(FAILED))).first()
    if not n_failed:
        return spark.createDataFrame([], SCHEMA)
    single = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in UNCHECKED])).alias("item")
    # At most 1 / min_share values of an attribute are frequent, so few come to the driver.
    frequent = values.where(FAILED).select(single).groupBy("item").count().where(F.col("count") / n_failed >= min_share)
    items = [(item["attribute"], item["value"]) for item, _ in frequent.collect()]
    if not items:
        return spark.createDataFrame([], SCHEMA)
    bits = [F.when(F.col(c).eqNullSafe(F.lit(v).cast("string")), F.lit(1 << i % WORD)).otherwise(0).cast("long") for i, (c, v) in enumerate(items)]
    words = F.array(*[reduce(Column.bitwiseOR, bits[at : at + WORD]) for at in range(0, len(bits), WORD)])
    # With a function over an array, Spark splits the comparisons into methods that are short enough for the JVM to compile.
    held = F.transform(words, lambda word: word).alias("held")
    rows = materialize(values.groupBy(FAILED, held).agg(F.count(F.lit(1)).alias("records"))).frame
    patterns = closed_patterns(rows.where(FAILED).select("held", "records"), len(items), n_failed, min_share)
    if not patterns:
        return spark.createDataFrame([], SCHEMA)
    passing = _holding(rows.where(~F.col(FAILED)).select("held", "records"), np.array([p for p, _ in patterns]))
    names = [c if v is None else f"{c}={v}" for c, v in items]
    listed = []
    for (pattern, failed), passed in zip(patterns, passing.tolist(), strict=True):
        listed.append((sorted(names[i] for i in np.flatnonzero(pattern)), failed, passed, failed / n_failed, passed / n_passed if n_passed else None))
    return spark.createDataFrame(listed, SCHEMA)
