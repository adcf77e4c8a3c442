"""Packing of tokenised documents into training sequences: minimum bin slack.

Only the number of pieces of each length matters for the plan, and there are at
most as many lengths as a sequence has tokens. So Spark tokenises, counts the
lengths and places the pieces, while the plan itself is small at any scale.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradelake.llm.words import Remembered, in_tasks
from gradelake.operators.joins import materialize
from gradelake.workspace import table_path

#: Tokens of a sequence.
CAPACITY = 2048
#: Follows each document.
END_TOKEN = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE divides a text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space around a space, where that division depends on what stands beside it.
_DEPENDS = re.compile(r"\s (?:\s|\Z)")
#: Words of which one task remembers the ids.
_REMEMBERED = 300_000


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> tuple[tiktoken.Encoding, list[str]]:
    """A tokenizer file's encoding and special tokens, read once by each process."""
    with open(path, encoding="utf-8") as file:
        special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
    with open(path.removesuffix(".json") + ".tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("packing", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special), list(special)


class Encoder:
    """Token ids of whole texts, as little-endian 32-bit numbers.

    Nothing is merged across a space that starts a word, so each word is encoded
    once and remembered, as long as the encoder lives. A special token's string
    counts as that token.
    """

    def __init__(self, path: str):
        self.encoding, self.special = _vocabulary(path)
        self.known = Remembered(lambda word: self.whole(" " + word), _REMEMBERED)

    def whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __call__(self, text: str) -> bytes:
        if _DEPENDS.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.known.__getitem__, words))


def _pieces(batches, path: str, capacity: int):
    encode, end = Encoder(path), END_TOKEN.to_bytes(4, "little")
    for batch in batches:
        ids, columns = [], [[], [], [], []]
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            tokens = encode(text.as_py() or "") + end
            total, start = len(tokens) // 4, 0
            length = (total - 1) % capacity + 1
            for piece in range(-(-total // capacity)):
                ids.append(doc)
                for column, value in zip(columns, (piece, start, length, crc32(tokens[4 * start : 4 * (start + length)])), strict=True):
                    column.append(value)
                start, length = start + length, capacity
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(ids, batch.column(0).type), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32"])


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The fullest bin that holds the longest piece left: copies of each length.

    A subset-sum over bits: bit n is set when some pieces fill exactly n tokens.
    ``counts`` has the pieces left by length, longest first.
    """
    first = next(iter(counts))
    room = capacity - first
    reach, mask, steps = 1, (1 << room + 1) - 1, []
    for length, left in counts.items():
        if length > room:
            continue
        left, copies = min(left - (length == first), room // length), 1
        while left > 0 and not reach >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= reach << length * copies & mask
            left, copies = left - copies, 2 * copies
        if reach >> room & 1:
            break
    goal, chosen = reach.bit_length() - 1, {first: 1}
    for length, copies, before in reversed(steps):
        if not before >> goal & 1:
            chosen[length] = chosen.get(length, 0) + copies
            goal -= length * copies
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bins that use up all pieces: how often each combination of lengths occurs.

    A combination is repeated as long as its pieces last, so the number of
    different ones depends on the capacity, not on the number of pieces.
    """
    left, bins = dict(sorted(counts.items(), reverse=True)), []
    while left:
        chosen = fullest(left, capacity)
        times = min(left[length] // copies for length, copies in chosen.items())
        bins.append((times, chosen))
        for length, copies in chosen.items():
            left[length] -= times * copies
            if not left[length]:
                del left[length]
    return bins


def _slots(bins: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Where the pieces of each length go, by rank: length, first rank, copies a bin, first bin, place in the bin."""
    used, slots, sequence = {}, [], 0
    for times, chosen in bins:
        offset = 0
        for length, copies in chosen.items():
            slots.append((length, used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def _place(batches, slots: np.ndarray):
    keys = slots[:, 0] << 44 | slots[:, 1]
    for batch in batches:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        _, first, copies, sequence, offset = slots[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
        at = [sequence + (rank - first) // copies, offset + (rank - first) % copies * length]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, at)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack tokenised documents into as few sequences of ``capacity`` tokens as it can.

    ``docs`` needs doc_id and text; other columns are ignored. Null texts are
    empty. A document's ids end with the end token; only a document longer than
    a sequence is cut, into full pieces after a first one that may be shorter.
    Returns per piece doc_id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id and offset. ``tokenizer`` is a
    byte-level BPE file (.json, with its ranks as .tiktoken beside it) that every
    executor can read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = materialize(in_tasks(texts, partial(_pieces, path=tokenizer, capacity=capacity), kind)).frame
    # Ranks within a length: many pieces may share one, so each length is dealt out to several tasks.
    deals = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(deals)))
    counts = materialize(dealt.groupBy("length", "deal").agg(F.count(F.lit(1)).alias("n"))).frame
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "deal", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "deal").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("within", within - 1).join(before, ["length", "deal"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within")).alias("rank"))
    return in_tasks(ranked, partial(_place, slots=_slots(plan(totals, capacity))), f"{kind}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents table in sequences of 2048 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(table_path(tables, "documents")), os.path.join(folder, TOKENIZER_FILE))
