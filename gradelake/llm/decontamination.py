"""Benchmark decontamination: passages of test items found in documents.

The items' word windows form one Aho-Corasick automaton. Each document is
normalised and scanned once; hits are mapped back to the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache, partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.words import in_tasks, rows
from gradelake.workspace import table_path

#: Consecutive words of an item that count as copied.
WINDOW = 13
#: A document is contaminated when at least one word in this many is copied.
ONE_IN = 20
#: Bytes of item text that one automaton holds; more items take further scans.
AUTOMATON_BYTES = 16 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Bytes of words, with A-Z as a-z; all others become spaces.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or _WORD.match(bytes([c])) else 32 for c in range(256))


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


def _pattern(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


@lru_cache(maxsize=2)
def _automaton(items: tuple, window: int) -> ahocorasick.Automaton:
    """Windows of all items; each knows its number of words and its items."""
    owners = defaultdict(set)
    for item, text in items:
        words = normal_words(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            owners[_pattern(words[i : i + window])].add(item)
    automaton = ahocorasick.Automaton()
    for text, found in owners.items():
        automaton.add_word(text, (text.count(" ") - 1, found))
    automaton.make_automaton()
    return automaton


def hits(words: list[bytes], automaton) -> tuple[list[list[int]], set]:
    """Runs of copied words (first and last word, joined where they touch), and the items found."""
    runs, found, spaces = [], set(), None
    if not len(automaton) or not words:
        return runs, found
    text = _pattern(words)
    for end, (length, items) in automaton.iter(text):
        if spaces is None:
            spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
        last = int(np.searchsorted(spaces, end)) - 1
        first = last - length + 1
        found |= items
        while runs and runs[-1][1] >= first - 1:
            first = min(first, runs.pop()[0])
        runs.append([first, last])
    return runs, found


def original_spans(text: bytes, runs: list[list[int]]) -> list[dict]:
    """Runs of words as code-point positions of the text as it was."""
    places = [m.span() for m in _WORD.finditer(text)]
    return [{"start": len(text[: places[a][0]].decode()), "end": len(text[: places[b][1]].decode())} for a, b in runs]


def _scan(batches, items: tuple, window: int):
    automaton = _automaton(items, window)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    runs_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    for batch, (_, texts) in rows(batches):
        counts, runs, found, places = [], [], [], []
        for text in texts:
            words = normal_words(text)
            hit, owners = hits(words, automaton)
            counts.append(len(words))
            runs.append([{"first": a, "last": b} for a, b in hit])
            found.append([o for o in owners if o is not None])
            places.append(original_spans(text, hit) if hit else [])
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, runs_type), pa.array(found, pa.list_(pa.string())), pa.array(places, spans)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "items", "spans"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = ONE_IN, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Words of each document that stand in ``window`` consecutive words of a benchmark item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Words are runs of digits, letters a-z in either case and
    all characters beyond ASCII. An item with fewer words is one window; an item
    without words is never found. Returns doc_id, n_words, n_hit, n_items,
    items_sha256 (of the sorted item ids), contaminated and spans (code points of
    the copied passages). Null texts have no words; repeated items count once;
    an item without an id marks words but isn't counted. An empty benchmark finds
    nothing.

    Items reach the tasks in parts of about ``automaton_bytes``, each of which
    scans all documents, so a benchmark may have any size.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // automaton_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = "doc_id long, n_words long, runs array<struct<first:long,last:long>>, items array<string>, spans array<struct<start:long,end:long>>"
    scans = []
    for i in range(parts):
        own = tuple((r.item_id, bytes(r.text)) for r in items.where(part == i).distinct().collect())
        scans.append(in_tasks(texts, partial(_scan, items=own, window=window), kind))
    found = reduce(DataFrame.union, scans)
    if parts > 1:
        merged = [F.flatten(F.collect_list(c)).alias(c) for c in ("runs", "items", "spans")]
        found = found.groupBy("doc_id").agg(F.first("n_words").alias("n_words"), *merged)
    words = F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))
    names = F.array_sort(F.array_distinct("items"))
    out = found.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        F.array_sort(F.array_distinct("spans")).alias("spans"),
    )
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Contamination of every document by the benchmark table's items."""
    docs, benchmark = (spark.read.parquet(table_path(tables, t)) for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark)
