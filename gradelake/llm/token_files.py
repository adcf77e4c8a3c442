"""Token ids of documents in plain binary files, with an index for access by key.

A file holds the ids of its documents one after the other, as little-endian
16-bit numbers (32-bit ones for vocabularies that need them), so training code can
map it into memory. After them come the documents' keys, their numbers of ids and
how many documents there are. Files follow each other in the order of the keys.

The index is a minimal perfect hash: each key has a slot of its own and no slot is
left over. Slots hold where a document's ids are and a fingerprint of its key,
which tells other keys apart. Finding a document takes the same few steps however
many there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradelake.llm.packing import TOKENIZER_FILE, Encoder
from gradelake.llm.words import in_tasks, mixed
from gradelake.operators.joins import materialize
from gradelake.workspace import fresh_path, ship_package, table_path

#: Follows each document.
END_TOKEN = 2
#: Bytes of text whose ids go to one file.
FILE_TEXT = 32 << 20
#: Keys that share one row of the index, on average.
BUCKET_KEYS = 50_000
#: Bits for each key that a level of the hash has yet to place.
BITS_A_KEY = 2

_DIRECTORY = "key long, file int, first long, n_tokens long"


# --- Minimal perfect hash -------------------------------------------------------------------------------------------


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where keys fall in one level; ``hashes`` has two 64-bit numbers a key."""
    return mixed(hashes[:, 0] ^ mixed(hashes[:, 1] + np.uint64(level + 1))) % np.uint64(size)


def perfect_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the levels and, over all of them, whether a bit belongs to a key.

    Keys alone at their place of a level own it; the others try the next level.
    """
    sizes, bits, left = [], [], hashes
    while len(left):
        if len(sizes) == 200:
            raise ValueError("two keys have the same hashes")
        size = BITS_A_KEY * len(left)
        at = _places(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[at]]
    return np.array(sizes, np.int64), np.concatenate([*bits, np.zeros(0, bool)])


def slots(hashes: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot of each key; one that isn't in the index has any slot, or -1."""
    rank, found = np.cumsum(bits) - 1, np.full(len(hashes), -1)
    left, start = np.arange(len(hashes)), 0
    for level, size in enumerate(sizes.tolist()):
        at = start + _places(hashes[left], level, size).astype(np.int64)
        own = bits[at]
        found[left[own]] = rank[at[own]]
        left, start = left[~own], start + size
    return found


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes[:, 1] ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.int64)


def _hashed(keys: DataFrame, buckets: Column | int) -> DataFrame:
    """Keys with two hashes and the row of the index that they belong to."""
    buckets = buckets if isinstance(buckets, Column) else F.lit(buckets)
    return keys.withColumns({"hash1": F.xxhash64("key"), "hash2": F.xxhash64("key", F.lit(1)), "bucket": F.pmod(F.hash("key"), buckets).cast("int")})


def _hashes(table: pd.DataFrame) -> np.ndarray:
    return table[["hash1", "hash2"]].to_numpy(np.int64).view(np.uint64)


def _index_row(table: pd.DataFrame) -> pd.DataFrame:
    hashes = _hashes(table)
    sizes, bits = perfect_hash(hashes)
    order = np.argsort(slots(hashes, sizes, bits))
    row = {"bucket": table["bucket"].iloc[0], "sizes": sizes, "bits": np.packbits(bits).tobytes(), "fingerprints": _fingerprints(hashes)[order]}
    return pd.DataFrame([row | {c: table[c].to_numpy()[order] for c in ("file", "first", "n_tokens")}])


def _looked_up(keys: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Keys that the index knows, with where their ids are."""
    columns = ["key", "file", "first", "n_tokens"]
    if keys.empty or index.empty:
        return pd.DataFrame({c: [] for c in columns}, dtype="int64")
    row, hashes = index.iloc[0], _hashes(keys)
    sizes = np.asarray(row["sizes"])
    at = slots(hashes, sizes, np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool))
    known = (at >= 0) & (np.asarray(row["fingerprints"])[at] == _fingerprints(hashes))
    return pd.DataFrame({"key": keys["key"].to_numpy()[known]} | {c: np.asarray(row[c])[at[known]] for c in columns[1:]})


# --- Files ----------------------------------------------------------------------------------------------------------


def _encoded(batches, tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """All documents of a task as the content of one file."""
    encode = Encoder(tokenizer)
    kind = np.dtype("<u2" if encode.encoding.max_token_value < 1 << 16 else "<u4")
    ids, keys, counts, last = [], [], [], np.array([end], kind).tobytes()
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = np.frombuffer(encode(text.as_py() or ""), "<u4")
            ids += [own.astype(kind).tobytes(), last]
            keys.append(key)
            counts.append(len(own) + 1)
    if keys:
        tail = [np.array(keys, "<i8").tobytes(), np.array(counts, "<i8").tobytes(), np.array([len(keys), kind.itemsize], "<i8").tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(ids + tail)], pa.binary())], names=["content"])


def _tail(content: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys, numbers of ids and bytes of an id; a line feed ends the file."""
    count, width = np.frombuffer(content[-17:-1], "<i8").tolist()
    both = np.frombuffer(content[-17 - 16 * count : -17], "<i8")
    return both[:count], both[count:], width


def _directory(batches) -> Iterator[pa.RecordBatch]:
    """Where each key's ids are in its file; documents with the same key count as one."""
    for batch in batches:
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            keys, counts, _ = _tail(content.as_py())
            new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            first = np.cumsum(counts) - counts
            columns = [keys[new], np.full(len(new), file, np.int32), first[new], np.add.reduceat(counts, new)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["key", "file", "first", "n_tokens"])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in a folder, numbered in the order of their keys."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/ids").where("length > 0")
    return found.select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int").alias("file"), "content")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END_TOKEN, file_text: int = FILE_TEXT) -> None:
    """Write the ids of documents to ``folder``/ids, in ascending order of doc_id, and their index to ``folder``/index.

    ``docs`` needs doc_id (a whole number) and text; other columns are ignored. A
    null text is empty and has only the ``end`` id. Documents with the same doc_id
    are found as one, their ids after each other. Those without a doc_id could never
    be found and are left out. A document stands in one file however long it is;
    files hold about ``file_text`` bytes of text otherwise.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows, size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    ranges = texts.repartitionByRange((size or 0) // file_text + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    content = in_tasks(ranges, partial(_encoded, tokenizer=tokenizer, end=end), "content binary")
    content.select(F.col("content").cast("string")).write.mode("overwrite").option("compression", "none").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(f"{folder}/ids")
    places = materialize(in_tasks(_files(spark, folder), _directory, _DIRECTORY)).frame
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = rows // BUCKET_KEYS + 1
    places.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")).select("file", before.alias("before"), F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(f"{folder}/files")
    kind = "bucket int, sizes array<long>, bits binary, fingerprints array<long>, file array<int>, first array<long>, n_tokens array<long>"
    _hashed(places, buckets).groupBy("bucket").applyInPandas(_index_row, kind).write.mode("overwrite").parquet(f"{folder}/index")


def _read(places: pd.DataFrame, files: pd.DataFrame) -> pd.DataFrame:
    """The ids at some places of one file, as little-endian 32-bit numbers."""
    if places.empty:
        return pd.DataFrame({"key": [], "start": [], "n_tokens": [], "ids": []})
    content = files["content"].iloc[0]
    width = _tail(content)[2]
    ids = [np.frombuffer(content, f"<u{width}", n, first * width).astype("<u4").tobytes() for first, n in zip(places["first"], places["n_tokens"], strict=True)]
    return pd.DataFrame({"key": places["key"], "start": places["before"] + places["first"], "n_tokens": places["n_tokens"], "ids": ids})


def read_documents(keys: DataFrame, folder: str) -> DataFrame:
    """Look up documents by ``keys`` (doc_id) in what ``write_token_files`` wrote.

    Returns doc_id, start (the ids of all documents before it), n_tokens and ids
    (little-endian 32-bit numbers, the end id included). Keys that aren't there give
    no row, but for one in four thousand million that another's fingerprint fits.
    Only the rows of the index and the files that hold some of the keys are used.
    """
    spark = keys.sparkSession
    ship_package(spark)
    files = spark.read.parquet(f"{folder}/files")
    buckets = files.agg(F.max("buckets")).first()[0] or 1
    wanted = _hashed(keys.select(F.col("doc_id").cast("long").alias("key")), buckets)
    index = spark.read.parquet(f"{folder}/index")
    places = wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(_looked_up, _DIRECTORY)
    places = places.join(files.select("file", "before"), "file")
    read = places.groupBy("file").cogroup(_files(spark, folder).groupBy("file")).applyInPandas(_read, "key long, start long, n_tokens long, ids binary")
    return read.withColumnRenamed("key", "doc_id")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, None if there is none: one row of the index and one part of one file are read."""
    buckets = spark.read.parquet(f"{folder}/files").agg(F.max("buckets")).first()[0] or 1
    key = _hashed(spark.range(1).select(F.lit(doc_id).cast("long").alias("key")), buckets).toPandas()
    found = _looked_up(key, spark.read.parquet(f"{folder}/index").where(F.col("bucket") == int(key["bucket"].iloc[0])).toPandas())
    if found.empty:
        return None
    place, hadoop = found.iloc[0], spark.sparkContext._jvm.org.apache.hadoop.fs
    system = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    (file,) = system.globStatus(hadoop.Path(f"{folder}/ids/part-{int(place['file']):05d}*"))
    stream = system.open(file.getPath())
    try:
        copy = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray
        stream.seek(file.getLen() - 9)
        width = int.from_bytes(copy(stream, 8), "little")
        stream.seek(int(place["first"]) * width)
        return np.frombuffer(copy(stream, int(place["n_tokens"]) * width), f"<u{width}").astype(np.uint32)
    finally:
        stream.close()


def stored_documents(spark: SparkSession, tables: str, folder: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table's ids to files and read every document back by its key.

    ``folder`` defaults to a new one in the shared folder, ``tokenizer_dir`` to TOKENIZER_DIR.
    """
    docs = spark.read.parquet(table_path(tables, "documents"))
    folder = (folder or fresh_path(spark, "token_files")).rstrip("/")
    write_token_files(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), folder)
    found = read_documents(docs.select("doc_id").distinct(), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
