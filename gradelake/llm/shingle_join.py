"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Documents that can be similar enough first meet through keys. The sorted
shingle hashes of a document are divided into more segments than two linked
documents may have differences, so a linked pair has at least one equal
segment. In the groups that share segments, short marks of the sets tell most
pairs apart that can't link. What may still link is brought together once, and a
T-occurrence search over inverted lists (DivideSkip: merge the short lists, probe
the long ones) finds every link. No set of all pairs is ever built, and no partner
is left out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradelake.llm.components import connected_components
from gradelake.llm.words import Remembered, in_tasks, mixed, rows, shingles, word_hash
from gradelake.operators.joins import Materialized, materialize
from gradelake.workspace import table_path

#: Ratio of the largest to the smallest set size that share a division into segments.
LEVEL_RATIO = 1.7
#: Documents whose inverted lists one search holds.
BLOCK = 128
#: Documents whose marks are compared at once.
MARKS_BLOCK = 2048
#: Bytes of each shingle hash that a search compares; 40 bits tell a few documents' shingles apart.
HASH_BYTES = 5
#: Cost of probing a list, relative to merging one entry, in choosing how many lists are long.
PROBE_COST = 0.02


def _most_different(sizes: int, percent: int) -> int:
    """Most elements in which two sets of ``sizes`` elements together may differ."""
    return (100 - percent) * sizes // (100 + percent)


def segment_keys(sets: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set of hashes; different sets that link share at least one.

    Sets of similar size use the same number of segments. Where so many segments
    are empty that an equal one isn't certain, the smallest hashes are keys too.
    """
    n, keys = len(sets), []
    if n == 0:
        return np.empty(0, np.uint64)
    level = 0
    while int(LEVEL_RATIO ** (level + 1)) < n:
        level += 1
    largest = 100 * n // percent
    while level == 0 or int(LEVEL_RATIO**level) < largest or int(LEVEL_RATIO**level) < n:
        top = int(LEVEL_RATIO ** (level + 1))
        different = _most_different(n + min(top, largest), percent)
        if different:
            parts = _most_different(2 * top, percent) * 21 // 20 + 3
            segment = ((sets >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            keys.append(mixed(np.add.reduceat(mixed(sets), starts) + segment[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level)))
            if parts - len(starts) >= parts - different:
                keys.append(mixed(sets[: n - -(-percent * n // 100) + 1]))
        level += 1
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def parities(hashes: np.ndarray) -> bytes:
    """A mark of a set: for each of many equal ranges, whether it holds an odd number of the hashes.

    Two sets differ in at least as many elements as their marks in bits. There are
    two to four ranges for each hash.
    """
    bits = max(6, (2 * len(hashes) - 1).bit_length())
    held = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def _folded(marks: list[bytes], length: int) -> np.ndarray:
    """Marks of one length as they are with fewer ranges, ``length`` bytes each."""
    bits = np.unpackbits(np.frombuffer(b"".join(marks), np.uint8)).reshape(len(marks), 8 * length, -1)
    return np.packbits(np.bitwise_xor.reduce(bits, axis=2), axis=1).view(np.uint64)


def _summaries(batches, words: int, percent: int):
    hashes = Remembered(word_hash)
    for batch, (ids, texts) in rows(batches):
        sets = [shingles((t or b"").lower().split(), words, hashes) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([parities(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([segment_keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "digest", "mark", "keys"],
        )


def _shingle_sets(batches, words: int):
    hashes = Remembered(word_hash)
    for batch, (_, texts, *_rest) in rows(batches):
        sets = pa.array([_shortened(shingles((t or b"").lower().split(), words, hashes)) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets, *batch.columns[2:]], names=["doc_id", "shingles", *batch.schema.names[2:]])


def _shortened(hashes: np.ndarray) -> bytes:
    """The leading bytes of sorted hashes; they stay in order."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _restored(short: bytes) -> np.ndarray:
    whole = np.zeros((len(short) // HASH_BYTES, 8), np.uint8)
    whole[:, :HASH_BYTES] = np.frombuffer(short, np.uint8).reshape(-1, HASH_BYTES)
    return np.unique(whole.view(">u8").ravel().astype(np.uint64))


class InvertedLists:
    """For each shingle, the positions of the sets that hold it, in order."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], np.int64)
        values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        order = np.argsort(values, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.values, starts = np.unique(values[order], return_index=True)
        self.bounds = np.append(starts, len(values))

    def search(self, query: np.ndarray, percent: int, known: Callable[[int], bool] = lambda owner: False) -> list[int]:
        """Positions of the sets that link with ``query`` (DivideSkip), but those already ``known``.

        A link needs at least ``least`` common shingles. The longest lists are
        set aside; the others are merged, and only sets that occur in enough of
        them are looked up in the long lists.
        """
        at = np.minimum(np.searchsorted(self.values, query), len(self.values) - 1)
        at = at[self.values[at] == query]
        least = -(-percent * len(query) // 100)
        if len(at) < max(least, 1):
            return []
        at = at[np.argsort(self.bounds[at + 1] - self.bounds[at], kind="stable")]
        longest = int(self.bounds[at[-1] + 1] - self.bounds[at[-1]])
        n_long = min(least - 1, int(least / (PROBE_COST * np.log2(longest + 1) + 1)))
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        lengths = self.bounds[short + 1] - self.bounds[short]
        entries = np.repeat(self.bounds[short + 1] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        owners, counts = np.unique(self.owners[entries], return_counts=True)
        sizes = self.sizes[owners]
        near = 100 * np.minimum(sizes, len(query)) >= percent * np.maximum(sizes, len(query))
        enough = near & (counts >= least - n_long)
        found = []
        for owner, common, size in zip(owners[enough].tolist(), counts[enough].tolist(), sizes[enough].tolist(), strict=True):
            if known(owner):
                continue
            common += self._probe(long, owner)
            if 100 * common >= percent * (size + len(query) - common):
                found.append(owner)
        return found

    def _probe(self, lists: np.ndarray, owner: int) -> int:
        """How many of ``lists`` hold the set ``owner``, by binary search of their shingles in it."""
        own, wanted = self.sets[owner], self.values[lists]
        at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
        return int(np.count_nonzero(own[at] == wanted))


def possible_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs (u, v) that connect all documents of one group that may be linked, by their marks.

    Rows have doc_id, side (which of two blocks), n_shingles and mark. Where the
    group has two blocks, only pairs across them count.
    """
    ids, side, sizes = (group[c].to_numpy() for c in ("doc_id", "side", "n_shingles"))
    across = side.min() != side.max()
    lengths = group["mark"].map(len).to_numpy()
    part, links = np.arange(len(ids)), []
    for length in np.unique(lengths):
        # Sets that link are of similar size, and so are their marks.
        similar = [np.flatnonzero(lengths == n) for n in np.unique(lengths) if length <= n < 200 * length / percent]
        marks, at = np.concatenate([_folded(group["mark"].iloc[rows].to_list(), length) for rows in similar]), np.concatenate(similar)
        for i, own in enumerate(similar[0]):
            others = at[i + 1 :]
            different = np.bitwise_count(marks[i + 1 :] ^ marks[i]).sum(axis=1, dtype=np.int64)
            may = (different <= _most_different(sizes[others] + sizes[own], percent)) & (part[others] != part[own])
            if across:
                may &= side[others] != side[own]
            found, first = np.unique(part[others[may]], return_index=True)
            if len(found):
                links += [(ids[own], ids[j]) for j in others[may][first]]
                part[np.isin(part, found)] = part[own]
    return pd.DataFrame(links, columns=["u", "v"], dtype="int64")


def linked(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (u, v) that connect all linked documents of one group.

    Rows have doc_id, side (which of two blocks) and shingles. Where the group
    has two blocks, only pairs across them count. At most one link fewer than
    there are documents comes back: enough to connect them.
    """
    ids = group["doc_id"].to_numpy()
    sets = [_restored(s) for s in group["shingles"]]
    side = group["side"].to_numpy()
    across = side.min() != side.max()
    indexed = np.flatnonzero(side == side.max())
    lists = InvertedLists([sets[i] for i in indexed])
    root = list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i in np.flatnonzero(side == side.min()) if across else range(len(ids)):
        for j in lists.search(sets[i], percent, lambda j, i=int(i): top(int(indexed[j])) == top(i)):
            a, b = top(int(i)), top(int(indexed[j]))
            if a != b:
                root[b] = a
                links.append((ids[i], ids[indexed[j]]))
    return pd.DataFrame(links, columns=["u", "v"], dtype="int64")


def _meeting_places(met: Materialized, block: int) -> DataFrame:
    """Per document of ``met`` (group, doc_id), the places where it meets all others of its groups.

    Small groups share a place with others; large ones are searched block against block.
    """
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks")
    large = materialize(met.frame.groupBy("group").agg(blocks).where("blocks > 1")).frame
    shared = F.pmod(F.xxhash64("group"), F.lit(met.rows // block + 1))
    place = F.when(F.col("blocks").isNull(), shared).otherwise(F.col("group")).alias("place")
    places = F.collect_set(F.struct(place, F.coalesce("blocks", F.lit(1)).alias("blocks"))).alias("places")
    return met.frame.join(large, "group", "left").groupBy("doc_id").agg(places)


def _search(placed: DataFrame, function: Callable[[pd.DataFrame, int], pd.DataFrame], percent: int) -> DataFrame:
    """The pairs (u, v) that ``function`` finds among the documents of each place, block against block."""
    rest = [c for c in placed.columns if c != "places"]
    placed = placed.select(*rest, F.inline("places"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select(*rest, "place", "blocks", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), F.col("own").alias("side"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        return function(group, percent)

    return pairs.groupBy("place", "blocks", "a", "b").applyInPandas(search, "u long, v long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id (integer, unique) and text; other columns are ignored.
    Words are separated by ASCII white space, and A-Z count as a-z. Returns per
    document doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links. Null texts and texts without words have no shingles and link with
    nothing. Equal sets always link. Very long texts are used whole.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = "doc_id long, n_shingles long, digest binary, mark binary, keys array<long>"
    summaries = materialize(in_tasks(texts, partial(_summaries, words=words, percent=percent), kind))
    each = materialize(summaries.frame.drop("keys")).frame
    # Equal sets are one node from here on: the smallest doc_id that has the set.
    first = materialize(each.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))).frame
    # The other ids are written first: if they are few, Spark ships them instead of shuffling all keys.
    copies = materialize(each.where("digest is not null").select("doc_id").join(first.select(F.col("node").alias("doc_id")), "doc_id", "left_anti")).frame
    nodes = summaries.frame.where("digest is not null and doc_id is not null").select("doc_id", "keys").join(copies, "doc_id", "left_anti")
    keyed = nodes.select("doc_id", F.explode("keys").alias("key")).withColumn("group", F.min("doc_id").over(Window.partitionBy("key")))
    guests = materialize(keyed.where("group <> doc_id").select("group", "doc_id").distinct()).frame
    summaries.discard()
    met = materialize(guests.union(guests.select("group", F.col("group").alias("doc_id")).distinct()))
    marks = each.select("doc_id", "n_shingles", "mark").join(_meeting_places(met, MARKS_BLOCK), "doc_id")
    near = materialize(connected_components(materialize(_search(marks, possible_links, percent)).frame)).frame
    # All links of a document lie among those it is connected with here. If these are few, they need to meet only once.
    many = materialize(near.groupBy("component").count().where(F.col("count") > block).select("component"))
    together = near.select(F.col("component").alias("group"), F.col("node").alias("doc_id"))
    if many.rows:
        crowded = near.join(many.frame, "component", "left_semi").withColumnRenamed("node", "doc_id")
        apart = met.frame.join(crowded, "doc_id").select(F.xxhash64("group", "component").alias("group"), "doc_id")
        together = together.join(many.frame.withColumnRenamed("component", "group"), "group", "left_anti").union(apart)
    places = materialize(_meeting_places(materialize(together), block)).frame
    sets = texts.join(places, "doc_id").select("doc_id", "text", "places")
    sets = in_tasks(sets, partial(_shingle_sets, words=words), "doc_id long, shingles binary, places array<struct<place:long,blocks:int>>")
    groups = materialize(connected_components(materialize(_search(sets, linked, percent)).frame)).frame
    node = materialize(
        first.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    ).frame
    return each.select("doc_id", "n_shingles", "digest").join(node, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the documents table: four-word shingles, similarity 0.85."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables, "documents")), words=4, percent=85)
