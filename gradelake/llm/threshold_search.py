"""Exact nearest vectors by inner product: Fagin's threshold algorithm.

Vectors are divided into blocks. Each block has a list for each dimension, sorted
by value. A query reads its lists from their best ends; once no unread vector can
score above the query's k-th best, the block is done.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradelake.llm.vectors import usable, whole
from gradelake.workspace import ship_package, table_path

K = 20
#: Components become whole numbers: floor(SCALE * x).
SCALE = 64
#: Vectors and queries that one task compares. Every block of one kind is sent to each of the other, so large ones keep the shuffle small.
VECTOR_BLOCK, QUERY_BLOCK = 32768, 16384
#: Entries that a query reads from each list before the first look at the bound.
FIRST_DEPTH = 16


def top_scores(vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query and vector positions and scores of each query's ``k`` best vectors.

    A first look at the top of the lists gives a score that the k-th best reaches
    at least. The lists are then read down to where the threshold, the best score
    that an unread vector could have, falls below it. If they name every vector on
    the way, as they do in many dimensions, the query's scores come from a product
    with all vectors. Ties go to the first vector.
    """
    n, dims = vectors.shape
    largest = int(max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0)))
    exact = np.float32 if largest**2 * dims < 1 << 24 else np.float64 if largest**2 * dims < 1 << 53 else object
    order = np.argsort(vectors, axis=0, kind="stable")  # the sorted lists, smallest first
    vectors, queries = vectors.astype(exact), queries.astype(exact)
    lists = np.take_along_axis(vectors, order, axis=0)
    deepest = n // max(dims, 1) + 1  # from here on, lists name as many vectors as there are
    low, high = lists[:deepest].T, lists[::-1][:deepest].T
    found, whole = [], []

    def keep_best(q: int, named: np.ndarray, scores: np.ndarray) -> None:
        best = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) > k else np.arange(len(scores))
        best = best[np.argsort(-scores[best], kind="stable")[:k]]
        found.append((np.full(len(best), q), named[best], scores[best]))

    def read(weights: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        named = np.unique(np.concatenate([order[n - depth :, weights > 0].ravel(), order[:depth, weights < 0].ravel()]))
        return named, vectors[named] @ weights

    for q, weights in enumerate(queries):
        _, scores = read(weights, min(FIRST_DEPTH, n))
        if len(scores) >= k:
            reached = np.partition(scores, len(scores) - k)[len(scores) - k]
            thresholds = np.maximum(weights, 0) @ high + np.minimum(weights, 0) @ low  # after each depth
            depth = int(np.argmax(thresholds < reached)) + 1 if thresholds[-1] < reached else n
            if depth * np.count_nonzero(weights) < n:
                keep_best(q, *read(weights, depth))
                continue
        whole.append(q)
    for at in range(0, len(whole), 64):
        some = whole[at : at + 64]
        for q, scores in zip(some, queries[some] @ vectors.T, strict=True):
            keep_best(q, np.arange(n), scores)
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))


def nearest(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """The ``k`` best other vectors of each query, by inner product of whole numbers.

    ``vectors`` needs vec_id (integer, unique) and embedding; ``is_query`` picks
    the queries among them. Returns query_id, rank (from 1), vec_id and score; ties
    go to the smaller vec_id. A null vector, or one with null or non-finite
    components, takes no part; vectors of different lengths aren't compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = vectors.where(usable(F.col("embedding"))).select(
        "vec_id", whole(F.col("embedding"), scale).alias("codes"), F.size("embedding").alias("dims"), is_query.alias("is_query")
    )
    sizes = kept.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = (int(size // most) + 1 for size, most in zip(sizes, (VECTOR_BLOCK, QUERY_BLOCK), strict=True))
    # Every block of vectors meets every block of queries once.
    own, every = (lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))), (lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    candidates = kept.select("vec_id", "codes", "dims", own(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = kept.where("is_query").select("vec_id", "codes", "dims", own(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        left = left.sort_values("vec_id")
        codes = [np.stack(side["codes"].to_list()).reshape(len(side), -1) for side in (left, right)]
        query, vector, score = top_scores(*codes, k + 1)  # one more, as a query meets itself
        ids = right["vec_id"].to_numpy()[query], left["vec_id"].to_numpy()[vector]
        out = pd.DataFrame({"query_id": ids[0], "vec_id": ids[1], "score": score})
        return out[out["query_id"] != out["vec_id"]]

    keys = ["dims", "block", "query_block"]
    found = candidates.groupBy(keys).cogroup(queries.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of each one whose vec_id is divisible by 20."""
    return nearest(spark.read.parquet(table_path(tables, "embeddings")), F.col("vec_id") % 20 == 0)
