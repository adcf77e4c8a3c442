"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a table written to the shared
folder. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.decontamination import find_contamination
from gradelake.llm.language_id import UNDETERMINED, label_languages, learn
from gradelake.llm.packing import TOKENIZER_FILE, pack
from gradelake.llm.secrets import find_secrets, redacted
from gradelake.llm.shingle_join import near_duplicate_groups
from gradelake.operators.joins import materialize
from gradelake.workspace import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents that aren't rejected. Only the rejected ids are written, so Spark can ship them if they are few."""
    return docs.join(materialize(rejected.select("doc_id")).frame, "doc_id", "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, tables: str, languages: Collection[str] | None = None) -> DataFrame:
    """Fill in missing languages and drop documents without one: those that have no letters.

    With ``languages``, only documents in these stay. Where nothing can be learned,
    as no document is labelled, languages stay as they are and only texts without
    letters go. A doc_id that repeats has the language of its clearest text.
    """
    model = learn(docs)
    if not model.langs:
        return _without(docs, docs.where(~F.regexp_like(F.coalesce("text", F.lit("")), F.lit(r"\p{L}"))))
    found = label_languages(docs, model, with_spans=False).groupBy("doc_id").agg(F.max_by("lang_pred", "score").alias("__lang"))
    found = materialize(found).frame
    kept = _without(docs, found.where(~F.col("__lang").isin(*languages) if languages else F.col("__lang") == UNDETERMINED))
    # Only documents without a language need their own, so that usually few rows meet the texts.
    missing = materialize(found.join(docs.where("lang is null").select("doc_id").distinct(), "doc_id", "left_semi"))
    if not missing.rows:
        return kept
    return kept.join(missing.frame, "doc_id", "left").withColumn("lang", F.coalesce("lang", "__lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return _without(docs, near_duplicate_groups(docs).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold much of a benchmark item."""
    return _without(docs, find_contamination(docs, spark.read.parquet(table_path(tables, "benchmark"))).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials that look live; ``n_chars`` follows the text."""
    live = materialize(find_secrets(docs).where("n_live > 0").select("doc_id", F.col("live").alias("__live"))).frame
    text = F.when(F.col("__live").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("__live")))
    changed = docs.join(live, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("__live").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place each document's tokens in sequences of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; returns the placed pieces of the documents that stay."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables)).frame
    return docs
