"""Credentials in documents, told apart by who else has them.

A value that many owners or repositories carry is an example that was copied;
one that a single owner has is likely to be live. Everything runs as Spark SQL
functions: patterns find the candidates, and hashes of their values are counted
over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators.joins import materialize
from gradelake.workspace import table_path


@dataclass(frozen=True)
class Kind:
    """A kind of credential: its pattern, the group that holds the value, and the value's least length."""

    name: str
    pattern: str
    value: int
    least: int


#: Kinds in the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: From this many owners or repositories on, a value counts as a copied example.
WIDELY = 3
#: A value looks live if it has one different letter or digit for this many of its characters, and two at
#: least. That leaves out placeholders such as ``xxxxxx``; of long values no more than ``VARIED`` are asked.
CHARACTERS_EACH, VARIED = 8, 8
REDACTED = "[secret]"


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """Matches of one kind: start, kind number, end, start of the value and the value's hash.

    The pieces between the matches give the positions.
    """
    whole, value = (F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(g)) for g in (0, kind.value))
    pieces = F.transform(F.split(text, kind.pattern, -1), lambda p: F.length(p))
    matches = F.arrays_zip(whole.alias("whole"), value.alias("value"), pieces.alias("before"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value_start:int,hash:string,varied:boolean>>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["before"]
        end = start + F.length(m["whole"])
        letters = F.regexp_replace(F.lower(m["value"]), "^akia|[^a-z0-9]", "")
        asked = F.greatest(F.lit(2), F.least(F.lit(VARIED), F.ceil(F.length(letters) / CHARACTERS_EACH)))
        varied = F.size(F.array_distinct(F.split(letters, ""))) >= asked
        span = F.struct(
            start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), (end - F.length(m["value"])).alias("value_start"),
            F.sha2(m["value"], 256).alias("hash"), varied.alias("varied"),
        )
        kept = F.when(F.length(m["value"]) >= kind.least, F.array(span)).otherwise(empty)
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    matched = F.filter(matches, lambda m: m["whole"].isNotNull())
    spans = F.aggregate(matched, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(kind.pattern)), spans).otherwise(empty)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in KINDS], F.lit("live"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _is_kind(number: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == number


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "source", widely: int = WIDELY) -> DataFrame:
    """Credentials of each document, and which of them look live.

    ``docs`` needs doc_id (unique), text and the columns that name a document's
    owner and repository; other columns are ignored. Returns doc_id, n_assign,
    n_access, n_hex, base_sha256, spans (all matches, and a ``live`` span over
    each value that looks live), n_live, n_copied and live (start and end of each
    live value). Positions are code points, ends exclusive. Null texts are empty;
    documents without an owner count as one owner together. A value is a copied
    example when ``widely`` owners or repositories have it.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id", F.coalesce(owner, F.lit("")).alias("owner"), F.coalesce(repository, F.lit("")).alias("repository"),
        F.array_sort(F.concat(*[_spans(text, i, k) for i, k in enumerate(KINDS)])).alias("spans"),
    )
    found = materialize(found).frame
    each = found.where(F.size("spans") > 0).select("doc_id", "owner", "repository", F.explode("spans").alias("span")).select("*", F.col("span.hash").alias("hash"))
    owners, repositories = (F.count_distinct(c) for c in ("owner", "repository"))
    copied = materialize(each.groupBy("hash").agg(F.greatest(owners, repositories).alias("n")).where(F.col("n") >= widely).select("hash", F.lit(True).alias("copied"))).frame
    live = F.when(F.col("copied").isNull() & F.col("span.varied"), F.struct(F.col("span.value_start").alias("start"), F.lit(len(KINDS)).alias("kind"), F.col("span.end").alias("end")))
    judged = each.join(copied, "hash", "left").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(live)).alias("live"), F.count("copied").alias("n_copied")
    )
    result = found.select("doc_id", "spans").join(judged, "doc_id", "left")
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    live = F.coalesce("live", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    return result.select(
        "doc_id",
        *[F.size(F.filter("spans", _is_kind(i))).cast("long").alias(f"n_{k.name}") for i, k in enumerate(KINDS)],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat(base, live))).alias("spans"),
        F.size(live).cast("long").alias("n_live"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
        F.transform(live, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("live"),
    )


def redacted(text: Column, live: Column, mark: str = REDACTED) -> Column:
    """``text`` with each span of ``live`` (sorted by start) replaced by ``mark``; overlapping spans become one."""

    def cut(state: Column, s: Column) -> Column:
        gap = F.concat(state["out"], F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.when(s["start"] >= state["at"], gap).otherwise(state["out"]).alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    return F.aggregate(live, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), cut, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in the documents table; a document's source is its owner and repository."""
    return find_secrets(spark.read.parquet(table_path(tables, "documents")))
