"""Chat formatting: the best path through each reply tree as one training text.

Self-joins that double the distance at each step find how every message hangs on
its root, so the number of steps grows with the logarithm of the depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradelake.llm.words import in_tasks, rows
from gradelake.operators.joins import materialize

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts a model learns to write.
LEARNED = "assistant"

_TURN = re.compile(r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n", re.S)


def escaped(text: str) -> str:
    """Text in which no control string occurs; ``unescaped`` gives the original."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def formatted(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation as one text, and the spans in it that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escaped(role).replace("\n", "\\\n") + "\n", escaped(text)
        parts += [head, body, END, "\n"]
        if role == LEARNED:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_back(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    return [(unescaped(role), unescaped(body)) for role, body in _TURN.findall(text)]


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the best root-to-leaf paths of each reply tree.

    ``messages`` needs tree_id, message_id (unique within its tree), parent_id and
    score. A path ranks by the mean score of its messages, nulls as 0, and ties go
    to the smaller leaf. Returns tree_id, leaf_id, message_id and depth for the
    ``branches`` best paths. A message whose parent is null or missing is a root;
    messages that reply to each other in a circle hang on no root and have no path.
    """
    own = materialize(messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))).frame
    parents = own.select("tree_id", F.col("message_id").alias("above"))
    known = own.withColumnRenamed("parent_id", "above").join(parents.withColumn("known", F.lit(True)), ["tree_id", "above"], "left")
    jump = materialize(known.select("tree_id", "message_id", F.when(F.col("known"), F.col("above")).alias("above"), F.lit(1).alias("n"), F.col("score").alias("sum"))).frame
    jumps, open_before = [], None
    while (still_open := jump.where("above is not null").count()) and still_open != open_before:
        jumps.append(jump)
        higher = jump.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("n").alias("n2"), F.col("sum").alias("sum2"))
        joined = jump.join(higher, ["tree_id", "above"], "left")
        total = [(F.col(c) + F.coalesce(f"{c}2", F.lit(0))).alias(c) for c in ("n", "sum")]
        jump, open_before = materialize(joined.select("tree_id", "message_id", F.col("next").alias("above"), *total)).frame, still_open
    replied = own.where("parent_id is not null").select("tree_id", F.col("parent_id").alias("message_id"))
    leaves = jump.where("above is null").join(replied, ["tree_id", "message_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc(F.col("sum") / F.col("n")), "message_id"))
    path = leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
    path = path.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.col("n").cast("long").alias("depth"))
    for k in reversed(range(len(jumps))):
        higher = path.join(jumps[k].where("above is not null").select("tree_id", "message_id", "above"), ["tree_id", "message_id"])
        path = materialize(path.union(higher.select("tree_id", "leaf_id", "above", F.col("depth") - 2**k))).frame
    return path


def _format(batches: Iterable[pa.RecordBatch]):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch, (*_, turns) in rows(batches):
        texts = [formatted((t["role"], t["text"]) for t in turn) for turn in turns]
        spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in texts], kind)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([t for t, _ in texts], pa.string()), spans], names=["tree_id", "leaf_id", "formatted", "loss"])


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Each chosen path of the reply trees as one conversation.

    ``messages`` has the columns of ``best_paths``, role and text; nulls there are
    empty. Returns tree_id, leaf_id, formatted and loss (spans of the assistant's
    texts in it, as code points).
    """
    path = best_paths(messages, branches)
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = path.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id")
    whole = turns.agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return in_tasks(whole, _format, "tree_id long, leaf_id long, formatted string, loss array<struct<start:long,end:long>>")


def as_trees(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees: each row answers the one before it.

    Rows follow their turn, nulls first; rows with the same turn follow role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    placed = conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text")
    return placed.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def _summarise(batches: Iterable[pa.RecordBatch]):
    for batch, (_, texts, spans) in rows(batches):
        turns = [read_back(t) for t in texts]
        learned = ["".join(unescaped(t[s["start"] : s["end"]]) for s in own) for t, own in zip(texts, spans, strict=True)]
        columns = [
            pa.array([len(t) for t in turns], pa.int64()),
            pa.array([sha256("".join(f"{role}\n{text}\n" for role, text in t).encode()).hexdigest() for t in turns]),
            pa.array([len(t) for t in learned], pa.int64()),
            pa.array([sha256(t.encode()).hexdigest() for t in learned]),
            pa.array([len(t) for t in texts], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Returns per conversation conv_id, n_turns, turns_sha256 (each turn's role and
    text, a line feed after either), loss_chars and loss_sha256 (the texts under the
    loss mask) and formatted_chars.
    """
    done = format_trees(as_trees(conversations)).select("tree_id", "formatted", "loss")
    return in_tasks(done, _summarise, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
