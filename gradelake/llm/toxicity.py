"""Toxicity of documents: two Kneser-Ney language models, one for each label.

Both models predict the characters of words from those before them. What neither
has seen often they take from the same backoff distribution, counted over the
different words of the whole corpus, so rare expressions don't tip the balance.
Toxic text is ordinary text with some toxic expressions in it: each of its words
comes from the toxic model with a small probability and else from the ordinary
one. A document's score compares its log-likelihoods as toxic and as ordinary
text, each divided by its number of words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.words import REMEMBERED, in_tasks, rows
from gradelake.operators.joins import materialize
from gradelake.workspace import table_path

#: Characters that the models of the labels look at together.
ORDER = 6
#: Characters that the shared backoff distribution looks at together.
BACKOFF_ORDER = 3
#: Taken off each count and given to the next shorter context.
DISCOUNT = 0.9
#: Probability of each character where nothing is known.
UNKNOWN = 1 / 200
#: Share of a toxic document's words that are toxic expressions.
TOXIC_SHARE = 0.02
#: Labelled documents of each class learned from, at most.
SAMPLE = 3_000
#: One labelled document in this many sets the threshold instead of the counts.
CALIBRATION = 5

#: Letters a-z and all bytes beyond ASCII; others become spaces.
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Weight of a character in a gram's hash for each one after it, and its inverse in 64 bits.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()


def _by_words(texts: list[str | None], most: int = 200_000) -> Iterator[list[list[bytes]]]:
    """The words of each text, some texts at a time."""
    part, size = [], 0
    for text in texts:
        part.append(_words(text))
        size += len(part[-1])
        if size >= most:
            yield part
            part, size = [], 0
    yield part


class Grams:
    """Hashes of what ends at each character of words, one word after the other.

    A word begins with the space before it and ends with the one after it.
    ``first`` is the place of each word's first character.
    """

    def __init__(self, words: list[bytes]):
        text = b" ".join([b"", *words, b""]).decode("utf-8", "replace")
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        spaces = np.flatnonzero(self.codes == 32)
        self.first, self.sizes = spaces[:-1], np.diff(spaces)
        self.place = np.arange(1, len(self.codes)) - np.repeat(self.first, self.sizes)

    def last(self, order: int) -> np.ndarray:
        """The last ``order`` characters, or fewer back to the start of the word."""
        total = self.codes[1:].copy()
        for back in range(1, order):
            here = np.flatnonzero(self.place >= back)
            total[here] += self.codes[here + 1 - back] * np.uint64(pow(_FACTOR, back, 1 << 64))
        return total

    def before(self, last: np.ndarray) -> np.ndarray:
        """The same without the character itself."""
        return (last - self.codes[1:]) * _INVERSE


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _class_counts(batches: Iterable[pa.RecordBatch]):
    """Grams of each label's documents with what precedes and ends them; a document counts a word once."""
    words = defaultdict(Counter)
    for _, (toxic, texts) in rows(batches):
        for label, text in zip(toxic, texts, strict=True):
            words[label].update(set(_words(text)))
    for label, counted in words.items():
        found = Grams(list(counted))
        last, n = found.last(ORDER), np.repeat(np.fromiter(counted.values(), np.int64, len(counted)), found.sizes)
        grams, at, group = np.unique(last, return_index=True, return_inverse=True)
        columns = [grams, found.before(last)[at], found.last(BACKOFF_ORDER)[at]]
        counts = np.bincount(group, n, len(grams)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), label, np.int32)), *map(_signed, columns), pa.array(counts)], names=["toxic", "gram", "before", "ending", "n"])


def _distinct_words(batches: Iterable[pa.RecordBatch]):
    """Words of the texts; most repeats within a task are left out."""
    seen: set[bytes] = set()
    for _, (texts,) in rows(batches):
        for part in _by_words(texts):
            new = {w for words in part for w in words} - seen
            yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.binary())], names=["word"])
            seen |= new
            if len(seen) > REMEMBERED:
                seen.clear()


def _backoff_counts(batches: Iterable[pa.RecordBatch]):
    """How often each run of characters stands in different words, with what precedes and what ends it."""
    for _, (words,) in rows(batches):
        found = Grams(words)
        rest = np.zeros(len(found.place), np.uint64)
        for length in range(1, BACKOFF_ORDER + 1):
            last = found.last(length)
            whole = np.flatnonzero(found.place >= length - 1)
            grams, at, counts = np.unique(last[whole], return_index=True, return_counts=True)
            columns = [grams, found.before(last)[whole][at], rest[whole][at]]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), length, np.int32)), *map(_signed, columns), pa.array(counts)], names=["length", "gram", "before", "rest", "n"])
            rest = last


def backoff_distribution(words: DataFrame) -> DataFrame:
    """(gram, p): the probability of a gram's last character after the others.

    ``words`` has each different ``word`` of the corpus once, so a character that
    follows in few words stays improbable however often these occur. Shorter
    contexts smooth longer ones.
    """
    kind = "length int, gram long, before long, rest long, n long"
    counts = materialize(in_tasks(words, _backoff_counts, kind).groupBy("length", "gram", "before", "rest").agg(F.sum("n").alias("n"))).frame
    after = counts.groupBy("length", "before").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    counts = counts.join(after, ["length", "before"])
    levels = []
    for length in range(1, BACKOFF_ORDER + 1):
        own, lower = counts.where(F.col("length") == length), F.lit(UNKNOWN)
        if levels:
            own, lower = own.join(levels[-1].select(F.col("gram").alias("rest"), F.col("p").alias("lower")), "rest"), F.col("lower")
        levels.append(own.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * lower) / F.col("total")).alias("p")))
    return reduce(DataFrame.union, levels)


def class_ratios(counted: DataFrame, backoff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log-likelihood ratios (gram, value) of grams seen with a label, and of others by what stands before.

    ``counted`` has toxic, gram, before, ending and n. Each label's model takes
    ``DISCOUNT`` off its counts and shares that out by the backoff distribution.
    """
    by_label = [F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)]
    wide = counted.groupBy("gram", "before", "ending").agg(*by_label)
    sums = [f(k) for k in (0, 1) for f in (lambda k: F.sum(f"n{k}").alias(f"total{k}"), lambda k: F.count_if(F.col(f"n{k}") > 0).alias(f"kinds{k}"))]
    left = [F.coalesce(F.try_divide(F.col(f"kinds{k}") * DISCOUNT, F.col(f"total{k}")), F.lit(1.0)).alias(f"left{k}") for k in (0, 1)]
    contexts = materialize(wide.groupBy("before").agg(*sums).select("*", *left)).frame
    joined = wide.join(contexts, "before").join(backoff.withColumnRenamed("gram", "ending"), "ending", "left")
    own = [
        F.coalesce(F.try_divide(F.greatest(F.col(f"n{k}") - DISCOUNT, F.lit(0.0)), F.col(f"total{k}")), F.lit(0.0)) + F.col(f"left{k}") * F.coalesce("p", F.lit(UNKNOWN))
        for k in (0, 1)
    ]
    seen = joined.select("gram", F.log(own[1] / own[0]).alias("value"))
    return seen, contexts.select(F.col("before").alias("gram"), F.log(F.col("left1") / F.col("left0")).alias("value"))


def _nothing() -> tuple[np.ndarray, np.ndarray]:
    return np.empty(0, np.uint64), np.empty(0)


def _sorted(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Grams and their values, in order; two numbers for each gram of the sample."""
    table = values.toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], table["value"].to_numpy()[order]


@dataclass
class ToxicityModel:
    """What each character adds to the log-likelihood ratio, by what stands before it.

    Until it is calibrated, a document without telling words scores below one half.
    """

    seen: tuple[np.ndarray, np.ndarray] = field(default_factory=_nothing)
    unseen: tuple[np.ndarray, np.ndarray] = field(default_factory=_nothing)
    slope: float = 1.0
    offset: float = -1.0

    def ratios(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word as a toxic expression against that in ordinary text."""
        if not words or not len(self.seen[0]):
            return np.zeros(len(words))
        found = Grams(words)
        last = found.last(ORDER)
        total = np.zeros(len(last))
        for (grams, values), wanted in ((self.unseen, found.before(last)), (self.seen, last)):
            at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
            total = np.where(grams[at] == wanted, values[at], total)
        return np.add.reduceat(total, found.first)

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word in toxic text against that in ordinary text."""
        return np.log1p(TOXIC_SHARE * np.expm1(np.minimum(self.ratios(words), 50.0)))

    def calibrate(self, ratios: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression of the labels on the ratios, each class weighing the same."""
        if len(set(labels.tolist())) < 2:
            return
        scale = ratios.std() or 1.0
        x = np.stack([ratios / scale, np.ones(len(ratios))], axis=1)
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) ** 0.5
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (weight * (p - labels)) + 0.01 * w)
            w -= np.clip(step, -5, 5)
        self.slope, self.offset = float(max(w[0], 0.0) / scale), float(w[1])


def _ratios(batches: Iterable[pa.RecordBatch], model: ToxicityModel):
    known: dict[bytes, float] = {}
    for batch, (_, texts) in rows(batches):
        found = []
        for part in _by_words(texts):
            fresh = list({w for words in part for w in words}.difference(known))
            known.update(zip(fresh, model.evidence(fresh).tolist(), strict=True))
            found += [math.fsum(map(known.__getitem__, words)) / max(len(words), 1) for words in part]
            if len(known) > REMEMBERED:
                known.clear()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "ratio"])


def learn(labels: DataFrame, docs: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of all of ``docs`` (doc_id, text).

    Takes at most about ``sample`` documents of each label, chosen by a hash of their
    doc_id and used whole; other labels are left out, and null texts are empty. One
    in ``CALIBRATION`` of them first sets where the score passes one half, by a model
    that hasn't seen them. Counts stay in Spark tables; the model holds two numbers
    for each gram of the sample, so its size doesn't depend on the corpus.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("toxic") == 1, min(1.0, sample / sizes[1])).otherwise(min(1.0, sample / sizes[0]))
    # The sample is chosen before the join, so it is small however many labels there are.
    chosen = materialize(docs.select("doc_id", "text").join(materialize(usable.where(place < share)).frame, "doc_id")).frame
    aside = F.pmod(F.hash("doc_id"), F.lit(CALIBRATION)) == 0
    kind = "toxic int, gram long, before long, ending long, n long"
    counted = [in_tasks(chosen.where(part).select("toxic", "text"), _class_counts, kind).withColumn("aside", F.lit(i == 1)) for i, part in enumerate((~aside, aside))]
    counted = materialize(reduce(DataFrame.union, counted).groupBy("toxic", "gram", "before", "ending", "aside").agg(F.sum("n").alias("n"))).frame
    words = in_tasks(docs.select("text"), _distinct_words, "word binary").distinct()
    backoff = materialize(backoff_distribution(words)).frame
    trial = ToxicityModel(*map(_sorted, class_ratios(counted.where("not aside"), backoff)))
    tried = in_tasks(chosen.where(aside).select("doc_id", "text"), partial(_ratios, model=trial), "doc_id long, ratio double")
    known = tried.join(chosen.select("doc_id", "toxic"), "doc_id").select("ratio", "toxic").toPandas()
    model = ToxicityModel(*map(_sorted, class_ratios(counted, backoff)))
    model.calibrate(known["ratio"].to_numpy(), known["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: more likely toxic) and predicted (1 from 0.5 on) of each document.

    ``docs`` needs doc_id and text; no other column is read. A null text counts as
    an empty one, whose score follows from the calibration alone.
    """
    found = in_tasks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), partial(_ratios, model=model), "doc_id long, ratio double")
    score = 1 / (1 + F.exp(-(F.col("ratio") * model.slope + model.offset)))
    return found.select("doc_id", score.alias("score")).withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def held_out(column: str = "doc_id") -> Column:
    """A fixed fifth of the documents, kept from learning."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the documents table, learned from the labels of four fifths of it."""
    docs, labels = (spark.read.parquet(table_path(tables, t)) for t in ("documents", "labels"))
    found = score_toxicity(docs, learn(labels.where(~held_out()), docs))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
