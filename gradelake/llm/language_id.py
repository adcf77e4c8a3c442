"""Languages of documents, word by word.

The script of a word narrows the languages it can be in, character trigrams score
those, and a Viterbi search with a penalty for each switch labels the spans of
mixed-language texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.words import REMEMBERED, Remembered, in_tasks, rows
from gradelake.workspace import table_path

#: Labelled documents learned from, at most, for each language.
SAMPLE = 1_500
#: Log-likelihood that a switch of language between two words must outweigh.
SWITCH_PENALTY = 8.0
#: Label of a text without letters.
UNDETERMINED = "und"

#: First and last code point of the scripts that a letter can give away.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF)],
}

#: Words may hold signs like ² beside their letters.
_WORD = re.compile(r"[^\W\d_]+")


def script(letter: str) -> str | None:
    """The script whose ranges hold a letter."""
    code = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= code <= b for a, b in ranges)), None)


def _count(batches: Iterable[pa.RecordBatch]):
    """(lang, gram, n) and, under keys that aren't trigrams, the words of each script."""
    counts = defaultdict(Counter)
    for _, (langs, texts) in rows(batches):
        for lang, text in zip(langs, texts, strict=True):
            counts[lang].update(_WORD.findall(text.lower()))
    for lang, words in counts.items():
        found = Counter()
        for word, n in words.items():
            found[f"script:{script(word[0])}"] += n
            word = f" {word} "
            for i in range(len(word) - 2):
                found[word[i : i + 3]] += n
        names = list(found)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array(names), pa.array([found[g] for g in names], pa.int64())], names=["lang", "gram", "n"])


def _packed(text: str) -> np.ndarray:
    """Each three characters in a row as one number."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]


class LanguageModel:
    """Log-probabilities of character trigrams in each language, and the scripts each is written in."""

    def __init__(self, counts: Iterable[tuple[str, str, int]]):
        by_lang = defaultdict(dict)
        for lang, gram, n in counts:
            by_lang[lang][gram] = n
        self.langs = sorted(by_lang)
        scripts = [{g: by_lang[x].pop(g) for g in list(by_lang[x]) if g.startswith("script:")} for x in self.langs]
        self.names = [*SCRIPTS, None]
        self.written = np.array([[s.get(f"script:{name}", 0) * 100 >= max(sum(s.values()), 1) for s in scripts] for name in self.names])
        vocabulary = sorted({g for x in self.langs for g in by_lang[x]})
        table = np.array([[by_lang[x].get(g, 0) + 0.5 for x in self.langs] for g in vocabulary]).reshape(len(vocabulary), len(self.langs))
        logs = np.log(table / table.sum(axis=0)) if vocabulary else table
        self.table = np.vstack([logs - logs.mean(axis=1, keepdims=True), np.zeros(len(self.langs))])  # the last is for unknown ones
        self.keys = np.array([_packed(g)[0] for g in vocabulary], np.uint64)

    def score(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each language for each word.

        Languages that aren't written in the word's script fall far behind.
        """
        if not words:
            return np.zeros((0, len(self.langs)))
        packed = _packed(f" {' '.join(words)} ")
        packed = packed[(packed >> np.uint64(21)) % np.uint64(1 << 21) != 32]
        at = np.minimum(np.searchsorted(self.keys, packed), max(len(self.keys) - 1, 0))
        at = np.where(self.keys[at] == packed, at, len(self.keys)) if len(self.keys) else at
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        total = np.add.reduceat(self.table[at], np.cumsum(lengths) - lengths)
        numbers = Remembered(lambda letter: self.names.index(script(letter)))
        possible = self.written[np.fromiter((numbers[w[0]] for w in words), np.int64, len(words))]
        ruled_out = ~possible & possible.any(axis=1, keepdims=True)
        return np.where(ruled_out, total.min(axis=1, keepdims=True) - 2 * SWITCH_PENALTY, total)


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, for many texts at once.

    ``scores`` has a row for each word, text after text; ``lengths`` the words of
    each text. All texts advance together, longest first, so that each step works
    on those that still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    back = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    state = np.zeros((len(lengths), scores.shape[1]))
    for t in range(steps):
        n = active[t]
        now = state[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        stay = now >= switched
        back[starts[:n] + t] = np.where(stay, own, best[:, None])
        state[:n] = np.where(stay, now, switched) + scores[starts[:n] + t]
    labels = np.empty(len(scores), np.int16)
    current = state.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = current[:n]
        current[:n] = back[at, current[:n]]
    return labels


def _places(text: str, changes: list[int]) -> list[tuple[int, int]]:
    """First and last place of the words at which a span begins or ends; of one span without a look at each word."""
    if not changes:
        last = next(i for i in range(len(text), 0, -1) if _WORD.match(text[i - 1]))
        return [(_WORD.search(text).start(), last)]
    words = [m.span() for m in _WORD.finditer(text)]
    return [(words[a][0], words[b - 1][1]) for a, b in zip([0, *changes], [*changes, len(words)], strict=True)]


def _spans(text: str, labels: np.ndarray, langs: list[str]) -> list[dict]:
    """Runs of words in one language, as code points of the text."""
    changes = (np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist()
    return [{"start": a, "end": b, "lang": langs[labels[i]]} for i, (a, b) in zip([0, *changes], _places(text, changes), strict=True)]


def _label(batches, model: LanguageModel, with_spans: bool, chunk: int = 1 << 18):
    fresh: list[str] = []
    table, letters = model.score(fresh), np.zeros(0)

    def number(word: str) -> int:
        fresh.append(word)
        return len(table) + len(fresh) - 1

    known = Remembered(number, 1 << 60)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        done = 0
        while done < len(ids):
            some, numbers, size, first = [], [], 0, done
            if len(known) > REMEMBERED:
                known.clear()
                table, letters = table[:0], letters[:0]
            while done < len(ids) and size < chunk:
                text = texts[done].as_py() or ""
                words = _WORD.findall(text.lower() if len(text.lower()) == len(text) else text)
                some.append(text)
                numbers.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                size, done = size + len(words), done + 1
            lengths = np.array([len(n) for n in numbers])
            table = np.concatenate([table, model.score(fresh)])
            letters = np.concatenate([letters, np.fromiter((len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in fresh), np.float64, len(fresh))])
            fresh.clear()
            numbers = np.concatenate(numbers)
            labels = viterbi(table[numbers], lengths)
            texts_of = np.repeat(np.arange(len(some)), lengths)
            share = np.bincount(texts_of * len(model.langs) + labels, letters[numbers], len(some) * len(model.langs)).reshape(len(some), -1)
            best, total = share.argmax(axis=1), share.sum(axis=1)
            predicted = [model.langs[b] if n else UNDETERMINED for b, n in zip(best, total, strict=True)]
            score = share[np.arange(len(some)), best] / np.maximum(total, 1)
            columns = [pa.array(ids[first:done], batch.column(0).type), pa.array(predicted), pa.array(score)]
            if with_spans:
                ends = np.cumsum(lengths)
                columns.append(pa.array([_spans(t, labels[e - n : e], model.langs) if has else [] for t, e, n, has in zip(some, ends, lengths, total, strict=True)], kind))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "spans"][: len(columns)])


def learn(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from rows with text and lang; rows where either is null are left out.

    Takes at most ``sample`` documents of each language, chosen by a hash of
    their doc_id and used whole, so the model's size is bounded.
    """
    usable = labelled.where("text is not null and lang is not null")
    sizes = usable.groupBy("lang").count().collect()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = [(F.col("lang") == r["lang"]) & (share < min(1.0, sample / r["count"])) for r in sizes]
    if not chosen:
        return LanguageModel([])
    counted = in_tasks(usable.where(reduce(Column.__or__, chosen)).select("lang", "text"), _count, "lang string, gram string, n long")
    return LanguageModel((r.lang, r.gram, r.n) for r in counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toLocalIterator())


def label_languages(docs: DataFrame, model: LanguageModel, with_spans: bool = True) -> DataFrame:
    """The language of each document and, ``with_spans``, of each part of it.

    ``docs`` needs doc_id and text; no other column is read. Returns doc_id,
    lang_pred (the language of most letters), score (its share of the letters)
    and spans (start, end, lang; code points). A null text or one without letters
    is ``und`` with score 0 and no spans, and so is every text if nothing was learned.
    """
    spans = "array<struct<start:int,end:int,lang:string>>"
    if not model.langs:
        none = [F.array().cast(spans).alias("spans")] * with_spans
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), *none)
    kind = "doc_id long, lang_pred string, score double" + f", spans {spans}" * with_spans
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return in_tasks(texts, partial(_label, model=model, with_spans=with_spans), kind)


def held_out(column: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from learning."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of the documents table, learned from the labelled three quarters of it."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    found = label_languages(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
