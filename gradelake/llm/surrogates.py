"""Surrogates for personal data: each detected entity gets a replacement of its own.

A replacement follows from a secret key and keeps the entity's type, length,
script, case and punctuation. Equal entities get equal ones however they are
written, and different entities different ones. Everything runs as Spark SQL
functions.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators.joins import materialize
from gradelake.workspace import table_path

#: Titles, which names follow.
TITLES = "Mrs|Ms|Mme|Frau|Señora|Sra|Госпожа|Mr|Herr|Señor|Sr|Monsieur|Господин|Dr|Prof"
#: Given names by gender and script, which stand in for each other.
GIVEN = {
    ("woman", "latin"): "anna clara elena emma ines julia laura lucia maria nora paula sofia".split(),
    ("man", "latin"): "adam daniel david felix hugo jonas leon lucas martin oscar pablo victor".split(),
    ("woman", "cyrillic"): "анна вера дарья елена ирина мария нина ольга софья юлия".split(),
    ("man", "cyrillic"): "антон борис виктор глеб денис иван максим олег павел роман".split(),
}
_WORD = r"\p{Lu}\p{Ll}++"
_KNOWN = "|".join(name.capitalize() for names in GIVEN.values() for name in names)
#: Kinds of entities, in the order in which they are tried at a position. No
#: pattern can start inside a longer run of its characters, which keeps the search linear.
#: Phone numbers are international ones of 8 to 15 digits, or have ten digits in three groups.
#: Names follow a title, or begin with a known given name.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w+-]++(?:\.[\w+-]++)*+@[\w-]++(?:\.[\w-]++)++",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "card": r"(?<!\d)(?:\d{16}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4})(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d(?:(?:[ .-]?\(|\)[ .-]?|[ .-])?\d){7,14}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\d)",
    "name": rf"(?=\p{{Lu}})(?:(?<=(?<!\p{{L}})(?:{TITLES})\.? ){_WORD}(?: {_WORD})?|(?<!\p{{L}})(?:{_KNOWN}) {_WORD})",
}
#: Any entity. The look ahead passes over the inside of words, where none starts.
ANY = rf"(?=[\d+(\p{{Lu}}-]|(?<!\w)\w)(?:{'|'.join(PATTERNS.values())})"

#: Characters that stand in for each other.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåæèéêëìíîïòóôõöøùúûü",
    "çñßšžćčđ",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
#: A syllable in each script, whose letters are then exchanged, for surrogates that need more of them.
SYLLABLES = {r"\p{IsCyrillic}": "на", r"\p{IsGreek}": "να"}


def _plain(value: Column, kind: Column) -> Column:
    """An entity without case and punctuation, so that all its spellings are one; dots stay in addresses."""
    digits = F.regexp_replace(value, r"\D", "")
    return F.when(kind == "ip", value).when(kind.isin("phone", "card"), digits).otherwise(F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}.@ ]", ""))


def _parts(kind: Column, plain: Column) -> Column:
    """What is replaced on its own: each word of a name, so that a person keeps one surname, and other entities whole."""

    def word(w: Column) -> Column:
        known = F.lit("name")
        for (gender, _), names in GIVEN.items():
            known = F.when(w.isin(names), gender).otherwise(known)
        return F.struct(known.alias("kind"), w.alias("plain"))

    return F.when(kind == "name", F.transform(F.split(plain, " "), word)).otherwise(F.array(F.struct(kind.alias("kind"), plain.alias("plain"))))


def _number(digest: Column, place: Column, below: Column | int) -> Column:
    """A number under ``below`` from two bytes of a hex digest."""
    pair = F.substr(digest, place * 4 % 60 + 1, F.lit(4))
    return (F.conv(pair, 16, 10).cast("int") + place) % below


def _disguised(text: Column, digest: Column) -> Column:
    """``text`` with each character replaced by one of the same alphabet."""

    def other(c: Column, i: Column) -> Column:
        chosen = c
        for letters in ALPHABETS:
            chosen = F.when(F.instr(F.lit(letters), c) > 0, F.substr(F.lit(letters), _number(digest, i, len(letters)) + 1, F.lit(1))).otherwise(chosen)
        return chosen

    return F.when(text == "", "").otherwise(F.array_join(F.transform(F.split(text, ""), other), ""))


def _surrogate(kind: Column, plain: Column, key: str, attempt: Column) -> Column:
    """The replacement of a plain entity on its n-th attempt.

    Names and mail addresses grow by a syllable with each attempt after the second,
    so there are enough of them however many entities a corpus has.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, plain, attempt), 256)
    address = F.array_join(F.transform(F.split(plain, r"\."), lambda _, i: (_number(digest, i, 254) + 1).cast("string")), ".")
    syllable = F.lit("na")
    for script, other in SYLLABLES.items():
        syllable = F.when(F.regexp_like(plain, F.lit(script)), other).otherwise(syllable)
    more = F.when(attempt > 1, F.repeat(syllable, attempt - 1)).otherwise("")
    name = F.lit(None).cast("string")
    for (gender, _), names in GIVEN.items():
        name = F.when((kind == gender) & plain.isin(names), F.get(F.array(*map(F.lit, names)), _number(digest, F.lit(0), len(names)))).otherwise(name)
    ending = F.when(kind == "email", F.regexp_extract(plain, r"\.[^.]*$", 0)).otherwise("")
    first = F.when(name.isNull(), 1).otherwise(F.length(plain) + 1)
    rest = F.substr(plain, first, F.length(plain) - F.length(ending) - first + 1)
    rest = F.when(kind == "email", F.concat(more, rest)).when(kind.isin("woman", "man", "name"), F.concat(rest, more)).otherwise(rest)
    return F.when(kind == "ip", address).otherwise(F.concat(F.coalesce(name, F.lit("")), _disguised(rest, digest), ending))


def surrogate_attempts(entities: DataFrame, key: str) -> DataFrame:
    """(kind, plain, surrogate, attempt) for distinct entities (kind, plain).

    A surrogate that is an entity of the corpus itself, or that another entity got
    already, is drawn again until all differ.
    """
    left, attempt = materialize(entities), 0
    everything = left.frame.select("kind", F.col("plain").alias("surrogate"))
    done = left.frame.select("*", F.lit("").alias("surrogate"), F.lit(0).alias("attempt")).limit(0)
    while left.rows:
        drawn = materialize(left.frame.withColumn("surrogate", _surrogate(F.col("kind"), F.col("plain"), key, F.lit(attempt)))).frame
        free = drawn.join(everything.union(done.select("kind", "surrogate")).distinct(), ["kind", "surrogate"], "left_anti")
        first = free.groupBy("kind", "surrogate").agg(F.min("plain").alias("plain")).select("kind", "plain", "surrogate", F.lit(attempt).alias("attempt"))
        done = materialize(done.union(first)).frame
        rest = materialize(left.frame.join(done, ["kind", "plain"], "left_anti"))
        if attempt > 100 and rest.rows == left.rows:
            raise ValueError(f"{rest.rows} entities are too short for distinct surrogates")
        left, attempt = rest, attempt + 1
    return done


def _as_written(value: Column, plain: Column, surrogate: Column) -> Column:
    """A surrogate with the punctuation and case of the entity it replaces, after what it is longer by."""
    longer = F.length(surrogate) - F.length(plain)

    def put(state: Column, c: Column) -> Column:
        following = F.substr(plain, state["at"], F.lit(1))
        same = F.lower(c) == following
        new = F.substr(surrogate, state["at"] + longer, F.lit(1))
        cased = F.when(c != F.lower(c), F.upper(new)).otherwise(new)
        return F.struct(F.concat(state["out"], F.when(same, cased).otherwise(c)).alias("out"), (state["at"] + same.cast("int")).alias("at"))

    return F.aggregate(F.split(value, ""), F.struct(F.substr(surrogate, F.lit(1), longer).alias("out"), F.lit(1).alias("at")), put, lambda s: s["out"])


def _with_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with the entities of each text in order (value, kind, plain form and parts) and the pieces of text around them."""

    def described(value: Column) -> Column:
        kind = F.lit("name")
        for name in ("phone", "card", "ip", "email"):
            kind = F.when(F.regexp_like(value, F.lit(f"^(?:{PATTERNS[name]})$")), name).otherwise(kind)
        plain = _plain(value, kind)
        return F.struct(value.alias("value"), kind.alias("kind"), plain.alias("plain"), _parts(kind, plain).alias("parts"))

    found = docs.withColumn("__values", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    found = found.withColumn("__pieces", F.when(F.size("__values") > 0, F.split("text", ANY, -1)))
    return found.withColumn("__entities", F.transform("__values", described))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers, and names.

    Names are found after a title, or where they begin with a known given name.
    Each word of a name has a surrogate of its own, so ``Mr. Hugo Jones`` and a
    later ``Mr. Jones`` keep one surname.

    ``docs`` needs doc_id (unique) and text. All its columns come back, with the
    new text and ``n_replaced``; null texts stay null. ``key`` decides the
    surrogates: keep it secret, and keep it the same to get the same ones again.

    A surrogate follows from the key and the entity alone, but for the few that
    collide. Only those are joined back, so texts aren't shuffled.
    """
    found = _with_entities(docs.select("doc_id", "text")).select("doc_id", F.explode("__entities.parts").alias("parts"))
    each = materialize(found.select("doc_id", F.inline("parts"))).frame
    chosen = surrogate_attempts(each.select("kind", "plain").distinct(), key)
    again = materialize(chosen.where("attempt > 0").select("kind", "plain", "attempt")).frame
    redrawn = each.join(again, ["kind", "plain"]).groupBy("doc_id").agg(F.collect_set(F.struct("kind", "plain", "attempt")).alias("__again"))
    whole = _with_entities(docs.join(materialize(redrawn).frame, "doc_id", "left"))

    def drawn(part: Column) -> Column:
        redone = F.filter("__again", lambda a: (a["kind"] == part["kind"]) & (a["plain"] == part["plain"]))
        return _surrogate(part["kind"], part["plain"], key, F.coalesce(F.get(redone, F.lit(0))["attempt"], F.lit(0)))

    def new(e: Column) -> Column:
        surrogate = F.array_join(F.transform(e["parts"], drawn), " ")
        return F.when(e["kind"] == "ip", surrogate).when(e["kind"] == "name", F.initcap(surrogate)).otherwise(_as_written(e["value"], e["plain"], surrogate))

    whole = whole.withColumn("__new", F.transform("__entities", new))
    rebuilt = F.array_join(F.zip_with("__pieces", "__new", lambda piece, e: F.concat(piece, F.coalesce(e, F.lit("")))), "")
    return whole.withColumn("text", F.coalesce(rebuilt, "text")).select(*docs.columns, F.coalesce(F.size("__pieces") - 1, F.lit(0)).alias("n_replaced"))


def documents_with_surrogates(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """The documents table with surrogates for personal data.

    Without a ``key`` each run draws a new one, so nobody can compute the surrogates again.
    """
    return replace_entities(spark.read.parquet(table_path(tables, "documents")), key or token_hex(16))
