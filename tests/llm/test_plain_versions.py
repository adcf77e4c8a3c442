"""Secrets and contamination against plain versions that read one text at a time, on random made-up texts."""

import hashlib
import random
import re

from gradelake.llm.decontamination import find_contamination
from gradelake.llm.secrets import find_secrets

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# Made up for the test: parts of credentials that meet, break off or stand beside signs beyond the basic plane.
PARTS = [
    "password", "Passwd", "SECRET", "token", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", ": ", "\n", "é", "😀", "ſecret=abcdefgh",
    "hunter", "abc12", "x" * 6, "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Z" * 15, "0123456789abcdef" * 2, "deadbeef", "f" * 23, "G",
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_secrets(text: str | None) -> tuple:
    text = text or ""
    kinds = {
        "assign": [m.span() for m in ASSIGNED.finditer(text) if len(m[2]) >= 6],
        "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted((start, order, f"{kind}:{start}:{end}") for order, (kind, found) in enumerate(kinds.items()) for start, end in found)
    return (*map(len, kinds.values()), sha(",".join(s[2] for s in spans)))


def test_secrets_equal_plain_matches(spark):
    draw = random.Random(5)
    texts = [None, ""] + ["".join(draw.choices(PARTS, k=draw.randrange(1, 40))) for _ in range(600)]
    rows = spark.createDataFrame([(i, t, f"s{i % 7}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in find_secrets(rows).collect()}
    want = {i: plain_secrets(t) for i, t in enumerate(texts)}
    assert found == want
    assert all(sum(w[kind] for w in want.values()) > 20 for kind in range(3))


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_contamination(text: str | None, items: dict[str, str | None], window: int) -> tuple:
    words, hit, found = plain_words(text), set(), set()
    for name, item in items.items():
        item_words = plain_words(item)
        size = min(window, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_equals_plain_windows(spark):
    draw = random.Random(6)

    def text(most):
        return "".join(draw.choice(["a", "B", "é", "7", "aa", "É"]) + draw.choice([" ", ", ", "\n", "_", "-"]) for _ in range(draw.randrange(most)))

    texts = [None, "", "...", "a" * 50_000] + [text(60) for _ in range(150)] + ["z " * 400 + text(30) for _ in range(30)]
    items = {"null": None, "signs": "?!", "short": "É É", "one": "aa7"} | {f"q{i}": text(14) for i in range(12)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    want = {i: plain_contamination(t, items, 5) for i, t in enumerate(texts)}
    for part in (1 << 24, 40):  # one automaton, and several
        found = find_contamination(rows, benchmark, window=5, automaton_bytes=part)
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found.collect()} == want
    assert len({w[4] for w in want.values()}) == 2
