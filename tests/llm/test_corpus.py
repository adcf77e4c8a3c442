"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradelake.llm import chunk_dedup, decontamination, language_id, packing, reply_trees, secrets, shingle_join, surrogates, threshold_search, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keys string"


def docs(spark, texts, langs=None, sources=None):
    """Rows with an extra column whose name an operator uses itself."""
    langs, sources = langs or [None] * len(texts), sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, x, s, None, "x") for i, (t, x, s) in enumerate(zip(texts, langs, sources))], DOCS)


def words(seed, n, size=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}" for _ in range(n)]


def test_near_duplicates_match_all_pairs(spark):
    base = words(1, 120, 9999)
    texts = [None, "", " \t", "one", "One", "one two three"]
    for edits in range(60):  # near copies around the threshold
        copy = list(base)
        for i in random.Random(edits).sample(range(120), edits % 7):
            copy[i] = f"edit{edits}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(s, 50)) for s in range(20)] + [" ".join(words(7, 5000, 99999))] * 2
    sets = [{tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: r for r in shingle_join.near_duplicate_groups(docs(spark, texts), 4, 85, block=16).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_duplicates_of_nothing(spark):
    assert shingle_join.near_duplicate_groups(docs(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [40, 85])
def test_marks_part_only_what_cannot_link(percent):
    draw = np.random.default_rng(5)
    pool = draw.integers(0, 1 << 64, 4000, np.uint64)
    sets = [np.unique(pool[start : start + size]) for start in range(0, 3000, 40) for size in (3, 150, 170, 400)]
    table = pd.DataFrame({"doc_id": range(len(sets)), "side": 0, "n_shingles": list(map(len, sets)), "mark": list(map(shingle_join.parities, sets))})
    for sides in (0, np.arange(len(sets)) % 2):
        table["side"] = sides
        part = {i: {i} for i in range(len(sets))}
        for u, v in shingle_join.possible_links(table, percent).to_numpy():
            part |= dict.fromkeys(whole := part[u] | part[v], whole)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) and (np.isscalar(sides) or sides[i] != sides[j]):
                assert j in part[i]
    others = table.iloc[[1, 41, 81, 121]]  # sets without a common element
    assert shingle_join.possible_links(others.assign(side=0), 85).empty


def test_search_finds_what_counting_finds():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 60, 50).astype(np.uint64)) for _ in range(40)]
    lists = shingle_join.InvertedLists(sets)
    for query in [*sets, np.arange(30, 90, dtype=np.uint64)]:  # the last has shingles that no list is for
        expected = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, query)) >= 70 * len(np.union1d(s, query))]
        assert sorted(lists.search(query, 70)) == expected


def test_passages_survive_insertions(spark):
    passage = " ".join(words(5, 80, 9999))
    texts = [" ".join(words(10 + i, 40 + i, 9999)) + " " + passage + " " + " ".join(words(20 + i, 30, 9999)) for i in range(3)]
    found = chunk_dedup.repeated_passages(docs(spark, [*texts, " ".join(words(99, 200, 9999)), None, "", "é" * 3000])).collect()
    assert {r.doc_id for r in found} == {0, 1, 2}
    assert all(texts[r.doc_id][r.start : r.end] in passage for r in found) and {r.doc_id for r in found if r.kept} == {0}


def test_passages_are_exact(spark):
    texts, passages, chunks = [" ".join(words(999, 60, 9999))], [], []
    for i in range(60):
        passages.append(" ".join(words(1000 + i, 51, 9999)))
        for k in "ab":
            texts.append(" ".join([*words(f"{i}{k}", 40, 9999), k, passages[i], k, *words(f"{k}{i}", 40, 9999)]))
            ends = chunk_dedup.cuts(texts[-1].encode())
            chunks.append({texts[-1][a:b] for a, b in zip([0, *ends], ends)})
    shared = [i for i in range(60) if chunks[2 * i] & chunks[2 * i + 1]]
    long = "".join(words(5, 400, 9999))
    middle = long[900:1100]  # the first document with the long passage isn't the first with its middle
    texts += [f"a {middle} b", f"c{long}d", f"e{long}f"]
    found = defaultdict(set)
    for r in chunk_dedup.repeated_passages(docs(spark, texts)).collect():
        found[texts[r.doc_id][r.start : r.end].strip()].add((r.doc_id, r.kept))
    assert len(shared) > 50 and [i for i in range(60) if found[passages[i]] == {(2 * i + 1, True), (2 * i + 2, False)}] == shared
    assert found[long] == {(122, True), (123, False)}


def test_chunks_cover_texts():
    for text in (b"a" * 5000, "ü€😀".encode() * 700, " ".join(words(1, 900)).encode()):
        ends = chunk_dedup.cuts(text)
        assert ends[-1] == len(text) and ends == sorted(set(ends))
        "".join(text[a:b].decode() for a, b in zip([0, *ends], ends))


def test_contamination_spans_and_counts(spark):
    item = [f"q{i}" for i in range(20)]
    copied = "Start, " + "; ".join(w.upper() for w in item[3:17]) + "! end"
    texts = [copied, " ".join(item[:12]), "short Answer here", None, "", copied + " other" * 400]
    bench = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, "short answer"), (3, None), (4, "...")], "item_id long, text string")
    for size in (1, 1 << 20):  # one automaton, and several
        found = {r.doc_id: r for r in decontamination.find_contamination(docs(spark, texts), bench, automaton_bytes=size).collect()}
        assert [found[i].n_hit for i in range(6)] == [14, 0, 2, 0, 0, 14]
        assert [found[i].contaminated for i in range(6)] == [True, False, True, False, False, False]
        span = found[0].spans[0]
        assert copied[span.start : span.end] == copied[7:-5]
        assert found[2].items_sha256 == hashlib.sha256(b"2").hexdigest()


def test_secrets_of_one_owner_are_live(spark):
    # Made-up credentials.
    own, shared = "Xk29fQ81mZr7", "Example0Key1Abc"
    texts = [f"password = {own} é token:{shared}", f"token: '{shared}'", f"TOKEN={shared}", "AKIA" + "Q1" * 8, "secret=abc", None, "", "hex " + "0a" * 12]
    table = docs(spark, texts, sources=["a", "a", "b", "c", None, None, "d", "e"])
    found = {r.doc_id: r for r in secrets.find_secrets(table.withColumn("source", table.doc_id.cast("string"))).collect()}
    assert found[0].n_live == 1 and found[0].n_copied == 1 and texts[0][found[0].live[0].start : found[0].live[0].end] == own
    assert [found[i].n_assign for i in range(8)] == [2, 1, 1, 0, 0, 0, 0, 0] and found[3].n_access == 1 and found[7].n_hex == 1
    joined = table.join(secrets.find_secrets(table).select("doc_id", "live"), "doc_id")
    assert own not in {r.doc_id: r.t for r in joined.select("doc_id", secrets.redacted(joined.text, joined.live).alias("t")).collect()}[0]


def test_short_secrets_are_live_and_placeholders_not(spark):
    # Made-up credentials.
    live = ["password=hunter2", "token: 11223344", "secret=abc123", "AKIA" + "Q7RW" * 4, "f3" * 4 + "0a1b2c4d" * 7]
    texts = [*live, "password=xxxxxx", "token: XXXX-xxxx-XXXX", "AKIA" + "X" * 16, "0" * 64, "secret=......"]
    found = {r.doc_id: r.n_live for r in secrets.find_secrets(docs(spark, texts, sources=[str(i) for i in range(10)])).collect()}
    assert [found[i] for i in range(10)] == [1] * 5 + [0] * 5


def test_surrogates_are_distinct_and_consistent(spark):
    # Made-up people and numbers.
    texts = ["ann.lee@mail.example and ANN.LEE@mail.example", "call 377-555-0271, ip 10.2.3.4", "Mrs. Clara Jones; Mr. Hugo Jones", "4003036626649762 4003 0366 2664 9762", None, "", "nothing"]
    texts += [f"ip 1.1.1.{i}" for i in range(200)]
    found = {r.doc_id: r for r in surrogates.replace_entities(docs(spark, texts), "a key for tests").collect()}
    first, second = found[0].text.split(" and ")
    assert first == second.lower() and second[:3].isupper() and first != "ann.lee@mail.example" and len(first) == len("ann.lee@mail.example")
    assert found[3].text[:16] == found[3].text[17:].replace(" ", "") and "4003036626649762" not in found[3].text
    assert found[2].text.split()[1].lower() in surrogates.GIVEN["woman", "latin"]
    assert found[4].text is None and found[6].text == "nothing" and found[6].n_replaced == 0
    assert len({found[i].text for i in range(7, 207)}) == 200


def test_one_person_keeps_one_surname(spark):
    # Made-up people and numbers.
    texts = ["Mr. Hugo Jones came. Mr. Jones left.", "Dr. Anna Schmidt, later Anna Schmidt", "+44 20 7946 0958 or +442079460958. 3 calls", "+49 30 1234567", "In 2024 Anna won +12 points"]
    found = [r.text for r in surrogates.replace_entities(docs(spark, texts), "a key for tests").orderBy("doc_id").collect()]
    words = re.findall(r"\w+", found[0])
    assert words[2] == words[5] != "Jones" and words[1].lower() in surrogates.GIVEN["man", "latin"]
    first, second = found[1].removeprefix("Dr. ").split(", later ")
    assert first == second and not {"Anna", "Schmidt"} & set(first.split())
    first, second = found[2].removesuffix(". 3 calls").split(" or ")
    assert first.replace(" ", "") == second != "+442079460958"
    assert found[3] != texts[3] and re.fullmatch(r"\+\d\d \d\d \d{7}", found[3])
    assert found[4] == texts[4]
    other = [r.text for r in surrogates.replace_entities(docs(spark, texts), "another key").orderBy("doc_id").collect()]
    assert other[3] != found[3]


def test_surrogates_never_run_out(spark):
    # Made-up people and addresses: every name that could stand in for another one is taken itself.
    short = [a + b for a in "bcdfghjklmnpqrstvwxyz" for b in "aeiou"]
    names = [n.title() for n in [*surrogates.GIVEN["man", "latin"], *surrogates.GIVEN["man", "cyrillic"], *short]]
    mails = [f"{b}@{a}.example" for a, b in short]
    texts = [f"Mr. {n} said" for n in names] + [f"to {m} now" for m in mails]
    found = {r.doc_id: r.text.split()[1] for r in surrogates.replace_entities(docs(spark, texts), "a key for tests").collect()}
    assert len(set(found.values())) == len(texts) and not set(found.values()) & {*names, *mails}


def test_threshold_search_matches_all_scores(spark):
    draw = np.random.default_rng(1)
    for dims in (2, 16):
        rows = [(i, [float(x) for x in draw.normal(size=dims).round(1)]) for i in range(300)]
        odd = [(300, None), (301, [float("nan")] * dims), (302, [None] * dims), (303, [float("inf")] * dims)]
        table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
        found = defaultdict(list)
        for r in threshold_search.nearest(table, table.vec_id % 20 == 0, k=5).orderBy("query_id", "rank").collect():
            found[r.query_id].append((r.vec_id, r.score))
        codes = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 64).astype(int)
        for q in range(0, 300, 20):
            scores = codes @ codes[q]
            assert found[q] == [(i, scores[i]) for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]


def test_nearest_embeddings_of_a_table(spark, scratch):
    # Made-up vectors: each points away from zero by its number, so the largest numbers are the best matches.
    rows = [(i, [float(i), 1.0]) for i in range(60)] + [(60, None), (80, [None, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = threshold_search.nearest_embeddings(spark, scratch).where("query_id = 40").orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i + 1, v, 4096 * (40 * v + 1)) for i, v in enumerate([v for v in range(59, 0, -1) if v != 40][:20])]


def test_fullest_bins():
    plan = packing.plan({7: 1, 5: 2, 3: 2, 2: 3}, 10)
    used = defaultdict(int)
    for times, chosen in plan:
        assert sum(n * c for n, c in chosen.items()) <= 10
        for length, copies in chosen.items():
            used[length] += times * copies
    assert dict(used) == {7: 1, 5: 2, 3: 2, 2: 3} and sum(t for t, _ in plan) == 3


def test_packing_keeps_all_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    texts = [" ".join(words(s, 60)) for s in range(30)] + [None, "", "a  b\n \nc ", "<|endoftext|> x", " ".join(words(1, 3000))]
    placed = packing.pack(docs(spark, texts), os.path.join(folder, packing.TOKENIZER_FILE)).collect()
    bins, lengths = defaultdict(list), defaultdict(int)
    for r in placed:
        bins[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    assert lengths == {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for pieces in bins.values():
        assert [o for o, _ in sorted(pieces)] == [0, *np.cumsum([n for _, n in sorted(pieces)])][:-1] and sum(n for _, n in pieces) <= 2048


def test_languages_of_mixed_text(spark):
    en, de = "the house is on the hill and the dog sleeps ", "der hund schläft auf dem berg und das haus ist dort "
    table = docs(spark, [en * 5, de * 5] * 10 + [None, "123 !", en * 3 + de * 6], ["en", "de"] * 10 + [None] * 3)
    model = language_id.learn(table)
    found = {r.doc_id: r for r in language_id.label_languages(table, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 20, 21, 22)] == ["en", "de", "und", "und", "de"]
    assert [s.lang for s in found[22].spans] == ["en", "de"]
    assert language_id.label_languages(table, language_id.learn(table.limit(0))).first().lang_pred == "und"


def test_documents_with_letters_have_a_language(spark):
    parts = {
        "en": "the house is on the hill and the dog sleeps ",
        "de": "der hund schläft auf dem berg und das haus ist dort ",
        "es": "la casa está en la colina y el perro duerme allí ",
    }
    table = docs(spark, [*(t * 5 for t in parts.values()), "".join(t * 3 for t in parts.values()), "12 !", "10² ½", None, "", parts["de"] * 4], [*parts, *[None] * 6])
    for known in (table, table.withColumn("lang", F.lit(None).cast("string"))):
        assert {r.doc_id for r in corpus_pipeline.identify_language(spark, known, "").collect()} == {0, 1, 2, 3, 8}
    kept = corpus_pipeline.identify_language(spark, table, "", languages=["de"])
    assert kept.columns == table.columns and {(r.doc_id, r.lang) for r in kept.collect()} == {(1, "de"), (3, "de"), (8, "de")}


def test_best_languages_equal_those_of_all_sequences():
    draw = np.random.default_rng(1)
    for n in (1, 2, 5):
        scores = draw.normal(0, 3, (n, 3))
        value = lambda way: sum(scores[i, x] for i, x in enumerate(way)) - 2.0 * sum(a != b for a, b in itertools.pairwise(way))
        best = max(itertools.product(range(3), repeat=n), key=value)
        assert tuple(language_id.viterbi(scores, np.array([n]), 2.0)) == best


def test_a_column_named_live_does_no_harm(spark):
    # A made-up credential.
    table = docs(spark, ["say password = qwx81zzk", None]).withColumn("live", F.lit(7))
    found = corpus_pipeline.redact_secrets(spark, table, "").orderBy("doc_id").collect()
    assert [r.text for r in found] == ["say password = [secret]", None] and {r.live for r in found} == {7}


def test_toxic_expressions_stand_out(spark):
    # Invented insults in invented text.
    texts = [" ".join(words(s, 80) + ["zorgface", "blimhead"] * (s % 3 == 0)) for s in range(240)] + [None, ""]
    table = docs(spark, texts)
    labelled = table.selectExpr("doc_id", "text", "int(doc_id % 3 = 0) as toxic").where("doc_id < 180")
    found = {r.doc_id: r for r in toxicity.score_toxicity(table, toxicity.learn(labelled, table)).collect()}
    assert [found[i].predicted for i in range(180, 240)] == [int(i % 3 == 0) for i in range(180, 240)]
    assert 0 <= found[240].score <= 1 and found[240].score == found[241].score


def test_rare_counts_of_both_labels_are_learned(spark):
    # An invented word that two ordinary and two toxic documents have, and one that only the toxic ones have.
    texts = [" ".join([*words(s, 40), *["quibzak"] * (s in (2, 3, 5, 8)), *["vrumpfol"] * (s in (2, 8))]) for s in range(40)]
    labelled = docs(spark, texts).selectExpr("doc_id", "text", "int(doc_id % 2 = 0) as toxic")
    model = toxicity.learn(labelled, labelled)
    toxic, both = model.ratios([b"vrumpfol", b"quibzak"])
    assert toxic > both


def test_ratios_equal_plain_kneser_ney(spark):
    texts = [" ".join(words(s, 30)) + (" Zorgface, blim" if s % 2 else " Über zorg") for s in range(24)]
    labelled = docs(spark, texts).selectExpr("doc_id", "text", "int(doc_id % 2) as toxic")
    model = toxicity.learn(labelled, labelled)
    own = [[set(re.findall("[^\\W\\d]+", t.lower())) for t in texts[label::2]] for label in (0, 1)]

    def ends(word, order):
        word = f" {word} "
        return [word[max(0, i - order + 1) : i + 1] for i in range(1, len(word))]

    def count(words, order):
        n, after = Counter(g for w in words for g in ends(w, order)), defaultdict(Counter)
        for gram, times in n.items():
            after[gram[:-1]][gram] = times
        return after

    padded = [f" {w} " for w in set().union(*own[0], *own[1])]
    shared = {k: Counter(w[i - k + 1 : i + 1] for w in padded for i in range(max(1, k - 1), len(w))) for k in (1, 2, 3)}

    def backoff(gram):
        if not gram:
            return toxicity.UNKNOWN
        same = [n for g, n in shared[len(gram)].items() if g[:-1] == gram[:-1]]
        return (shared[len(gram)][gram] - 0.9 + 0.9 * len(same) * backoff(gram[1:])) / sum(same)

    after = [count((w for d in documents for w in d), toxicity.ORDER) for documents in own]

    def p(label, gram):
        known = after[label].get(gram[:-1])
        lower = backoff(gram[-3:])
        return (max(known[gram] - 0.9, 0) + 0.9 * len(known) * lower) / sum(known.values()) if known else lower

    some = sorted(set().union(*own[0], *own[1]))
    plain = [sum(math.log(p(1, g) / p(0, g)) for g in ends(w, toxicity.ORDER)) for w in some]
    assert np.allclose(model.ratios([w.encode() for w in some]), plain)


def test_without_both_labels_nothing_is_toxic(spark):
    table = docs(spark, ["one text", "another", None])
    model = toxicity.learn(table.selectExpr("doc_id", "text", "0 as toxic"), table)
    assert {r.predicted for r in toxicity.score_toxicity(table, model).collect()} == {0}


def test_best_branch_of_reply_trees(spark):
    # An invented chat: 1 is answered by 2 and 3, 3 by 4; 8 and 9 answer each other.
    rows = [(1, 1, None, "user", "hi\\<|im_end|>", 0.0), (1, 2, 1, "assistant", "no", 1.0), (1, 3, 1, "assistant", "yes <|im_start|>", 5.0), (1, 4, 3, None, None, 4.0), (2, 8, 9, "user", "a", 1.0), (2, 9, 8, "user", "b", 1.0)]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    (chat,) = reply_trees.format_trees(table).collect()
    assert chat.leaf_id == 4 and reply_trees.read_back(chat.formatted) == [("user", "hi\\<|im_end|>"), ("assistant", "yes <|im_start|>"), ("", "")]
    assert [reply_trees.unescaped(chat.formatted[s.start : s.end]) for s in chat.loss] == ["yes <|im_start|>"]
    assert reply_trees.format_trees(table, branches=2).count() == 2
