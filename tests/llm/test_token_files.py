"""Token files read back against the tokenizer itself, and the hash behind their index."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from gradelake.llm import token_files


def test_every_key_has_its_own_slot():
    for n in (0, 1, 2, 1000):
        hashes = np.random.default_rng(n).integers(0, 1 << 63, (n, 2)).astype(np.uint64)
        sizes, bits = token_files.perfect_hash(hashes)
        assert sorted(token_files.slots(hashes, sizes, bits)) == list(range(n))
    with pytest.raises(ValueError, match="same hashes"):
        token_files.perfect_hash(np.ones((2, 2), np.uint64))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_are_read_back(spark, scratch, tokenizer):
    texts = {40 - 3 * i: t for i, t in enumerate(["two words", None, "", "new\nline \r\n", "ünïcode 漢字 " * 9, "long " * 90_000, "<|endoftext|>", "end"])}
    rows = [(k, t, 1) for k, t in texts.items()] + [(None, "no key", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file int").repartition(3)
    token_files.write_token_files(docs, tokenizer, scratch, file_text=1000)
    asked = spark.createDataFrame([(k,) for k in [*texts, 999, -1, None]], "doc_id long")
    found = {r.doc_id: r for r in token_files.read_documents(asked, scratch).collect()}
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert found.keys() == texts.keys()
    for key in sorted(texts):
        ids = [*plain.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[key].ids, np.uint32).tolist() == ids and (found[key].start, found[key].n_tokens) == (start, len(ids))
        start += len(ids)
    assert token_files.read_document(spark, scratch, 40).tolist() == np.frombuffer(found[40].ids, np.uint32).tolist()
    assert token_files.read_document(spark, scratch, 999) is None


def test_repeated_keys_are_one_document(spark, scratch, tokenizer):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (1, "c")], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer, scratch)
    found = {r.doc_id: (r.start, r.n_tokens) for r in token_files.read_documents(docs.select("doc_id").distinct(), scratch).collect()}
    assert found == {1: (0, 4), 2: (4, 2)}


def test_no_documents(spark, scratch, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer, scratch)
    assert token_files.read_documents(docs, scratch).count() == 0 and token_files.read_document(spark, scratch, 1) is None
