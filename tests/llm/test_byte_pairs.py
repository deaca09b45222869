"""Byte-level BPE against the tiktoken library, and back to the bytes of the texts."""

import hashlib
import os
import random

import pytest
import tiktoken

from vitrina.llm import byte_pairs
from vitrina.llm.queries import byte_tokens_job, table

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=byte_pairs.WORDS, mergeable_ranks=byte_pairs.Merges(RANKS).ids, special_tokens={})


def random_texts(n):
    draw = random.Random(7)
    return ["".join(draw.choice("aabcs'RE .,!\n 12é😀") for _ in range(draw.randrange(80))) for _ in range(n)]


def test_every_token_is_what_its_own_bytes_merge_to():
    merges = byte_pairs.Merges(RANKS)
    assert merges.replay(list(merges.ids)) == [[i] for i in merges.ids.values()]


def test_ids_equal_those_of_the_library(spark, library, monkeypatch):
    texts = [None, "", " ", "\r\n \t x", "a" * 999, "!" * 30_000, "<|endoftext|>", "It's we'll DON'T", "ab ab ab " * 20_000, *random_texts(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "x", "x"), (3, "again", "x")], "doc_id bigint, text string, ids string")
    encoded = byte_pairs.encode(docs, RANKS)
    rows = byte_pairs.decode(encoded.withColumn("kept", encoded.ids), RANKS).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id not in (None, 3):
            text = texts[row.doc_id] or ""
            assert row.kept == library.encode_ordinary(text) and bytes(row.bytes) == text.encode()


def test_a_process_that_forgets_its_words(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 100)
    tokenizer, texts = byte_pairs.ByteTokenizer(RANKS, byte_pairs.WORDS), random_texts(400)
    for k in range(0, 400, 40):
        ids, first = tokenizer.encode(texts[k : k + 40])
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [library.encode_ordinary(t) for t in texts[k : k + 40]]
    assert len(tokenizer.known) < 2000


def test_an_empty_table(spark):
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id bigint, text string"), RANKS).collect() == []


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_digests_of_a_corpus(spark, library, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    want = set()
    for doc in table(spark, root, "documents").collect():
        ids = library.encode_ordinary(doc.text or "")
        want.add((doc.doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((doc.text or "").encode()).hexdigest()))
    assert {tuple(r) for r in byte_tokens_job(spark, root).collect()} == want
