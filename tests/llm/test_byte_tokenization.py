"""Byte-level encoding and decoding against the tokenizer library, with leaves of a few bytes."""

import hashlib
import os
import random

import pytest

from feedlens.llm import byte_tokenization

pytest.importorskip("tiktoken")
POOLS = ["ab", "a", " ", ["'", "s", "t", "re", "l "], "abc '1!\n\t", ["é", "中文", "。", " "], ["the", "ing", " ", "''"],
         ["😀", "a", "　", "\x1c", "\x85"], ["'ll", "'re", "st", "12", " "]]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(ranks_path):
    with open(ranks_path, "rb") as file:
        return byte_tokenization.read_ranks(file.read())


def test_joined_halves_equal_the_library(ranks):
    tokenizer, rng = byte_tokenization.TreeTokenizer(ranks, leaf_bytes=24), random.Random(1)
    for _ in range(5000):
        pool = rng.choice(POOLS)
        text = "".join(rng.choice(pool) for _ in range(rng.randint(5, 150)))
        ids = tokenizer.encode(text)
        assert ids == tokenizer.tokens.encode_ordinary(text)
        assert tokenizer.decode(ids) == text.encode()


def test_long_texts_without_breaks(ranks):
    tokenizer = byte_tokenization.TreeTokenizer(ranks)
    for text in (" " * 1_000_000, "中" * 100_000, "x" * 100_000):
        assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_documents_of_all_kinds(spark, tmp_path, ranks, ranks_path):
    texts = [None, "", " ", "Hello, world's end.", "word " * 9000, "Hello, world's end.", "é\n\n  ü"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    library = byte_tokenization.TreeTokenizer(ranks).tokens
    want = []
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        want.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, byte_tokenization.byte_tokenized_documents(spark, str(tmp_path), ranks_path).collect())) == want
    none = byte_tokenization.with_decoded_bytes(byte_tokenization.with_byte_tokens(docs.limit(0), ranks), ranks)
    assert none.count() == 0 and none.columns == ["doc_id", "text", "token_ids", "decoded"]
