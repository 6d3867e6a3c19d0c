"""Encoding equals that of the tokenizers library, whatever the length, and can be undone."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from tessera.llm import bpe
from tests.llm.rows import ODD_TEXTS, documents

SPECIAL = {"<|endoftext|>": 50256}


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def expected(folder):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def test_digests_equal_direct_encoding(spark, folder, expected):
    texts = [*ODD_TEXTS, "before<|endoftext|>after <|endoftext|>", "it's 1234567 don't\n\n  x   "]
    got = bpe.token_digests(documents(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), SPECIAL, keep=["doc_id"])
    for row in got.collect():
        ids = expected.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(expected.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_joined_halves_equal_the_whole(folder):
    """Texts made up to put cuts into words, numbers, white space, characters and special tokens."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        codec = bpe.Codec(bpe.read_ranks(f.read()), SPECIAL, leaf=24)
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "'s", "ation", "123", "é", "漢字", "\U0001f600", "<|endoftext|>", "#$%", "thththe", "a" * 40, " " * 30]
    for n in range(1, 400):
        text = "".join(rng.choice(parts) for _ in range(n % 130 + 1))
        assert codec.encode(text) == codec.direct(text), text
        assert codec.decode(codec.encode(text)).decode() == text
    for text in ("ab" * 5000, "".join(rng.choice("acgt") for _ in range(20000)), " " * 9000 + "x"):
        assert codec.encode(text) == codec.direct(text)


def test_empty_table(spark, folder):
    got = bpe.encode_texts(documents(spark, ["x"]).limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken"), SPECIAL)
    assert got.count() == 0 and got.columns[-1] == "token_ids"
