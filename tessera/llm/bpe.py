"""Byte-level BPE encoding and decoding, exact for texts of any length.

Ordinary texts are encoded at once. A long text is cut in halves again and again; the
leaves are encoded in parallel and put together in a tree. At each join, a window of tokens
around the cut is encoded anew and grows until it begins with the left side's tokens and
ends with the right side's: from there on the cut has no influence. A long text without
white space, on which an encoder's time grows faster than its length, so costs no more per
character than others.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tessera.llm.text_arrays import with_text_columns

#: How byte-level vocabularies of this kind split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 15
AGREEING = 8
_codecs: dict[tuple, "Codec"] = {}


class Codec:
    """A vocabulary of ranked byte strings, with special tokens that texts may spell out."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], leaf: int = LEAF_CHARS):
        import tiktoken

        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.leaf, self.special = leaf, set(special)
        n = max([*ranks.values(), *special.values()], default=-1) + 1
        self.decimal = [b"%d," % i for i in range(n)]
        self.sizes = np.zeros(n, np.int64)
        for token, i in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
            self.sizes[i] = len(token)

    def direct(self, text: str) -> list[int]:
        return self.bpe.encode(text, allowed_special=self.special, disallowed_special=())

    def encode(self, text: str, threads: int = 2) -> list[int]:
        """The ids of a whole text."""
        if len(text) <= self.leaf:
            return self.direct(text)
        n = 1 << (len(text) // self.leaf).bit_length()
        cuts = [len(text) * k // n for k in range(n + 1)]
        parts = self.bpe.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], num_threads=threads,
                                      allowed_special=self.special, disallowed_special=())
        while len(parts) > 1:
            parts = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two neighbouring texts as one."""
        size = 4 * AGREEING
        while True:
            a, b = left[-size:], right[:size]
            all_left, all_right = len(a) == len(left), len(b) == len(right)
            window = self.bpe.decode_bytes(a + b)
            try:
                ids = self.direct(window.decode())
            except UnicodeDecodeError:  # an end of the window lies within a character
                if all_left and all_right:
                    raise
                size += 1
                continue
            if (all_left or ids[:AGREEING] == a[:AGREEING]) and (all_right or ids[-AGREEING:] == b[-AGREEING:]):
                return left[:len(left) - len(a)] + ids + right[len(b):]
            size *= 2

    def decode(self, ids: list[int]) -> bytes:
        """The text in UTF-8; bytes that form no character become U+FFFD."""
        data = self.bpe.decode_bytes(ids)
        return data.decode("utf-8", "replace").encode()


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """A rank file: on each line a token in base 64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def codec(name: str, special: dict[str, int]) -> Codec:
    """The codec of a rank file that was shipped to the executors, made once per process."""
    key = name, *special.items()
    if key not in _codecs:
        with open(SparkFiles.get(name), "rb") as f:
            _codecs[key] = Codec(read_ranks(f.read()), special)
    return _codecs[key]


def ship(df: DataFrame, rank_file: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, rank_file: str, special: dict[str, int], text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text; null and empty texts have none."""
    name = ship(docs, rank_file)
    return with_text_columns(docs, "token_ids array<int>", lambda texts: [
        [codec(name, special).encode(t or "") for t in texts.to_pylist()]], text)


def token_digests(docs: DataFrame, rank_file: str, special: dict[str, int], text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each whole text; return the count and digest of its ids and the digest of the decoded text.

    ``ids_sha256`` is taken over the decimal ids joined by commas. A null text counts as empty.
    """
    name = ship(docs, rank_file)

    def compute(texts):
        c, counts, ids_sha, text_sha = codec(name, special), [], [], []
        for t in texts.to_pylist():
            ids = c.encode(t or "")
            counts.append(len(ids))
            ids_sha.append(hashlib.sha256(b"".join(map(c.decimal.__getitem__, ids))[:-1]).hexdigest())
            text_sha.append(hashlib.sha256(c.decode(ids)).hexdigest())
        return [counts, ids_sha, text_sha]

    return with_text_columns(docs, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", compute, text, keep)
