"""Whole Arrow batches of text as numpy arrays: words, word hashes and shingles.

Texts arrive in tasks as Arrow batches. Their UTF-8 bytes lie in one buffer, so words of
all texts of a batch are found and hashed with a few array operations and no loop over
words. Word characters are given as a table over the 256 byte values; bytes from 0x80 up
belong to non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(is_word: Callable[[int], bool]) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


#: Everything but space and the ASCII control characters tab to carriage return.
NON_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each pair, from running sums."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in lower case (A-Z only), and the number of words before each text."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, before = words(data, offsets, table)
    return range_hashes(data, starts, ends), before


def fold(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(BASE) + hashes[k:k + n]
    return mix(out)


def shingles(hashes: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of ``width`` words of each text, and the number before each text.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    n_words = np.diff(before)
    counts = np.where(n_words >= width, n_words - width + 1, n_words > 0)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros(offsets[-1], np.uint64)
    full = np.repeat(n_words >= width, counts)
    at = np.arange(offsets[-1]) + np.repeat(before[:-1] - offsets[:-1], counts)
    out[full] = fold(hashes, width)[at[full]]
    for short in range(1, width):
        which = np.flatnonzero(n_words == short)
        if len(which):
            out[offsets[which]] = fold(hashes, short)[before[which]]
    return out, offsets


def pieces(batch: pa.RecordBatch, texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batch in slices of whole rows with about ``limit`` bytes of text each."""
    sizes = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(np.fromiter(map(len, sizes.to_pylist()), np.int64, len(texts))) if len(texts) else np.zeros(0, np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, end - start), texts.slice(start, end - start)
        start = end


def with_text_columns(df: DataFrame, added: str, compute: Callable[..., list], text: str | list[str] = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns that ``compute`` derives from slices of the text column or columns.

    ``added`` declares the new columns; a column of ``df`` with the same name is replaced.
    ``keep`` names the columns of ``df`` to return, all by default.
    """
    new = T._parse_datatype_string(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([df.schema[c] for c in kept] + new.fields)
    types = list(to_arrow_schema(new).types)
    texts = [text] if isinstance(text, str) else text

    def run(batches):
        for batch in batches:
            for rows, _ in pieces(batch, batch.column(len(kept))):
                made = compute(*rows.columns[len(kept):])
                made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:len(kept)], *made], names=schema.names)

    own = [df[f"`{c}`"] for c in kept]
    return df.select(*own, *(df[f"`{t}`"].cast("string").alias(f"text {i} of the row") for i, t in enumerate(texts))).mapInArrow(run, schema)
