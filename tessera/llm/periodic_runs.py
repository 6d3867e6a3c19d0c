"""Find stretches of a text in which a few words repeat over and over, and collapse them.

A run is a stretch of words that repeats its first ``period`` words at least ``least_repeats``
times and that no neighbouring word continues. All runs of all texts of a batch are found at
once, in time that grows with n log n:

1. The words are compressed again and again: first each block of equal symbols becomes one
   symbol, then neighbours are paired, where a coin thrown per symbol says which come first.
   Equal stretches are compressed alike but for their ends. This leaves a grammar of about
   log n levels.
2. How far two places agree is read off the grammar: go up while whole symbols agree, and down
   again where they differ, with a few comparisons on each level.
3. A run of period p covers at least three neighbouring multiples of p, so only those are
   compared, for every p. Where they hold equal words, the grammar tells exactly how far the
   repetition reaches to both sides.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.text_arrays import NON_SPACE, mix, utf8, with_text_columns, words

AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Level:
    """One sequence of symbols, and how it is compressed to the next, shorter one."""
    symbols: np.ndarray
    blocks: bool = False
    #: The symbol of the next level that each symbol belongs to, and where each of those starts and ends here.
    parent: np.ndarray | None = None
    first: np.ndarray | None = None
    end: np.ndarray | None = None


def compress(symbols: np.ndarray) -> list[Level]:
    """A grammar for the sequence: its levels, from the sequence itself up to a single symbol."""
    levels, names, tosses = [], int(symbols.max()) + 1, 0
    while len(symbols) > 1:
        blocks = tosses % 2 == 0
        starts = np.ones(len(symbols), bool)
        if blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:
            left = (mix(symbols.astype(np.uint64) + np.uint64(tosses << 40)) & np.uint64(1)).astype(bool)
            starts[1:] = ~left[:-1] | left[1:]
        first = np.flatnonzero(starts)
        end = np.append(first[1:], len(symbols))
        sizes = end - first
        joined = np.flatnonzero(sizes > 1)
        if len(joined):
            above = symbols[first]
            second = sizes[joined] if blocks else symbols[first[joined] + 1]
            _, new = np.unique(above[joined] * (int(second.max()) + 1) + second, return_inverse=True)
            above[joined] = names + new
            names += int(new.max()) + 1
            levels.append(Level(symbols, blocks, np.cumsum(starts) - 1, first, end))
            symbols = above
        tosses += 1
    return [*levels, Level(symbols)]


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from the end."""
    return [replace(v, symbols=v.symbols[::-1], parent=len(v.first) - 1 - v.parent[::-1], first=len(v.symbols) - v.end[::-1], end=len(v.symbols) - v.first[::-1])
            if v.parent is not None else replace(v, symbols=v.symbols[::-1]) for v in levels]


def agreement(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many symbols agree from places x and y on; the two differ, and the last symbol of the sequence is unique."""
    start, x, y = x, x.copy(), y.copy()
    top, going = np.zeros(len(x), np.int64), np.arange(len(x))

    def differing(level: Level, these: np.ndarray, aligned: bool) -> tuple[np.ndarray, np.ndarray]:
        """Move on while symbols agree; which came to differ, and which came to where both parents start."""
        apart, together = [], []
        while len(these):
            a, b = x[these], y[these]
            same = level.symbols[a] == level.symbols[b]
            apart.append(these[~same])
            these, a, b = these[same], a[same], b[same]
            if aligned:
                both = (level.first[level.parent[a]] == a) & (level.first[level.parent[b]] == b)
                together.append(these[both])
                these, a, b = these[~both], a[~both], b[~both]
            # In a block the shorter rest decides; after pairs, the next symbol is looked at.
            step = np.minimum(level.end[level.parent[a]] - a, level.end[level.parent[b]] - b) if level.blocks else 1
            x[these] += step
            y[these] += step
        return np.concatenate(apart or [these]), np.concatenate(together or [these])

    for k, level in enumerate(levels[:-1]):
        apart, going = differing(level, going, aligned=True)
        top[apart] = k
        x[going], y[going] = level.parent[x[going]], level.parent[y[going]]
    top[going] = len(levels) - 1
    for k in range(len(levels) - 2, -1, -1):
        level, below = levels[k], np.flatnonzero(top > k)
        x[below], y[below] = level.first[x[below]], level.first[y[below]]
        differing(level, below, aligned=False)
    return x - start


def repetitions(symbols: np.ndarray, longest: int, least_repeats: int) -> np.ndarray:
    """Rows (start, end, period) of all maximal runs of ``least_repeats`` periods or more, by start.

    ``symbols`` begins and ends with unique symbols, as do the texts in it, none longer than ``longest``.
    """
    levels = compress(symbols)
    back, n, found = mirrored(levels), len(symbols), []

    def extend(at: np.ndarray, period: np.ndarray) -> None:
        while len(at):
            # Neighbouring multiples mostly lie in one run: the first of them finds it for all.
            new = np.ones(len(at), bool)
            new[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + period[1:])
            x, p = at[new], period[new]
            end = x + p + agreement(levels, x, x + p)
            start = x - agreement(back, n - x - p, n - x)
            full = end - start >= least_repeats * p
            found.append(np.stack((start, end, p), axis=1)[full])
            left = at + period >= end[np.cumsum(new) - 1]
            at, period = at[left], period[left]

    waiting, size = [], 0
    for p in range(1, longest // least_repeats + 1):
        grid = symbols[::p]
        same = grid[1:] == grid[:-1]
        at = np.flatnonzero(same[1:] & same[:-1]) * p
        at = at[symbols[at + p // 2] == symbols[at + p // 2 + p]]
        if len(at):
            waiting.append((at, np.full(len(at), p)))
            size += len(at)
        if size > AT_ONCE:
            extend(*map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    if waiting:
        extend(*map(np.concatenate, zip(*waiting)))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A run is also found at multiples of its period; the smallest one counts.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))] if len(runs) else runs


def text_runs(texts: pa.Array, least_repeats: int, least_words: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repetitions."""
    data, offsets = utf8(texts)
    starts, ends, before = words(data, offsets, NON_SPACE)
    sizes = ends - starts
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)), pa.py_buffer(data[NON_SPACE[data]])])
    names = spelled.dictionary_encode().indices.to_numpy().astype(np.int64)
    # Every text stands between unique symbols, so nothing repeats across texts.
    unique = len(names) + np.arange(len(texts) + 1)
    counts = np.diff(before)
    runs = repetitions(np.insert(names, before, unique), int(counts.max(initial=0)), least_repeats)
    runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
    doc = np.searchsorted(before + np.arange(len(before)), runs[:, 0], "right") - 1
    start, length, period = runs[:, 0] - doc - 1, runs[:, 1] - runs[:, 0], runs[:, 2]

    edges = np.zeros(len(names) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    before_kept = np.concatenate(([0], np.cumsum(kept)))[before]
    took = sizes[kept] + 1
    at = np.concatenate(([0], np.cumsum(took)))
    source = np.arange(at[-1]) + np.repeat(starts[kept] - at[:-1], took)
    joined = np.append(data, np.uint8(0x20))[source]
    joined[at[1:] - 1] = 0x20
    whole, bounds = joined.tobytes(), at[before_kept].tolist()
    collapsed = pa.array([whole[a:max(a, b - 1)] for a, b in zip(bounds, bounds[1:])], pa.binary()).cast(pa.string())

    fields = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]
    items = pa.StructArray.from_arrays([pa.array(x) for x in (start - before[doc], length, period)], fields=fields)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32()), items), collapsed


def find_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None, least_repeats: int = 4, least_words: int = 6) -> DataFrame:
    """``docs`` with the periodic ``runs`` of each whole text and its ``collapsed`` text.

    Words are separated by ASCII white space and compared exactly. A run has the ``start`` and
    ``length`` in words and its smallest ``period``; runs are listed by start, then period, and may
    overlap. The collapsed text keeps the first period of every run and joins the words by single
    spaces. Null, empty and blank texts have no runs, and '' is left of them.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")
    added = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return with_text_columns(docs, added, lambda texts: list(text_runs(texts, least_repeats, least_words)), text, keep)
