"""A document quality classifier that learns which passages to look at.

A text is cut into passages, each encoded by what its bytes and words look like. Labels
exist for documents only, so the model learns gated attention: how much each passage counts
in its document. The weighted mean of the encoded passages gives the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import LOWER, NON_SPACE, range_hashes, utf8, with_text_columns, words

PASSAGE_BYTES = 1024
CLASSES = ["other", "lower", "upper", "digit", "space", "\n", ".", ",", "!", "?", "|", "'\"", "-_", "()[]{}", "#$%&*@^~", ":;=/\\<>+"]
N_FEATURES = len(CLASSES) + 5


def byte_classes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for b in range(128):
        c = chr(b)
        kind = "lower" if c.islower() else "upper" if c.isupper() else "digit" if c.isdigit() else "space" if c == " " else None
        table[b] = CLASSES.index(kind) if kind else next((i for i, k in enumerate(CLASSES) if i > 4 and c in k), 0)
    return table


BYTE_CLASS = byte_classes()


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage of about 1 KB, and the number of passages before each text.

    Every text has at least one passage; that of an empty text has zeros only.
    """
    data, offsets = utf8(texts)
    counts = np.maximum(1, -(-np.diff(offsets) // PASSAGE_BYTES))
    before = np.concatenate(([0], np.cumsum(counts)))
    starts = np.repeat(offsets[:-1] - before[:-1] * PASSAGE_BYTES, counts) + np.arange(before[-1]) * PASSAGE_BYTES
    ends = np.minimum(starts + PASSAGE_BYTES, np.repeat(offsets[1:], counts))
    sizes, n = ends - starts, len(starts)
    passage = np.repeat(np.arange(n), sizes)
    shares = np.bincount(passage * len(CLASSES) + BYTE_CLASS[data], minlength=n * len(CLASSES)).reshape(n, -1)
    first, last, _ = words(data, offsets, NON_SPACE)
    hashes = range_hashes(LOWER[data], first, last)
    of = passage[first]
    n_words = np.bincount(of, minlength=n)
    repeats = [np.bincount(of[lag:][hashes[lag:] == hashes[:-lag]], minlength=n) for lag in (1, 2)]
    per_word = np.maximum(n_words, 1)
    features = np.column_stack([shares / np.maximum(sizes, 1)[:, None], *(r / per_word for r in repeats), n_words / np.maximum(sizes, 1),
                                np.log1p(sizes) / 7, np.bincount(of, last - first, minlength=n) / per_word / 10])
    return features, before


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the two attention gates and the document's score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def forward(self, passages: np.ndarray, before: np.ndarray) -> tuple:
        encode, bias, view, gate, pick, out, shift = self.weights
        x = (passages - self.mean) / self.scale
        h = np.tanh(x @ encode + bias)
        t, s = np.tanh(h @ view), 1 / (1 + np.exp(-h @ gate))
        counts = np.diff(before)
        e = (t * s) @ pick
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, before[:-1]), counts))
        a = e / np.repeat(np.add.reduceat(e, before[:-1]), counts)
        z = np.add.reduceat(a[:, None] * h, before[:-1])
        return x, h, t, s, a, z, 1 / (1 + np.exp(-np.clip(z @ out + shift[0], -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.forward(*encode_passages(texts))[-1] if len(texts) else np.zeros(0)


def fit(passages: np.ndarray, before: np.ndarray, labels: np.ndarray, hidden: int = 16, gates: int = 8,
        steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
    """Fit the model to document labels (0 or 1) by Adam on all documents at once."""
    rng = np.random.default_rng(0)
    shapes = [(N_FEATURES, hidden), (hidden,), (hidden, gates), (hidden, gates), (gates,), (hidden,), (1,)]
    weights = [rng.normal(0, 0.3, s) if len(s) == 2 or s == (gates,) else np.zeros(s) for s in shapes]
    if not len(labels):
        return AttentionModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), weights)
    model = AttentionModel(passages.mean(0), passages.std(0) + 0.01, weights)
    counts, moments = np.diff(before), [(np.zeros(s), np.zeros(s)) for s in shapes]
    for step in range(1, steps + 1):
        _, _, view, gate, pick, out, _ = weights
        x, h, t, s, a, z, p = model.forward(passages, before)
        error = (p - labels) / len(labels)
        dz = np.repeat(error[:, None] * out, counts, axis=0)
        da = (dz * h).sum(1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, before[:-1]), counts))
        dt, ds = de[:, None] * pick * s * (1 - t**2), de[:, None] * pick * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ view.T + ds @ gate.T) * (1 - h**2)
        slopes = [x.T @ dh, dh.sum(0), h.T @ dt, h.T @ ds, (t * s).T @ de, z.T @ error, error.sum(keepdims=True)]
        for w, g, (m, v) in zip(weights, slopes, moments):
            g = g + decay * w
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one fold in five, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, text: str = "text", most: int = 6000) -> AttentionModel:
    """Learn from labelled documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows don't count, repeated ids give
    their mean). At most ``most`` documents are used, those with the smallest hashes of their
    ids; only their passages' features reach the driver.
    """
    known = (labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.avg("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(most))
    chosen = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(known), "doc_id")

    def features(texts):
        rows, before = encode_passages(texts)
        return [[rows[a:b].ravel().tolist() for a, b in zip(before, before[1:])]]

    found = with_text_columns(chosen, "passages array<double>", features, "text", ["doc_id", "quality"]).collect()
    found.sort(key=lambda r: (r.doc_id, r.passages))
    bags = [np.array(r.passages).reshape(-1, N_FEATURES) for r in found]
    return fit(np.concatenate([np.zeros((0, N_FEATURES)), *bags]), np.cumsum([0, *map(len, bags)]), np.array([r.quality for r in found]))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the whole text is of good quality."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, "score double", lambda texts: [sent.value.score(texts).tolist()], text, keep)
