"""Quality rules: counted base rules plus a classifier trained on labelled documents.

The classifier is a logistic regression on hashed word and character n-grams.
Workers turn each whole text into one short vector; the model is fitted on a
bounded number of labelled rows, calibrated to probabilities on rows held out
from the fit, and then scores every document in Arrow batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.sampling import lowest_hashes

HASH_BITS = 11
MIXER = np.uint32(2654435761)
WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5

RESULT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, quality double, kept boolean"
)
RESULT_ARROW = pa.struct([
    *[(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
    ("base_failed", pa.bool_()), ("quality", pa.float64()), ("kept", pa.bool_()),
])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-gram vector, and the scale and shift that calibrate its score."""

    weights: np.ndarray
    scale: float
    shift: float
    held_out_accuracy: float

    def probability(self, vector: np.ndarray) -> float:
        return float(_sigmoid(self.scale * (vector @ self.weights) + self.shift))


def ngram_vector(text: bytes, words: list[bytes]) -> np.ndarray:
    """Square roots of the shares of hashed words and word pairs, then of character triples."""
    one = np.fromiter(map(crc32, words), np.uint32, len(words))
    grams = np.concatenate([one, one[:-1] * np.uint32(31) + one[1:]])
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    triples = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    parts = []
    for hashes in (grams, triples):
        counts = np.bincount((hashes * MIXER) >> np.uint32(32 - HASH_BITS), minlength=1 << HASH_BITS)
        parts.append(np.sqrt(counts / max(1, len(hashes))))
    return np.concatenate(parts).astype(np.float32)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, reached = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, reached)
            reached = i + 3
    return covered


def _measure(text: str | None, model: QualityModel | None, keep_from: float) -> dict:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    quality = model.probability(ngram_vector(data, words)) if model else None
    return {
        "n_words": len(words),
        "word_chars": len(text) - len(data) + len(data.translate(None, WHITE_SPACE)),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "quality": quality,
        "kept": not failed and (quality is None or quality >= keep_from),
    }


def quality_of(model: QualityModel | None, keep_from: float = KEEP_FROM) -> Callable[[Column], Column]:
    """A column function that gives each text its counts, calibrated quality and verdict.

    A null text counts as empty. An empty or very short text fails the base
    rules. Without a model (no labelled rows of both kinds) the base rules
    alone decide and ``quality`` is null.
    """

    @F.arrow_udf(RESULT)
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([_measure(text.as_py(), model, keep_from) for text in texts], RESULT_ARROW)

    return measured


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, used: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Class-balanced logistic regression on the rows ``used``; x holds a constant column."""
    weight = np.where(y > 0, 0.5 / (y * used).sum(), 0.5 / ((1 - y) * used).sum()).astype(x.dtype) * used
    rate = 4 / float(weight @ np.einsum("ij,ij->i", x, x) + 4 * penalty)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        new = ahead - rate * (x.T @ (weight * (_sigmoid(x @ ahead) - y)) + penalty * ahead)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> QualityModel | None:
    """Fit the model on at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 poor; other values and nulls are left out). Every
    third row is held out to calibrate. Returns None when a class is missing.
    """
    labelled = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("quality").alias("label"))
    picked = lowest_hashes(labelled, ["doc_id"], max_rows, labelled.count(), ties=("label",))

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        encoded = ((text.as_py() or "").encode() for text in texts)
        return pa.array([ngram_vector(data, data.split()).astype(np.float16).tobytes() for data in encoded], pa.binary())

    # The picked rows are bounded by max_rows, so they can go to every task and their vectors to the driver.
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .select("doc_id", "label", vectors("text").alias("vector"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).toArrow()
    )
    y = np.array(rows["label"].to_pylist(), np.float32)
    held = np.arange(len(y)) % 3 == 2
    if any(len(set(part)) < 2 for part in (y[held], y[~held])):
        return None
    # One matrix for both fits, filled row by row, to keep the driver small.
    x = np.ones((len(y), (2 << HASH_BITS) + 1), np.float32)
    for i, vector in enumerate(rows["vector"]):
        x[i, :-1] = np.frombuffer(vector.as_buffer(), np.float16)
    fitted = _logistic(x, y, (~held).astype(np.float32))
    score = x @ fitted
    spread = float(score[held].std()) or 1.0
    scale, shift = _logistic(np.column_stack([score / spread, x[:, -1]]), y, held.astype(np.float32))
    scale /= spread
    right = (scale * score[held] + shift > 0) == (y[held] > 0)
    return QualityModel(fitted[:-1], float(scale), float(shift + scale * fitted[-1]), float(right.mean()))
