"""Quality classifier: attention-based multiple-instance learning over passages.

A document is a bag of passages of which only the whole has a label.  Every passage
is encoded, gated attention weighs the encodings, and the weighted sum is scored.
The weights are learned from document labels on a bounded sample; scoring reads
every passage of every text on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most.
MAX_LABELLED = 4000
PASSAGE_BYTES = 512
LAGS = range(1, 25)

_KINDS = 8
_KIND = np.full(256, 6, np.uint8)  # other symbols
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[ord(c) for c in " \t"]] = 3
_KIND[[ord(c) for c in "\n\r"]] = 4
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 5
_KIND[128:] = 7
N_FEATURES = _KINDS**2 + len(LAGS) + 1


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the text that each belongs to.

    A passage is 512 bytes of a text or what is left of it; an empty text has one empty
    passage.  Features are the shares of neighbouring character kinds, the shares of bytes
    equal to the byte 1 to 24 places before, which repetition raises, and the fill.
    """
    raw = [t.encode() for t in texts]
    sizes = np.array([len(r) for r in raw])
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    owner = np.repeat(np.arange(len(raw)), counts)
    data = np.frombuffer(b"".join(r.ljust(c * PASSAGE_BYTES, b"\0") for r, c in zip(raw, counts)), np.uint8)
    data = data.reshape(-1, PASSAGE_BYTES)
    out = np.zeros((len(data), N_FEATURES), np.float32)
    for at in range(0, len(data), 4096):
        rows = data[at : at + 4096]
        used = rows > 0
        size = np.maximum(1, used.sum(axis=1))[:, None]
        kind = _KIND[rows]
        pair = kind[:, :-1] * np.int64(_KINDS) + kind[:, 1:] + np.arange(len(rows))[:, None] * _KINDS**2
        pairs = np.bincount(pair[used[:, 1:]], minlength=len(rows) * _KINDS**2).reshape(len(rows), -1)
        same = [((rows[:, lag:] == rows[:, :-lag]) & used[:, lag:]).sum(axis=1) for lag in LAGS]
        out[at : at + 4096] = np.hstack([pairs / size, np.stack(same, axis=1) / size, size / PASSAGE_BYTES])
    return out, owner


class AttentionModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    encode_bias: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    judge: np.ndarray
    judge_bias: np.ndarray

    def _forward(self, x: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
        coded = np.tanh(x @ self.encode + self.encode_bias)
        content, gate = np.tanh(coded @ self.attend), 1 / (1 + np.exp(-coded @ self.gate))
        energy = (content * gate) @ self.weigh
        grown = np.exp(energy - np.maximum.reduceat(energy, starts)[owner])
        share = grown / np.add.reduceat(grown, starts)[owner]
        bag = np.add.reduceat(coded * share[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ self.judge + self.judge_bias, -30, 30)))
        return coded, content, gate, share, bag, score

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        x, owner = passage_features(texts)
        starts = np.searchsorted(owner, np.arange(len(texts)))
        return self._forward((x - self.mean) / self.scale, starts, owner)[-1]


def fit_attention(texts: list[str], labels: np.ndarray, steps: int = 300, width: int = 24, seed: int = 7) -> AttentionModel:
    """Fit by Adam on the cross-entropy of document labels, with both labels weighing the same."""
    x, owner = passage_features(texts)
    starts = np.searchsorted(owner, np.arange(len(texts)))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    model = AttentionModel(
        mean, scale, draw(N_FEATURES, width), np.zeros(width, np.float32), draw(width, 16), draw(width, 16), draw(16),
        draw(width), np.zeros(1, np.float32),
    )
    positive = max(1, labels.sum())
    balance = np.where(labels == 1, len(labels) / 2 / positive, len(labels) / 2 / max(1, len(labels) - positive))
    first, second = [[np.zeros_like(p) for p in model[2:]] for _ in range(2)]
    for step in range(1, steps + 1):
        coded, content, gate, share, bag, score = model._forward(x, starts, owner)
        error = ((score - labels) * balance / len(labels)).astype(np.float32)
        to_bag = error[:, None] * model.judge
        to_share = (coded * to_bag[owner]).sum(axis=1)
        to_energy = share * (to_share - np.add.reduceat(share * to_share, starts)[owner])
        to_content = to_energy[:, None] * model.weigh * gate * (1 - content**2)
        to_gate = to_energy[:, None] * model.weigh * content * gate * (1 - gate)
        to_coded = share[:, None] * to_bag[owner] + to_content @ model.attend.T + to_gate @ model.gate.T
        to_input = to_coded * (1 - coded**2)
        slopes = [
            x.T @ to_input, to_input.sum(axis=0), coded.T @ to_content, coded.T @ to_gate,
            (content * gate).T @ to_energy, bag.T @ error, error.sum(keepdims=True),
        ]
        moved = []
        for i, (value, slope) in enumerate(zip(model[2:], slopes)):
            slope = slope + 1e-4 * value
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            pace = 0.01 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            moved.append((value - pace * first[i] / (np.sqrt(second[i]) + 1e-8)).astype(np.float32))
        model = AttentionModel(mean, scale, *moved)
    return model


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    max_labelled: int = MAX_LABELLED,
) -> AttentionModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their key.

    Rows without a label or key are left out.  Without any labelled document, every text scores near 0.5.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(key).agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64(key), key).limit(max_labelled)
    )
    sample = chosen.join(docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text")), key)
    rows = sample.orderBy(F.xxhash64(key), key).select("_text", "_label").toPandas()
    if rows.empty:
        rows = pd.DataFrame({"_text": ["", ""], "_label": [0, 1]})
    return fit_attention(rows["_text"].tolist(), rows["_label"].to_numpy(np.float32))


def _score(model: AttentionModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                scores = model.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(scores, pa.float64())], names=["key", "score"]
                )

    return run


def score_quality(docs: DataFrame, model: AttentionModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row; a null text is scored as an empty one."""
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(_score(model), f"key {kind}, score double").withColumnRenamed("key", key)
