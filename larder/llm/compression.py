"""Shared parts of the text classifiers that compare zstandard compressed lengths."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a labelled text that training looks at; of longer ones, a stretch from anywhere.
STRETCH = 32_768


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(texts, labels, weights) of at most ``per_class`` documents with label 0 and as many with 1.

    ``labels`` has ``doc_id`` and the column ``label``; nulls are skipped. The
    sample depends on ids alone. Weights bring back the shares of the classes.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null").distinct()
    counts = {r.label: r.n for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - STRETCH, F.lit(1)))
    stretch = F.substring("text", start.cast("int") + 1, F.lit(STRETCH))
    rows = docs.where("text is not null").join(chosen, "doc_id").select("doc_id", stretch.alias("text"), "label").collect()
    rows.sort(key=lambda r: (r.doc_id * 2654435761 % 4294967291, r.text))
    found = np.array([r.label for r in rows], int)
    weights = np.array([counts.get(k, 0) / max((found == k).sum(), 1) for k in (0, 1)])
    return [r.text for r in rows], found, weights[found] / max(weights.mean(), 1e-9)


def compressor(dictionary: bytes, level: int, **parameters: int) -> zstandard.ZstdCompressor:
    """Compresses short texts with bare frames, so that lengths tell about the text alone."""
    bare = {"write_content_size": 0, "write_checksum": 0, "write_dict_id": 0, "dict_size": len(dictionary)}
    p = zstandard.ZstdCompressionParameters.from_level(level, **bare, **parameters)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=p)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=p)


@dataclass(frozen=True)
class Calibration:
    """Turns features into the probability of label 1: a logistic curve with squares and products."""

    mean: tuple[float, ...]
    spread: tuple[float, ...]
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Calibration:
        """Ridge-regularised fit; without both labels, every score is near the one label's share."""
        if not len(features):
            return cls((0.0,) * features.shape[1], (1.0,) * features.shape[1], ())
        mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        curve = cls(tuple(mean), tuple(spread), ())
        x = curve._terms(features)
        w = np.zeros(x.shape[1])

        def loss(w: np.ndarray) -> float:
            z = x @ w
            return float(weights @ (np.logaddexp(0, z) - labels * z) + 0.5 * w @ w)

        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (weights * (p - labels)) + w
            step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
            size = 1.0
            while size > 1e-4 and loss(w - size * step) > loss(w):
                size /= 2
            w = w - size * step
            if np.abs(size * step).max() < 1e-6:
                break
        return cls(curve.mean, curve.spread, tuple(w))

    def _terms(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / np.array(self.spread), -5, 5)
        n = z.shape[1]
        return np.column_stack([np.ones(len(z)), z, *(z[:, i] * z[:, j] for i in range(n) for j in range(i, n))])

    def scores(self, features: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(features), 0.5)
        return 1 / (1 + np.exp(-np.clip(self._terms(features) @ np.array(self.weights), -30, 30)))
