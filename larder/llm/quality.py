"""Text quality by compression: does a text look more like good or like bad text?

Two zstandard dictionaries are cut from labelled good and bad texts. A text is
compressed with each, and the difference of its compressed lengths, relative to
its size, is calibrated to the probability of being good. How well it compresses
at all goes into the calibration too, since endless repetition suits any dictionary.

Odd input: null texts count as empty, and empty texts get a score as well;
without labelled rows every score is 0.5. All rows and columns stay; a column
that is called ``score`` already gives way.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from larder.llm.compression import Calibration, compressor, labelled_sample
from larder.session import ship_package

DICTIONARY, PIECE, WINDOW = 32 << 10, 256, 512


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    calibration: Calibration


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 4000) -> QualityModel:
    """A model from at most ``2 * per_class`` labelled documents."""
    texts, found, weights = labelled_sample(docs, labels, label, per_class)
    half = len(texts) // 2
    good, bad = (_dictionary([t for t, k in zip(texts[:half], found[:half]) if k == want]) for want in (1, 0))
    features = _features(texts[half:], good, bad)
    return QualityModel(good, bad, Calibration.fit(features, found[half:], weights[half:]))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the whole text is good."""
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    return docs.mapInArrow(_score(model), T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def _dictionary(texts: list[str]) -> bytes:
    """Pieces from all over the texts."""
    random, pieces = np.random.default_rng(11), []
    for text in texts:
        data = text.encode("utf-8", "replace")
        for _ in range(DICTIONARY // PIECE // len(texts) + 1):
            at = int(random.integers(0, max(len(data) - PIECE, 0) + 1))
            pieces.append(data[at : at + PIECE])
    return b"".join(pieces[i] for i in random.permutation(len(pieces)))[:DICTIONARY]


@functools.lru_cache(maxsize=2)
def _compressors(good: bytes, bad: bytes) -> list:
    return [compressor(d, 3, source_size=WINDOW) for d in (good, bad)]


def _features(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    as_good, as_bad = _compressors(good, bad)
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        windows = [data[a : a + WINDOW] for a in range(0, len(data) or 1, WINDOW)]
        g, b = (sum(len(c.compress(w)) for w in windows) for c in (as_good, as_bad))
        out[i] = (g - b) / max(g, b), math.log(min(g, b) / (len(data) or 1)), math.log(len(data) + 1)
    return out


def _score(model: QualityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            features = np.concatenate([_features([t], model.good, model.bad) for t in texts] or [np.zeros((0, 3))])
            scores = pa.array(model.calibration.scores(features))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return run
