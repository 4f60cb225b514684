"""Toxicity by compression: which stretches of a text does a toxic dictionary shorten?

Two zstandard dictionaries share the common words of ordinary text. The toxic one
begins with the segments that labelled toxic texts use in many contexts and
ordinary texts hardly use; in the other, blanks stand there. A window that holds
nothing toxic compresses equally with both, whatever its language or topic, and
bytes saved by the toxic dictionary point to toxic wording however long the text
around it. What all windows of a text save, in two divisions into windows, is
calibrated to the probability of being toxic.

Odd input: null texts count as empty, and empty texts get a score as well;
without labelled rows every score is 0.5, and with ordinary ones alone low. All
rows and columns stay; a column that is called ``score`` already gives way.
"""

from __future__ import annotations

import functools
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from larder.llm.compression import Calibration, compressor, labelled_sample
from larder.session import ship_package

WINDOWS = (40, 64)
#: Bytes of a segment, with the space before it; shorter ones are not matched.
SHORTEST, LONGEST = 5, 25
COMMON_WORDS = 3000


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    calibration: Calibration


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """A model from at most ``2 * per_class`` labelled documents."""
    texts, found, weights = labelled_sample(docs, labels, label, per_class)
    learn = np.arange(len(texts)) % 2 == 0
    segments = _segments([t for t, k, x in zip(texts, found, learn) if x and k])
    ordinary = [_words(t) for t, k, x in zip(texts, found, learn) if x and not k]
    toxic = _specific(segments, ordinary)
    common = Counter(w for words in ordinary for w in set(words)).most_common(COMMON_WORDS)
    shared = b"".join(b" " + w[: LONGEST - 1] for w, _ in reversed(common))
    model = ToxicityModel(bytes(len(toxic)) + shared, toxic + shared, Calibration((), (), ()))
    rest = [t for t, x in zip(texts, learn) if not x]
    features = np.array([_features(t, model) for t in rest]).reshape(-1, 3)
    return ToxicityModel(model.ordinary, model.toxic, Calibration.fit(features, found[~learn], weights[~learn]))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the whole text is toxic."""
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    return docs.mapInArrow(_score(model), T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


def _beginnings(word: bytes) -> Iterator[bytes]:
    word = b" " + word
    return (word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))


def _segments(texts: list[str]) -> tuple[dict[bytes, int], int]:
    """(beginnings of words -> different words that they follow, number of words).

    Counting contexts instead of places keeps the wording of much copied texts out.
    """
    documents = [_words(t) for t in texts]
    total = sum(map(len, documents))
    least = 3 + total // 50_000
    often: Counter = Counter()
    for word, n in Counter(w for words in documents for w in words).items():
        for part in _beginnings(word):
            often[part] += n
    contexts = defaultdict(set)
    for words in documents:
        for before, word in zip([b"", *words], words):
            for part in _beginnings(word):
                if often[part] < least:
                    break
                contexts[part].add(before)
    return {part: len(c) for part, c in contexts.items() if len(c) >= least}, total


def _specific(segments: tuple[dict[bytes, int], int], ordinary: list[list[bytes]]) -> bytes:
    """The segments at least 20 times as frequent as in ordinary text, the most frequent last."""
    contexts, total = segments
    elsewhere: Counter = Counter()
    for word, n in Counter(w for words in ordinary for w in words).items():
        for part in _beginnings(word):
            if part in contexts:
                elsewhere[part] += n
    size = sum(map(len, ordinary))
    good = {p: n for p, n in contexts.items() if n * size > 20 * (elsewhere[p] + 1) * total}
    longer: Counter = Counter()
    for part, n in good.items():
        longer[part[:-1]] = max(longer[part[:-1]], n)
    chosen: set[bytes] = set()
    for part in sorted(good, key=len):  # as long as all its uses agree, and no longer
        if longer[part] < 0.8 * good[part] and not any(part[:n] in chosen for n in range(SHORTEST, len(part))):
            chosen.add(part)
    return b"".join(sorted(chosen, key=lambda p: (good[p], p)))


@functools.lru_cache(maxsize=2)
def _compressors(ordinary: bytes, toxic: bytes) -> list:
    wide = {"window_log": 17, "hash_log": 20, "chain_log": 20, "strategy": zstandard.STRATEGY_FAST, "min_match": SHORTEST}
    return [compressor(d, 1, **wide) for d in (ordinary, toxic)]


def _features(text: str | None, model: ToxicityModel) -> tuple[float, float, float]:
    """What the toxic dictionary saves in either division into windows, and the text's size."""
    ordinary, toxic = _compressors(model.ordinary, model.toxic)
    data = b" " + b" ".join(_words(text))
    saved = []
    for size in WINDOWS:
        total = start = 0
        while start < len(data):
            end = data.find(b" ", start + size)
            window = data[start : end if end > 0 else len(data)]
            total += max(len(ordinary.compress(window)) - len(toxic.compress(window)), 0)
            start += len(window)
        saved.append(total)
    return math.log1p(min(saved)), math.log1p(max(saved)), math.log(len(data))


def _score(model: ToxicityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([_features(t.as_py(), model) for t in batch["text"]]).reshape(-1, 3)
            scores = pa.array(model.calibration.scores(features))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])
        # Workers live on after this task, and their memory with them.
        _compressors.cache_clear()
        pa.default_memory_pool().release_unused()

    return run
