"""Token counts of whole texts, without moving words between tasks.

Counts come from two tiers of word lengths, both looked up where the text is
read. The first is a table of frequent words that every task gets: the words in
the tokenizer's own vocabulary, which holds what is frequent in text at large
and is bounded by its size. Other words are encoded when they first come up and
remembered by the worker.

Odd input: null and empty texts have no tokens; special strings count as the
tokenizer handles them by default; all rows and columns stay, and a column that
is called ``n_tokens`` already gives way.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from larder.llm.tokens import LONGEST, Words, word_encoder
from larder.session import ship_package


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of ids of ``text`` without added special tokens."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))
    docs = docs.drop("n_tokens")
    return docs.mapInArrow(_count(shared), T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())]))


@functools.lru_cache(maxsize=4)
def frequent_lengths(definition: str) -> dict[str, int]:
    """Number of ids of each vocabulary entry that is a whole word."""
    encoder = word_encoder(definition)
    ids = [[i] for i in encoder.tokenizer.get_vocab().values()]
    entries = {w for w in encoder.tokenizer.decode_batch(ids) if len(w) <= LONGEST}
    words = sorted(w for w in entries if encoder.split(w) == [w])
    return {w: len(e.ids) for w, e in zip(words, encoder.tokenizer.encode_batch(words, add_special_tokens=False))}


@functools.lru_cache(maxsize=4)
def _lengths(definition: str) -> Words:
    return Words(lambda word: len(word_encoder(definition).word(word)))


def _count(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        encoder, lengths = word_encoder(definition), _lengths(definition)
        if not lengths.known:
            lengths.known = frequent
            lengths.update(frequent)

        def count(text: str | None) -> int:
            words = encoder.split(text or "")
            return len(encoder.whole(text)) if words is None else sum(map(lengths.__getitem__, words))

        for batch in batches:
            counts = pa.array([count(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, "n_tokens"])

    return run
