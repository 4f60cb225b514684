"""Words of text columns as 64-bit hashes, computed with numpy on Arrow batches.

Tasks that compare word sequences (shared passages, repeated passages, near
copies) never need the words themselves, only their equality. ``WordTable``
splits and hashes a slice of an Arrow string column at once; a slice holds a
megabyte of text, or one document where that is longer, so memory is bound
by the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
#: Words of more bytes are hashed one at a time.
LONG_WORD = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_classes(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """(is a word byte, replacement byte) for each of the 256 byte values."""
    word = np.ones(256, bool)
    word[list(separators)] = False
    fold = np.arange(256, dtype=np.uint8)
    if fold_case:
        fold[ord("A") : ord("Z") + 1] += 32
    return word, fold


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that each bit depends on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``SLICE_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


class WordTable:
    """The words of a slice of texts, in order.

    ``first`` holds each document's first word number, with the number of all
    words at its end; ``starts`` and ``ends`` are byte positions in ``data``;
    ``hashes`` has one value per word. A null text has no words.
    """

    def __init__(self, texts: pa.Array, word: np.ndarray, fold: np.ndarray):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if size else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        self.data = np.zeros(size + 8, np.uint8)
        np.take(fold, raw, out=self.data[:size])
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = word[raw]
        begins = inside[1:] & ~inside[:-1]
        stops = ~inside[1:] & inside[:-1]
        edge = offsets[1:-1]
        edge = edge[inside[edge] & inside[edge + 1]]  # a word never runs on into the next document
        begins[edge] = stops[edge] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        length = self.ends - self.starts
        out = length.astype(np.uint64) * _ODD
        eight = np.ndarray((max(len(self.data) - 7, 0),), "<u8", self.data.data, strides=(1,))
        live = np.flatnonzero(length <= LONG_WORD)
        at, left = self.starts[live], length[live]
        while len(live):
            keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - np.minimum(left, 8)) * 8).astype(np.uint64)
            out[live] = mix(out[live] ^ (eight[at] & keep)) + _ODD
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
        for i in np.flatnonzero(length > LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return out

    def counts(self) -> np.ndarray:
        """Words of each document."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The document (row of the slice) of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def joined(self, document: int, kept: np.ndarray) -> str:
        """The document's words that ``kept`` marks, with single spaces between them."""
        a, b = self.first[document], self.first[document + 1]
        at = np.flatnonzero(kept[a:b]) + a
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[at], self.ends[at])).decode("utf-8", "replace")

    def whole(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on belong to one document."""
        left = np.repeat(self.first[1:], self.counts()) - np.arange(len(self.starts))
        return left >= n


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` values from each position on; positions near the end wrap to zeros."""
    out, done, power, step, multiplier = np.zeros_like(hashes), 0, hashes.copy(), 1, int(_ODD)
    while True:  # sequences of 1, 2, 4 ... values, put together by the binary digits of n
        if n & step:
            out = out * np.uint64(pow(int(_ODD), step, 1 << 64)) + _ahead(power, done)
            done += step
        if step * 2 > n:
            return mix(out)
        power = power * np.uint64(multiplier) + _ahead(power, step)
        step, multiplier = step * 2, multiplier * multiplier % (1 << 64)


def _ahead(x: np.ndarray, by: int) -> np.ndarray:
    if not by:
        return x
    out = np.zeros_like(x)
    out[: max(len(x) - by, 0)] = x[by:]
    return out


def sliding(x: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over the ``n`` values from each position on."""
    step, out = 1, x
    while step < n:
        jump = min(step, n - step)
        out = out.copy()
        pick(out[: max(len(out) - jump, 0)], out[jump:].copy(), out=out[: max(len(out) - jump, 0)])
        step += jump
    return out


def winnow(grams: np.ndarray, valid: np.ndarray, n: int) -> np.ndarray:
    """Whether each gram is the least of some ``n`` neighbouring grams.

    ``valid`` marks the grams at which a run of ``n`` begins that lies within
    one document. Equal runs choose equal grams wherever they stand, so two
    documents that share a run share a chosen gram of it.
    """
    least = np.where(valid, sliding(grams, n, np.minimum), np.uint64(0))
    # A gram is chosen if the largest of the least values of the runs that hold it is its own.
    padded = np.concatenate([np.zeros(n - 1, np.uint64), least])
    held = np.concatenate([np.zeros(n - 1, bool), valid])
    return (sliding(padded, n, np.maximum)[: len(grams)] == grams) & sliding(held, n, np.maximum)[: len(grams)]
