"""Words, lines and their hashes of whole Arrow batches of texts, as numpy arrays.

Spark hands a task its texts as Arrow batches.  The functions here read the
UTF-8 bytes of a batch in place, so that splitting, counting and hashing cost
a few numpy passes over the bytes and no Python step per word.  White space is
ASCII white space (``[\\x20\\x09-\\x0D]``) and lower case concerns A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes (a longer text makes a slice alone).
SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Base of the hash of a text that is shorter than a window.
SHORT_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def byte_table(characters: str) -> np.ndarray:
    """A 256-entry truth table of some ASCII characters, to index with bytes."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Texts:
    """A slice of rows with the bytes of one text column; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def lowered(self) -> Texts:
        return Texts(self.rows, _LOWER[self.data], self.bounds)


@dataclass
class Spans:
    """Words or lines of a slice: byte range and number of the text that each lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def first_of_text(self, n_texts: int) -> np.ndarray:
        """For each text, the index of its first span; one more entry closes the last text."""
        return np.searchsorted(self.text, np.arange(n_texts + 1))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[Texts]:
    """The rows of all batches in slices of about ``SLICE_BYTES`` of text; a null text counts as empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
        content = texts.buffers()[2]
        data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            yield Texts(batch.slice(at, to - at), data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
            at = to


def words(texts: Texts) -> Spans:
    """Maximal runs of bytes that are not white space, within each text."""
    inside = ~_SPACE[texts.data]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    first = texts.bounds[:-1]
    before[first[first < len(inside)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    last = texts.bounds[1:][texts.bounds[1:] > 0] - 1
    after[last] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Spans(start, end, np.searchsorted(texts.bounds, start, "right") - 1)


def lines(texts: Texts) -> Spans:
    """The pieces of each text between line feeds; an empty text has one empty line."""
    feeds = np.flatnonzero(texts.data == 0x0A)
    of = np.searchsorted(texts.bounds, feeds, "right") - 1
    start = np.concatenate([texts.bounds[:-1], feeds + 1])
    text = np.concatenate([np.arange(len(texts)), of])
    end = np.concatenate([feeds, texts.bounds[1:]])
    text_of_end = np.concatenate([of, np.arange(len(texts))])
    by_start, by_end = np.lexsort((start, text)), np.lexsort((end, text_of_end))
    return Spans(start[by_start], end[by_end], text[by_start])


def strip(texts: Texts, spans: Spans) -> Spans:
    """The spans without white space at both ends (an all-space span becomes empty)."""
    inside = np.flatnonzero(~_SPACE[texts.data])
    left, right = np.searchsorted(inside, spans.start), np.searchsorted(inside, spans.end)
    some = right > left
    inside = np.append(inside, 0)
    start = np.where(some, inside[np.minimum(left, len(inside) - 1)], spans.start)
    end = np.where(some, inside[np.maximum(right - 1, 0)] + 1, spans.start)
    return Spans(start, end, spans.text)


def span_hashes(texts: Texts, spans: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes in every process."""
    n = len(texts.data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((texts.data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n), out=total[1:])
    own = (total[spans.end] - total[spans.start]) * _power_table(_BASE_INVERSE, n + 1)[spans.start]
    return mix(own ^ (spans.end - spans.start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` neighbouring spans that stay within one text.

    ``first`` comes from ``Spans.first_of_text``.  Returns the hashes and the
    index of each run's first span.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:len(hashes) - size + 1 + k]
    whole = np.ones(len(out) + size - 1, bool)
    for k in range(1, size):
        ends = first[1:] - k
        whole[ends[(ends >= 0) & (ends >= first[:-1])]] = False
    at = np.flatnonzero(whole[:len(out)])
    return mix(out[at]), at


def keep_spans(texts: Texts, spans: Spans, keep: np.ndarray) -> pa.Array:
    """The texts with only the flagged lines left, joined by line feeds."""
    size = len(texts.data)
    kept_text = spans.text[keep]
    last = np.ones(len(kept_text), bool)
    last[:-1] = kept_text[1:] != kept_text[:-1]
    start, end = spans.start[keep], spans.end[keep] + ~last  # the line feed goes along, but for the last line
    edges = np.zeros(size + 2, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, end, -1)
    inside = np.cumsum(edges[:size]) > 0
    data = texts.data[inside]
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(texts.per_text(inside), out=bounds[1:])
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.string())
