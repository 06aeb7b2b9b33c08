"""Word and shingle hashes of many texts at once, with numpy over Arrow buffers.

Texts are UTF-8.  A word is a run of bytes other than space, tab and the line and page
breaks (0x09-0x0D, 0x20); ``A-Z`` count as ``a-z``.  Hashes are 64-bit, the same in every
task and run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once: numpy needs some ten integers of eight bytes for each.
CHUNK_BYTES = 2 << 20
_PIECE = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Maps ASCII punctuation and control characters to spaces.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _release() -> None:
    """Hand memory that is free but kept, by Arrow and by the C library, back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(run: Callable) -> Callable:
    """``run`` over the batches of a task, after which the worker keeps no free memory.

    Spark keeps its Python workers for later tasks, also of stages that need none, so what
    they hold is missing there.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        _release()
    return task


def lean_group(run: Callable) -> Callable:
    """The same for ``run`` over one group."""
    def task(group: pa.Table) -> pa.Table:
        out = run(group)
        _release()
        return out
    return task


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over the others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(_INVERSE, _PIECE)


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes`` of text.

    Yields the first row's index, the bytes and the offsets of the run's texts.  A null
    is an empty text; a longer text is a run of its own.
    """
    column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        end = min(max(end, at + 1), len(column))
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions of all words, and the index of each text's first word (plus the total)."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, and the index of each text's first word (plus the total)."""
    starts, first = word_starts(data, offsets)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        end = int(np.searchsorted(starts, starts[at] + _PIECE))
        end = max(end - 1, at + 1) if end < len(starts) else end
        lo, hi = starts[at], starts[end] if end < len(starts) else len(data)
        piece = data[lo:hi]
        up, down = (_UP, _DOWN) if len(piece) <= _PIECE else (_powers(_BASE, len(piece)), _powers(_INVERSE, len(piece)))
        terms = _CODE[piece] * up[:len(piece)]
        terms[SPACE[piece]] = 0
        begin = starts[at:end] - lo
        out[at:end] = np.add.reduceat(terms, begin) * down[begin]
        at = end
    return mix(out), first


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    factor = _powers(np.uint64(0xD1342543DE82EF95), width + 1)
    n = len(words) - width + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for j in range(width if n > 0 else 0):
        rolled += words[j:j + n] * factor[j]
    rolled = mix(rolled)
    out = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if hi - lo >= width:
            own = np.sort(rolled[lo:hi - width + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif hi > lo:
            out.append(mix((words[lo:hi] * factor[:hi - lo]).sum(keepdims=True) + np.uint64(hi - lo)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
