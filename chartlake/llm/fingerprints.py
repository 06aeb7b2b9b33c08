"""Document fingerprints from the terms that tell documents apart (I-Match).

Of a text's distinct words only those within a band of document frequency count: common
words say nothing and rare ones are often noise.  The band's words are the lexicon.  Several
random subsets of the lexicon each give one hash of the text's sorted terms in that subset,
so an edit changes the hashes of the subsets that it touches and leaves the others.

Subsets come in ``SCALES`` densities, because a subset tells most about texts that have about
one term in it.  Two fingerprints are as alike as their equal share of hashes at the density
where that share is largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.llm import textblocks as tb
from chartlake.session import checkpoint_root

#: Share of documents that a term of the lexicon occurs in.  Since a document has at most so
#: many distinct terms, the lexicon has at most their mean number / ``BAND[0]`` terms.
BAND = (0.0005, 0.05)
SUBSETS = 24
SCALES = (2, 4, 6, 8, 10)  # subsets hold one term in 4, 16, 64, 256 and 1024
_COUNTED = 1 << 20


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text, sorted, and each text's first term (plus the total)."""
    sets = tb.shingles(*tb.word_hashes(data, offsets), 1)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _summed(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms, sorted, and each one's total count."""
    terms, place = np.unique(terms, return_inverse=True)
    return terms, np.bincount(place, counts, len(terms))


def _frequencies(blocks: int):
    """How many of a task's texts have each term, packed by ranges of the terms' hashes.

    Counts are added up within the task, so a term is sent again only after ``_COUNTED`` others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        held: list[np.ndarray] = []

        def added(terms, counts):
            new, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            terms, counts = _summed(np.concatenate([terms, new]), np.concatenate([counts, times.astype(np.uint32)]))
            return terms, counts.astype(np.uint32)

        def packed(terms, counts):
            block = terms // np.uint64((1 << 64) // blocks + 1)
            cuts = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
            spans = [(b, lo, hi) for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if hi > lo]
            return pa.RecordBatch.from_arrays([
                pa.array([b for b, _, _ in spans], pa.int64()),
                pa.array([terms[lo:hi].tobytes() for _, lo, hi in spans], pa.binary()),
                pa.array([counts[lo:hi].tobytes() for _, lo, hi in spans], pa.binary())],
                names=["block", "terms", "counts"])

        known = nothing
        for batch in batches:
            for _, data, offsets in tb.chunks(batch.column("text")):
                held.append(_terms(data, offsets)[0])
                if sum(map(len, held)) > _COUNTED // 2:
                    known = added(*known)
                    if len(known[0]) > _COUNTED:
                        yield packed(*known)
                        known = nothing
        if held:
            known = added(*known)
        yield packed(*known)
    return run


def _banded(low: float, high: float):
    """The terms of one block whose total count is within the band."""
    def run(block: pa.Table) -> pa.Table:
        terms = np.frombuffer(b"".join(block.column("terms").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(block.column("counts").to_pylist()), np.uint32)
        terms, total = _summed(terms, counts)
        return pa.table({"term": pa.array(terms[(total >= low) & (total <= high)].view(np.int64))})
    return run


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms that a share of documents within ``band`` has.

    ``docs`` has ``text``; null texts count as documents without terms.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.count()
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (docs.select("text").mapInArrow(tb.lean(_frequencies(blocks)), "block long, terms binary, counts binary")
             .groupBy("block").applyInArrow(tb.lean_group(_banded(max(2, band[0] * rows), band[1] * rows)), "term long").toPandas())
    return np.sort(found["term"].to_numpy(np.int64).view(np.uint64))


def _hashes(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> list[str]:
    terms, first = _terms(data, offsets)
    docs = len(offsets) - 1
    owner = np.repeat(np.arange(docs), np.diff(first))
    if len(known):
        inside = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms
        # A text without lexicon terms is told by all its terms.
        inside |= (np.bincount(owner[inside], minlength=docs) == 0)[owner]
        terms, owner = terms[inside], owner[inside]
    out = np.zeros((docs, len(SCALES), SUBSETS), np.uint64)
    for j in range(SUBSETS):
        own, of = terms, owner
        draw = tb.mix(own + np.uint64(0x9E3779B97F4A7C15 * (j + 1) % (1 << 64)))
        for s, bits in enumerate(SCALES):
            keep = draw < np.uint64(1 << (64 - bits))
            own, of, draw = own[keep], of[keep], draw[keep]
            if len(own):
                begin = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
                out[of[begin], s, j] = tb.mix(np.add.reduceat(tb.mix(own), begin)) % np.uint64(0xFFFF) + np.uint64(1)
    raw = out.astype(">u2").tobytes().hex()
    width = 4 * len(SCALES) * SUBSETS
    return [raw[i * width:(i + 1) * width] for i in range(docs)]


def fingerprint(docs: DataFrame, columns: dict[str, str], terms: np.ndarray) -> DataFrame:
    """Add a fingerprint for each text column: ``columns`` maps text columns to new names.

    ``terms`` is a :func:`lexicon`.  A fingerprint is ``SUBSETS`` hashes of four hexadecimal
    digits for each density, ``0000`` where the text has no term in the subset.  Null and
    empty texts have all zeros; equal texts have equal fingerprints.
    """
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array([h for _, data, offsets in tb.chunks(batch.column(c))
                             for h in _hashes(data, offsets, known.value)], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *columns.values()])

    docs = docs.drop(*columns.values())
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"`{c}` string" for c in columns.values()]
    return docs.mapInArrow(tb.lean(run), ", ".join(fields))


def compare(docs: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add how alike two fingerprint columns are, from 0 to 1: ``pairs`` maps new names to columns.

    Equal fingerprints are 1, also those of two empty texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = {c: np.frombuffer(bytes.fromhex("".join(batch.column(c).to_pylist())), ">u2")
                      .reshape(-1, len(SCALES), SUBSETS) for c in {c for pair in pairs.values() for c in pair}}
            new = []
            for a, b in pairs.values():
                x, y = hashes[a], hashes[b]
                told = ((x != 0) | (y != 0)).sum(2)
                alike = ((x == y) & (x != 0)).sum(2)
                # Few subsets with terms would make chance hits count much.
                shares = (alike / np.maximum(told, SUBSETS // 3)).max(1)
                new.append(pa.array(np.where((x == y).all((1, 2)), 1.0, shares)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *pairs])

    docs = docs.drop(*pairs)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"`{c}` double" for c in pairs]
    return docs.mapInArrow(tb.lean(run), ", ".join(fields))
