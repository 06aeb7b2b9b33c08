"""Rank all documents for each of a set of search items: lexical search turned round.

The items are the small side, so they are indexed instead of the documents.  An inverted
index over the items' terms goes to every task; each document's term counts stream through
it once, and every item keeps the best documents of the task in a bounded heap.  The heaps of
all tasks are merged at the end.  No index of the documents is built or stored.

A term is a run of ASCII letters and digits and of all characters beyond ASCII; only ``A-Z``
count as ``a-z``.  Scores are BM25 in whole numbers, so they are the same on every machine.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.llm import textblocks as tb
from chartlake.session import checkpoint_root

#: Terms of items, counted once an item, and items that one index holds.  More items are
#: searched in further passes.
INDEX_TERMS, INDEX_ITEMS = 1 << 20, 2000
_CHUNK = 1 << 20
#: Groups in which an item's heaps are merged before the last merge.
_MERGES = 64
_DOCUMENTS, _TERMS = -1, -2


class Index(NamedTuple):
    """Items by term: the postings of term ``t`` are those from ``begins[t]`` to ``begins[t + 1]``."""

    terms: np.ndarray
    begins: np.ndarray
    items: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    ids: pa.Array


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut one text's bytes between terms into pieces of about ``_CHUNK``."""
    at = 0
    while at < len(data):
        end = at + _CHUNK
        while end < len(data):
            gap = np.flatnonzero(data[end:end + 4096] == 32)
            if len(gap):
                end += int(gap[0])
                break
            end += 4096
        yield data[at:end]
        at = end


def _text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Term hashes of runs of texts: index of the first text, hashes, and each text's first
    (plus the total).  A text longer than a run comes in several pieces."""
    for at, data, offsets in tb.chunks(column, _CHUNK):
        data = tb.PLAIN[data]
        if len(offsets) == 2 and len(data) > 2 * _CHUNK:
            for piece in _pieces(data):
                yield at, *tb.word_hashes(piece, np.array([0, len(piece)]))
        else:
            yield at, *tb.word_hashes(data, offsets)


def _counted(column: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Counts of the given terms (sorted hashes) in runs of texts.

    Yields the index of the first text, the number of all terms of each text, and for each
    text and term that it has: the text, the term's place in ``terms`` and the count.
    """
    def joined(parts: list) -> tuple:
        at, length, _, term, count = (np.concatenate(x) if i > 1 else x for i, x in enumerate(zip(*parts, strict=True)))
        total = np.bincount(term, count, len(terms)).astype(np.int64)
        term = np.flatnonzero(total)
        return at[0], sum(length), np.zeros(len(term), np.int64), term, total[term]

    held: list = []
    for at, hashes, first in _text_terms(column):
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[place] == hashes
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        key, count = np.unique(text[known] * len(terms) + place[known], return_counts=True)
        run = at, np.diff(first), key // len(terms), key % len(terms), count
        if held and held[0][0] != at:
            yield joined(held) if len(held) > 1 else held[0]
            held = []
        held.append(run)
    if held:
        yield joined(held) if len(held) > 1 else held[0]


def _postings(items: DataFrame) -> DataFrame:
    """One row for each distinct item and term: ``item_id``, ``item``, ``term`` (hash), ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, hashes, first in _text_terms(batch.column("text")):
                item = np.repeat(np.arange(len(first) - 1) + at, np.diff(first))
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(item)), batch.column("item").take(pa.array(item)),
                                                  pa.array(hashes.view(np.int64))], names=["item_id", "item", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    rows = items.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    return (rows.mapInArrow(run, f"item_id {kind}, item long, term long")
            .groupBy("item_id", "item", "term").agg(F.count(F.lit(1)).alias("n")))


def _index(postings: DataFrame) -> Index:
    rows = postings.toArrow().combine_chunks()
    term, item = rows["term"].to_numpy().view(np.uint64), rows["item"].to_numpy()
    terms, place = np.unique(term, return_inverse=True)
    keys, first, number = np.unique(item, return_index=True, return_inverse=True)
    order = np.argsort(place, kind="stable")
    return Index(terms, np.searchsorted(place[order], np.arange(len(terms) + 1)), number[order],
                 rows["n"].to_numpy()[order], keys, rows["item_id"].take(pa.array(first)).combine_chunks())


def _statistics(docs: DataFrame, index) -> dict[int, int]:
    """How many documents have each term of the index, how many have any term, and how many
    terms all of them have together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = index.value.terms
        having, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, lengths, _, term, _ in _counted(batch.column("text"), terms):
                having += np.bincount(term, minlength=len(terms))
                documents, total = documents + int(np.count_nonzero(lengths)), total + int(np.sum(lengths))
        seen = np.flatnonzero(having)
        yield pa.RecordBatch.from_pydict({"term": [*seen.tolist(), _DOCUMENTS, _TERMS],
                                          "n": [*having[seen].tolist(), documents, total]},
                                         pa.schema([("term", pa.int64()), ("n", pa.int64())]))

    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counts.collect()}


class _Best:
    """The ``k`` best documents of each item so far.  Of equal scores the lower id is better."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.low = np.zeros(items, np.int64)

    def add(self, scores: np.ndarray, ids: list[int | None]) -> None:
        """Take in documents, with their scores as one row each."""
        hopeful = (scores > 0) & (scores >= self.low)
        if len(scores) > self.k:
            hopeful &= scores >= np.partition(scores, -self.k, axis=0)[-self.k]
        for doc, item in zip(*(x.tolist() for x in np.nonzero(hopeful)), strict=True):
            heap, own = self.heaps[item], ids[doc]
            entry = int(scores[doc, item]), -(1 << 64) if own is None else -own
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.low[item] = heap[0][0]

    def rows(self) -> tuple[list[int], list[int | None], list[int]]:
        found = [(item, entry) for item, heap in enumerate(self.heaps) for entry in heap]
        return ([i for i, _ in found], [None if e[1] == -(1 << 64) else -e[1] for _, e in found], [e[0] for _, e in found])


def _search(docs: DataFrame, index, k: int, stats: dict[int, int], item_type: str) -> DataFrame:
    """The ``k`` best documents of each item in each task."""
    documents, total = stats[_DOCUMENTS], stats[_TERMS]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * stats.get(t, 0) + 1)))
                        for t in range(len(index.value.terms))], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, begins, items, counts, keys, ids = index.value
        best = _Best(len(keys), k)
        for batch in batches:
            for at, lengths, text, term, tf in _counted(batch.column("text"), index.value.terms):
                norm = np.array([75 + 25 * n * documents // total for n in np.asarray(lengths).tolist()], np.int64)
                gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[text]))
                width = begins[term + 1] - begins[term]
                entry = np.repeat(np.arange(len(term)), width)
                posting = np.arange(len(entry)) - np.repeat(np.cumsum(width) - width - begins[term], width)
                scores = np.zeros(len(norm) * len(keys), np.int64)
                np.add.at(scores, text[entry] * len(keys) + items[posting], gain[entry] * counts[posting])
                best.add(scores.reshape(len(norm), len(keys)), batch.column("doc_id").slice(at, len(norm)).to_pylist())
        item, doc, score = best.rows()
        item = pa.array(item, pa.int64())
        yield pa.RecordBatch.from_arrays([ids.take(item), pa.array(keys).take(item), pa.array(doc, pa.int64()),
                                          pa.array(score, pa.int64())], names=["item_id", "item", "doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, f"item_id {item_type}, item long, doc_id long, score long"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item, over all documents.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Every row of ``docs`` is a document, repeated ones
    too; of equal scores the lower id comes first and a null id last.  Equal rows of ``items``
    count once; rows of one id with different texts are ranked each by itself.  Null and empty
    texts have no terms: such items get no rows and such documents are never found.  Documents
    that share no term with an item are not listed, so an item may have fewer than ``k`` rows.

    Output: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    postings = _postings(items).checkpoint()
    terms, wanted = postings.agg(F.count(F.lit(1)), F.count_distinct("item")).first()
    item_type = items.schema["item_id"].dataType
    found = spark.createDataFrame([], T.StructType().add("item_id", item_type).add("item", "long").add("doc_id", "long").add("score", "long"))
    passes = max(-(-terms // INDEX_TERMS), -(-wanted // INDEX_ITEMS))
    for n in range(passes):
        own = postings.where(F.pmod("item", F.lit(passes)) == n)
        if not own.isEmpty():
            index = spark.sparkContext.broadcast(_index(own))
            stats = _statistics(docs, index)
            if stats.get(_TERMS):
                found = found.unionByName(_search(docs, index, k, stats, item_type.simpleString()))

    best = F.row_number().over(Window.partitionBy("item", "part").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    merged = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGES))).withColumn("best", best).where(F.col("best") <= k)
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
