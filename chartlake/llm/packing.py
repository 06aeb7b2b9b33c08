"""Pack token sequences of fixed size with pieces of documents: best-fit decreasing.

Best fit takes the pieces from the longest to the shortest and puts each into the open
sequence with the least room that still holds it.  Pieces of one length are alike, so the
packing is planned for the number of pieces of each length, which is a table of at most
``size`` rows however large the corpus is.  A segment tree over the remaining capacities
finds the tightest open sequence in logarithmic time.  The plan has some thousand steps of
the kind "pieces 500 to 900 of length 310 go into the sequences from 7000 on, two each"; each
task looks its pieces up in it.  The result is that of one best-fit run over all pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.session import scratch_dir

SIZE = 2048
_ADDED = ("sequence_id", "offset", "_task", "_nth", "_begin")


class Capacities:
    """Open sequences by remaining capacity, with a segment tree to find the tightest fit.

    Sequences with the same room are kept as runs ``(first, how many)`` of consecutive ids.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def put(self, room: int, first: int, n: int) -> None:
        if n and room:
            self.runs[room].append((first, n))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of ``length`` or more that an open sequence has."""
        node = length + self.leaves
        if self.any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.any[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.any[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan(counts: Mapping[int, int], size: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Returns the steps in order, as rows of: pieces placed before it, first sequence, pieces
    for each sequence, offset of the first piece in its sequence.
    """
    steps, placed, opened = [], 0, 0
    room = Capacities(size)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fit = room.tightest(length)
            if fit is None:
                new = -(-left // (size // length))
                room.put(size, opened, new)
                opened, fit = opened + new, size
            first, n = room.take(fit)
            each = fit // length
            filled = min(n, left // each)
            if filled:
                steps.append((placed, first, each, size - fit))
                room.put(fit - each * length, first, filled)
                placed, left = placed + filled * each, left - filled * each
            if filled < n:
                first, n = first + filled, n - filled
                if left:
                    steps.append((placed, first, left, size - fit))
                    room.put(fit - left * length, first, 1)
                    placed, left, first, n = placed + left, 0, first + 1, n - 1
                room.put(fit, first, n)
    return np.array(steps, np.int64).reshape(-1, 4)


def cut(encoded: DataFrame, size: int = SIZE, end: int = 0) -> DataFrame:
    """Cut each document's token ids into pieces of ``size``; the last may be shorter.

    ``encoded`` has ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers; null counts
    as none); other columns are ignored.  The id ``end`` follows each document, so every row,
    repeated and empty ones included, gives a piece at least.

    Output: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``, ``ids``.
    """
    ids = F.concat(F.coalesce("ids", F.lit(b"")), F.lit(end.to_bytes(4, "little")))
    n = F.octet_length("ids") / 4
    pieces = F.transform(F.sequence(F.lit(0), ((n - 1) / size).cast("int")), lambda i: F.struct(
        i.alias("piece"), (i.cast("long") * size).alias("start"), F.substring(F.col("ids"), i * (4 * size) + 1, F.lit(4 * size)).alias("ids")))
    return (encoded.select("doc_id", ids.alias("ids")).select("doc_id", F.explode(pieces).alias("p"))
            .select("doc_id", "p.piece", "p.start", (F.octet_length("p.ids") / 4).cast("long").alias("length"), "p.ids"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within the task."""
    task, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        length = batch.column("length").to_numpy(zero_copy_only=False)
        order = np.argsort(length, kind="stable")
        values, first, counts = np.unique(length[order], return_index=True, return_counts=True)
        before = np.array([seen.get(v, 0) for v in values.tolist()], np.int64)
        nth = np.empty(len(length), np.int64)
        nth[order] = np.arange(len(length)) + np.repeat(before - first, counts)
        seen.update(zip(values.tolist(), (before + counts).tolist(), strict=True))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task)), pa.array(nth)],
                                         names=[*batch.schema.names, "_task", "_nth"])


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Put every piece into a sequence of at most ``size`` tokens.

    ``pieces`` has ``length`` (1 to ``size``; anything else is an error) and any other columns,
    which are kept.  The columns ``sequence_id`` and ``offset`` are added, or replaced if they
    are there: the piece's sequence and its place in it, gapless from 0.  Repeated rows are
    packed each; an empty table gives an empty one.

    The pieces are written once to the checkpoint folder with a number for each piece within
    its task and length, so every later step may run again and finds the same numbers.
    """
    spark = pieces.sparkSession
    path = scratch_dir(spark, "packing")
    rows = pieces.drop(*_ADDED).withColumn("length", F.col("length").cast("long"))
    numbers = [T.StructField(name, T.LongType()) for name in ("_task", "_nth", "sequence_id", "offset")]
    schema = T.StructType(rows.schema.fields + numbers[:2])
    rows.mapInArrow(_numbered, schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    per_task = stored.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).where(
        F.col("length").isNull() | F.col("length").between(1, size)).collect()}
    if None in counts or sum(counts.values()) != stored.count():
        raise ValueError(f"pieces must have lengths from 1 to {size}")
    lengths = np.array(sorted(counts, reverse=True), np.int64)
    placed = np.concatenate([[0], np.cumsum([counts[n] for n in lengths.tolist()], dtype=np.int64)])
    order = spark.sparkContext.broadcast((lengths, placed, plan(counts, size)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, placed, steps = order.value
        for batch in batches:
            length, nth, begin = (batch.column(c).to_numpy() for c in ("length", "_nth", "_begin"))
            at = placed[np.searchsorted(-lengths, -length)] + begin + nth
            before, first, each, offset = steps[np.searchsorted(steps[:, 0], at, "right") - 1].T
            kept = batch.drop_columns(["_task", "_nth", "_begin"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(first + (at - before) // each), pa.array(offset + (at - before) % each * length)],
                                             names=[*kept.schema.names, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    begins = per_task.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_begin"))
    return stored.join(begins, ["length", "_task"]).select(*stored.columns, "_begin").mapInArrow(
        place, T.StructType(rows.schema.fields + numbers[2:]))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every packed sequence: ``sequence_id``, ``ids``.

    ``packed`` is the result of :func:`pack` over pieces with their ``ids``.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))
