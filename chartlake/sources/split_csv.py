"""Read large CSV files with many tasks each, also where quoted fields hold line breaks.

Spark can share a CSV file among tasks only if every line is a record.  Chart titles may hold
line breaks, so a task that starts in the middle of a file does not know whether its first line
begins a record.  Quotes tell: a line begins a record where the number of quotes before it is
even (RFC 4180 doubles quotes inside fields).  The file is therefore read twice:

1. each split counts its quotes, and its record starts for either case; a running sum over the
   splits, one row each, settles the case and the number of every record;
2. each split puts its records together.  The few records that cross a split's end are finished
   with the first lines of the next one.

Lines end with LF or CR LF.  A quote inside a field that is not quoted breaks the rule; a file
whose quotes do not add up is refused.  Such files can be read with
:func:`chartlake.sources.landing.read_typed`, one task each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.latest import latest_per_key
from chartlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, CHART_KEY
from chartlake.sources import fs, landing, tables

#: Bytes that a task reads at most, and at least where a file is small.
SPLIT_BYTES, SMALL_SPLIT_BYTES = 128 << 20, 1 << 18

Split = tuple[str, int]


class UnbalancedQuotes(ValueError):
    """The quotes of a file do not come in pairs."""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files with the split that they lie in.

    Both readings must see the same splits, whatever the cluster's size at the time, so their
    size is set in a session of its own.
    """
    share = fs.size(spark, path) // (2 * spark.sparkContext.defaultParallelism)
    reading = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            reading.conf.set(name, value)
    reading.conf.set("spark.sql.files.maxPartitionBytes", str(min(SPLIT_BYTES, max(SMALL_SPLIT_BYTES, share))))
    reading.conf.set("spark.sql.files.openCostInBytes", "0")
    reading.conf.set("spark.sql.files.minPartitionNum", "1")
    return reading.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Split, pa.Array]]:
    """The lines in order, cut where another split begins."""
    for batch in batches:
        start, file = batch.column("start").to_numpy(), batch.column("file").dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(start) != 0) | (np.diff(file) != 0)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(start)], strict=True):
            if hi > lo:
                yield (batch.column("file")[lo].as_py(), int(start[lo])), batch.column("value").slice(lo, hi - lo)


def _quoted(lines: pa.Array, inside: bool) -> tuple[np.ndarray, bool]:
    """Whether each line begins inside a quoted field, and whether the last one ends there."""
    quotes = pc.count_substring(lines, '"').to_numpy()
    after = np.cumsum(quotes) + inside
    return (after - quotes) % 2 == 1, bool(after[-1] % 2)


def _blank(lines: pa.Array) -> np.ndarray:
    return pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: whether its quotes are odd in number, and the records that begin in it if it
    begins outside a quoted field, and if inside."""
    for (file, start), runs in groupby(_runs(batches), key=lambda run: run[0]):
        odd, outside, within = False, 0, 0
        for _, lines in runs:
            quoted, odd = _quoted(lines, odd)
            written = ~_blank(lines)
            outside, within = outside + int((written & ~quoted).sum()), within + int((written & quoted).sum())
        yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "odd": [odd], "outside": [outside], "within": [within]})


def _heads(inside: set[Split]):
    """The first lines of the splits that begin inside a quoted field, up to the record's end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, runs in groupby(_runs(batches), key=lambda run: run[0]):
            quoted = split in inside
            head = []
            for _, lines in runs if quoted else ():
                begins, quoted = _quoted(lines, quoted)
                ends = np.flatnonzero(~begins)
                head += lines[:int(ends[0]) if len(ends) else len(lines)].to_pylist()
                if len(ends) or not quoted:
                    quoted = False
                    break
            if head:
                yield pa.RecordBatch.from_pydict({"file": [split[0]], "start": [split[1]], "open": [quoted], "text": ["\n".join(head)]})
    return run


def _splits(lines: DataFrame) -> dict[Split, tuple[bool, int, str]]:
    """For each split: whether it begins inside a quoted field, the records that begin before it,
    and the text that completes its last record.  One entry for each reading task."""
    counts = lines.mapInArrow(_count, "file string, start long, odd boolean, outside long, within long").collect()
    states: dict[Split, tuple[bool, int]] = {}
    for file, splits in groupby(sorted(counts, key=lambda c: (c["file"], c["start"])), key=lambda c: c["file"]):
        inside, records = False, 0
        for c in splits:
            states[file, c["start"]] = inside, records
            records += c["within"] if inside else c["outside"]
            inside ^= c["odd"]
        if inside:
            raise UnbalancedQuotes(f"{file} ends inside a quoted field")
    cut = {split for split, (inside, _) in states.items() if inside}
    heads = {(h["file"], h["start"]): h for h in lines.mapInArrow(
        _heads(cut), "file string, start long, open boolean, text string").collect()} if cut else {}
    known, tail = {}, ""
    for split in sorted(states, reverse=True):
        known[split] = *states[split], tail
        head = heads.get(split)
        tail = "" if head is None else head["text"] + ("\n" + tail if head["open"] else "")
    return known


def _assembled(known):
    """The records that begin in each split, numbered from 1 within their file."""
    def rows(file: str, first: int, texts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([file] * len(texts), pa.string()), pa.array(np.arange(first, first + len(texts))),
                                           texts], names=["file", "record_no", "record"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), runs in groupby(_runs(batches), key=lambda run: run[0]):
            inside, number, tail = known.value[file, start]
            held: list[str] = []  # the record that is not complete yet, if it began in this split
            for _, lines in runs:
                quoted, inside = _quoted(lines, inside)
                keep = quoted | ~_blank(lines)
                lines, begins = lines.filter(pa.array(keep)), np.flatnonzero(~quoted[keep])
                first = int(begins[0]) if len(begins) else len(lines)
                if held:
                    held += lines[:first].to_pylist()
                    if len(begins) or not inside:
                        yield rows(file, number, pa.array(["\n".join(held)]))
                        held = []
                if len(begins):
                    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*begins.tolist(), len(lines)], pa.int32()), lines), "\n")
                    whole = len(texts) - inside
                    yield rows(file, number + 1, texts[:whole])
                    number += len(texts)
                    held = texts[whole:].to_pylist()
            if held:
                yield rows(file, number, pa.array(["\n".join([*held, tail])]))
    return run


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path``, typed like
    :func:`chartlake.sources.landing.read_typed`, with many tasks for each large file.

    Each file begins with a header record, which is skipped.  Columns: ``file_name``,
    ``record_no`` (the record's place in its file, from 1) and the 29 bronze columns.
    """
    lines = _lines(spark, path)
    known = spark.sparkContext.broadcast(_splits(lines))
    records = lines.mapInArrow(_assembled(known), "file string, record_no long, record string").where("record_no > 1")
    fields = F.from_csv(F.regexp_replace("record", r"\r\z", ""), landing.TEXT_SCHEMA.simpleString(),
                        {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true"})
    return (records.select("file", "record_no", fields.alias("fields")).select("file", "record_no", "fields.*")
            .select(F.col("file").alias("file_name"), (F.col("record_no") - 1).alias("record_no"),
                    *[landing.typed_field(c).alias(c) for c in BRONZE_COLUMNS]))


def load_history(spark: SparkSession, export: str, table: str) -> None:
    """Create the bronze table from one exported CSV file with the whole chart history.

    Of each chart position the record furthest down in the file is loaded, whole; records with
    a null in the key are all loaded.  The table holds ``record_no`` beside the bronze columns.
    A path that already has a table is refused.
    """
    if tables.is_table(spark, table):
        raise tables.NotATable(f"{table} already holds a table; a first load needs a new path")
    rows = read_typed(spark, export).drop("file_name")
    tables.create_if_absent(spark, table, HISTORY_SCHEMA, seed=latest_per_key(rows, CHART_KEY, ["record_no"]))


HISTORY_SCHEMA = type(BRONZE_SCHEMA)([*BRONZE_SCHEMA.fields]).add("record_no", "long")
