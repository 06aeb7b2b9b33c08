"""Upserted tables on plain Parquet.

A table is a folder of batch folders, ``<table>/batch_id=<n>/``, each written once by
one upsert and marked complete by the ``_SUCCESS`` file of Spark's output committer.
Batch ``-1`` is the initial content (possibly empty).  A batch holds at most one row
per complete key; rows whose key has a null are kept as they come.

The current state of the table is resolved on read: per complete key, the rows of the
newest batch holding that key; every row with a null key.  Writing a batch therefore
costs only the size of the batch, not the size of the table.  ``compact`` writes the
current state once to ``<table>/_compacted/upto=<n>/``; readers then start from the
newest complete compacted copy and add the later batches, switching in one step when
the copy's ``_SUCCESS`` appears.  Folders whose names start with ``_`` are hidden from
Spark's file listing, so a stream over the batch folders never sees compacted copies.

A table may be created with its own merge key and with columns to cluster by.  Both are kept
in ``<table>/_table.json``, so every later batch and compacted copy is written range-partitioned
and sorted by those columns, whoever writes it.

Limits: one writer per table; a table and the checkpoint of the stream writing it
belong together.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.functions import any_null
from chartlake.operators.latest import latest_per_key
from chartlake.sources import fs

BATCH_COL = "batch_id"
SEED_BATCH = -1
# Optional ordering of steps inside one batch (for example one delivered file per
# step): a batch then holds one row per key and step, and later steps win.
STEP_COL = "_step"
# Marks rows of the table's starting content (initial batch or compacted copy), the
# only place a key may be stored more than once.
BASE_COL = "_base"
_SETTINGS = "_table.json"
_BATCH_DIR = re.compile(r"^batch_id=(-?\d+)$")
_COMPACT_DIR = re.compile(r"^upto=(-?\d+)$")


class NotATable(RuntimeError):
    """The path holds files that are not an upserted table."""


class MissingCheckpoint(RuntimeError):
    """A table already has batches but the stream writing it has no checkpoint."""


def batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COL}={batch_id}")


def complete_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batch folders whose write completed, ascending."""
    ids = []
    for name in fs.list_names(spark, path):
        m = _BATCH_DIR.match(name)
        if m and fs.exists(spark, os.path.join(path, name, "_SUCCESS")):
            ids.append(int(m.group(1)))
    return sorted(ids)


def is_table(spark: SparkSession, path: str) -> bool:
    return bool(complete_batches(spark, path))


def has_data_batches(spark: SparkSession, path: str) -> bool:
    """True when a stream has written at least one batch (beyond the seed)."""
    return any(b != SEED_BATCH for b in complete_batches(spark, path))


def settings(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """What the table was created with: ``keys`` and ``cluster_by``, each only if it was given."""
    return json.loads(fs.read_text(spark, os.path.join(path, _SETTINGS)) or "{}")


def merge_key(spark: SparkSession, path: str, keys: Sequence[str] | None, otherwise: Sequence[str]) -> list[str]:
    """The merge key to use for a table: the one it was created with, else ``keys``, else
    ``otherwise``.  Asking for another key than the table's own is an error."""
    own = settings(spark, path).get("keys")
    if own and keys and list(keys) != own:
        raise ValueError(f"{path} merges on {own}, not on {list(keys)}")
    return list(own or keys or otherwise)


def _write(rows: DataFrame, table: str, target: str) -> None:
    """Write one folder of a table, clustered if the table is."""
    by = settings(rows.sparkSession, table).get("cluster_by")
    if by:
        rows = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    rows.write.mode("overwrite").parquet(target)


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType, seed: DataFrame | None = None,
                     keys: Sequence[str] | None = None, cluster_by: Sequence[str] = ()) -> bool:
    """Create the table at ``path`` unless one is there.

    Nothing at the path, or an empty folder, gets a new table whose first batch is
    ``seed`` (or no rows).  An existing table is left untouched.  Anything else at
    the path is refused with :class:`NotATable`.  ``keys`` and ``cluster_by`` stay with the new
    table (see :func:`settings`).  Returns True if it created the table.
    """
    if is_table(spark, path):
        return False
    visible = [n for n in fs.list_names(spark, path) if not n.startswith((".", "_"))]
    if fs.is_file(spark, path) or visible:
        raise NotATable(f"{path} holds files that are not a table")
    if seed is not None:
        rows = seed.select(*[F.col(f.name) if f.name in seed.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in schema.fields])
    else:
        rows = spark.createDataFrame([], schema)
    given = {name: list(columns) for name, columns in (("keys", keys), ("cluster_by", cluster_by)) if columns}
    unknown = {c for columns in given.values() for c in columns} - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"not columns of the table: {sorted(unknown)}")
    if given:
        fs.write_text(spark, os.path.join(path, _SETTINGS), json.dumps(given))
    _write(rows, path, batch_path(path, SEED_BATCH))
    return True


def write_batch(batch: DataFrame, path: str, batch_id: int, keys: Sequence[str],
                order: Sequence[Column | str] | None = None, columns: Sequence[str] | None = None) -> bool:
    """Write one upsert batch, replay-safe.

    The batch is first reduced to its newest row per complete key under ``order``
    (skipped when ``order`` is None: the caller guarantees unique keys) and projected
    to ``columns``.  A batch
    folder that is already complete is kept as it is, so replaying a micro-batch after
    a crash changes nothing; an incomplete one is overwritten.  Returns True if it
    wrote.
    """
    spark = batch.sparkSession
    target = batch_path(path, batch_id)
    if fs.exists(spark, os.path.join(target, "_SUCCESS")):
        return False
    rows = latest_per_key(batch, keys, order) if order is not None else batch
    if columns is not None:
        rows = rows.select(*columns)
    _write(rows, path, target)
    return True


def _compactions(spark: SparkSession, path: str) -> list[int]:
    root = os.path.join(path, "_compacted")
    ids = []
    for name in fs.list_names(spark, root):
        m = _COMPACT_DIR.match(name)
        if m and fs.exists(spark, os.path.join(root, name, "_SUCCESS")):
            ids.append(int(m.group(1)))
    return sorted(ids)


def read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every stored row version with its ``batch_id``: the newest complete compacted
    copy (as batch ``upto``) and the complete batches after it."""
    batches = complete_batches(spark, path)
    if not batches:
        raise NotATable(f"no table at {path}")
    compacted = _compactions(spark, path)
    parts = []
    start = None
    if compacted:
        start = compacted[-1]
        base = spark.read.schema(schema).parquet(os.path.join(path, "_compacted", f"upto={start}"))
        parts.append(base.withColumn(BATCH_COL, F.lit(start)).withColumn(BASE_COL, F.lit(True)))
    later = [b for b in batches if start is None or b > start]
    if later:
        with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.IntegerType())])
        rows = (spark.read.schema(with_batch).option("basePath", path)
                .parquet(*[batch_path(path, b) for b in later]))
        parts.append(rows.withColumn(BASE_COL, F.col(BATCH_COL) == F.lit(SEED_BATCH)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_current(versions: DataFrame, keys: Sequence[str],
                    order: Sequence[Column | str] | None = None) -> DataFrame:
    """Per complete key the rows of the newest batch that holds it; all null-key rows.

    Merge semantics: every stored row matched by an update becomes that update, so a
    key that the initial batch held ``n`` times is held ``n`` times by every later
    version as well.  Tables with a step column order versions by (step, batch), so a
    step that arrives late does not replace a newer one.  A key occurs at most once per later batch, so each window
    partition holds at most one row per batch plus the initial repeats.

    With ``order``, the row that is greatest under ``order`` wins instead (then the
    newer batch), which makes the result independent of how rows were cut into
    batches; such tables start empty.
    """
    has_null = any_null(*keys)
    if BASE_COL not in versions.columns:
        versions = versions.withColumn(BASE_COL, F.col(BATCH_COL) == F.lit(SEED_BATCH))
    if order is None:
        by_key = Window.partitionBy(*keys)
        batch, base = F.col(BATCH_COL), F.col(BASE_COL)
        version = F.struct(F.col(STEP_COL), batch) if STEP_COL in versions.columns else F.struct(batch)
        marked = (versions.where(~has_null).withColumn("_v", version)
                  .withColumn("_newest", F.max("_v").over(by_key))
                  .withColumn("_copies", F.count(F.when(base, 1)).over(by_key)))
        newest = marked.where(F.col("_v").eqNullSafe(F.col("_newest")))
        copies = F.when(~base & (F.col("_copies") > 1), F.col("_copies")).otherwise(1)
        complete = (newest.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
                    .drop("_v", "_newest", "_copies", "_copy"))
    else:
        complete = latest_per_key(versions.where(~has_null), keys, [*order, BATCH_COL])
    return complete.unionByName(versions.where(has_null)).drop(BATCH_COL, BASE_COL)


def read_current(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 order: Sequence[Column | str] | None = None) -> DataFrame:
    """Current state of an upserted table, columns of ``schema``."""
    return resolve_current(read_versions(spark, path, schema), keys, order).select(*schema.fieldNames())


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
            order: Sequence[Column | str] | None = None) -> str:
    """Write the current state once, as the new starting point of readers."""
    upto = complete_batches(spark, path)[-1]
    target = os.path.join(path, "_compacted", f"upto={upto}")
    if not fs.exists(spark, os.path.join(target, "_SUCCESS")):
        _write(read_current(spark, path, schema, keys, order), path, target)
    return target


def write_clustered(df: DataFrame, path: str, cols: Sequence[str], partitions: int | None = None) -> None:
    """Write a serving copy range-partitioned and sorted by ``cols``: each file holds
    one contiguous range, so readers skip files by their min/max statistics.  Without
    ``partitions`` there are as many ranges as a shuffle has parts, small ones joined, so
    that more cores are not needed for a larger table to be sorted in memory."""
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    (ranged.sortWithinPartitions(*cols)
     .write.mode("overwrite").parquet(path))
