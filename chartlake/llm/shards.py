"""Shuffle a corpus into training shards in two passes.

The first pass scatters rows by seeded hashes into buckets that fit in a task's memory:
a hash of the id names the shard, a hash of id and text the bucket within it.  The second
pass shuffles each bucket with a seeded Fisher-Yates shuffle and writes it.  A shard is its
buckets in order, so the whole shard is shuffled though no task ever holds it.

A row's shard depends on its id and the number of shards only.  Growing by one shard moves
rows into the new shard and none between the old ones (jump consistent hashing).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.session import checkpoint_root

#: Text bytes that a bucket is meant to hold.
BUCKET_BYTES = 8 << 20


def shard_of(shards: int, seed: int = 17):
    """Shard of a row with the columns ``doc_id`` and ``text``.

    From shard ``b`` a row jumps on to the first shard that would take it from there as shards
    are added one by one, until that lies beyond the last (jump consistent hashing).  A row makes
    as many jumps as the logarithm of the number of shards, give or take a few.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")), F.lit(seed))

    def jump(shard: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, shard), 11) / float(1 << 53)
        further = F.floor((shard + 1) / (1 - draw))
        return F.when(further < shards, further).otherwise(shard)

    jumps = 16 + 4 * shards.bit_length()
    return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), F.lit(0).cast("long"), jump).cast("int")


def _shuffled(seed: int):
    """Fisher-Yates over the rows of one bucket, the same for the same rows in any order."""
    def run(key, bucket: pa.Table, begin: pa.Table) -> pa.Table:
        bucket = bucket.combine_chunks()
        order = np.argsort(bucket.column("_key").to_numpy(), kind="stable").tolist()
        rng = np.random.default_rng([seed, *(k.as_py() for k in key)])
        draws = rng.integers(0, np.arange(len(order), 0, -1)).tolist()
        for last, j in zip(range(len(order) - 1, 0, -1), draws, strict=False):
            order[last], order[j] = order[j], order[last]
        slots = np.arange(len(order)) + begin.column("_begin")[0].as_py()
        return bucket.take(pa.array(order, pa.int64())).drop_columns(["_key", "_bucket"]).append_column("slot", pa.array(slots))
    return run


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 17) -> None:
    """Write the rows of ``docs`` in random order as ``path/shard=<n>/``.

    ``docs`` has ``doc_id`` and ``text``; all columns are written, plus ``slot``, the row's
    place in its shard, gapless from 0.  Columns named like the ones added here (``shard``,
    ``slot``, ``_key``, ``_bucket``) are replaced.  Rows with a null id are spread over the
    shards by their text.  Repeated rows are all written.  An empty table writes no shard.
    The same input gives the same shards, so a lost task can run again.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("shard", "slot", "_key", "_bucket")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // (BUCKET_BYTES * shards) + 1
    placed = docs.withColumns({"shard": shard_of(shards, seed), "_key": F.xxhash64(*docs.columns, F.lit(seed))})
    placed = placed.withColumn("_bucket", F.pmod("_key", F.lit(buckets)))

    # Where each bucket begins in its shard, from one small row per bucket.
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (placed.groupBy("shard", "_bucket").count()
              .select("shard", "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_begin")))
    schema = T.StructType([f for f in placed.schema.fields if f.name not in ("_key", "_bucket")]
                          + [T.StructField("slot", T.LongType())])
    (placed.groupBy("shard", "_bucket").cogroup(begins.groupBy("shard", "_bucket")).applyInArrow(_shuffled(seed), schema)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
