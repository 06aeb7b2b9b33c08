"""Near duplicates: link texts whose word n-gram sets have a Jaccard similarity of a
threshold or more, and label the linked groups.

The documents form a sparse matrix with one column per n-gram; two rows' product is the
size of their overlap.  The product is taken block by block, each block holding a range of
n-gram hashes, and only over the entries that can decide:

* Texts with equal sets are one row (a *class*) from the start.
* All n-grams have one global order, frequent ones last.  Two rows that reach the
  threshold share an n-gram among the first ``n - ceil(threshold * n) + 1`` of each
  (prefix filtering), so only those entries are dealt to the blocks.
* A block adds up the overlap of each pair among its entries and drops pairs of sizes that
  are too far apart.  All blocks' counts of a pair, plus the entries that were not dealt,
  bound its overlap; pairs below what the threshold asks of their sizes are dropped.
* The overlap of the pairs that are left is counted over the whole sets, which go straight
  from their texts to where they are compared.  Only the groups matter, so each row is first
  compared with one partner, and then only with rows that are still in other groups: a group
  of near copies costs about as many comparisons as it has rows, not as it has pairs.

An entry column with many rows is the trace of a large group of near copies.  Its rows are
first paired with one of them only.  Where those links leave different groups in a column,
the whole sets of its rows are multiplied in blocks of rows by rows, which pass on just
enough links to connect what belongs together.  So no link between different groups is
lost, and no task holds more than one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import textblocks as tb
from chartlake.operators.graph import connected_components
from chartlake.session import checkpoint_root, scratch_dir

#: Entries of one block of the product.
BLOCK_ENTRIES = 500_000
#: Columns of up to this many rows are paired at once.
SMALL_COLUMN = 24
#: Counters for the frequency of n-grams, shared by hash: a bound on what is broadcast (4 MB).
COUNTERS = 1 << 21
_PIECES = 64
#: Rows, and n-grams of them, on each side of a block when a gathering of large columns is multiplied.
GATHERED = 800
GATHERED_GRAMS = 1_000_000
#: So many row keys are sent to every task (50 MB); more are joined by shuffling the texts.
BROADCAST_KEYS = 500_000
_SLICE = 4096

_DESCRIBED = "row_key long, doc_id long, n long, class long, piece int, counts binary"


def _sets(batches, width: int):
    """Per run of rows: the batch, the first row's index, and the rows' n-gram sets and classes."""
    for batch in batches:
        for at, data, offsets in tb.chunks(batch.column("text")):
            grams = tb.shingles(*tb.word_hashes(data, offsets), width)
            sizes = np.array([len(g) for g in grams], np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tb.mix(np.concatenate(grams)), dtype=np.uint64)])
            classes = tb.mix(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            yield batch, at, grams, sizes, classes


def _describe(width: int):
    """Class and set size of every row, and the task's counts of n-grams in pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        names = ["row_key", "doc_id", "n", "class", "piece", "counts"]
        for batch, at, grams, sizes, classes in _sets(batches, width):
            counts += np.bincount((np.concatenate(grams) % np.uint64(COUNTERS)).view(np.int64), minlength=COUNTERS).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").slice(at, len(grams)), batch.column("doc_id").slice(at, len(grams)),
                 pa.array(sizes), pa.array(classes), pa.nulls(len(grams), pa.int32()), pa.nulls(len(grams), pa.binary())], names=names)
        if counts.any():
            none = pa.nulls(_PIECES, pa.int64())
            packed = [pa.compress(piece.tobytes(), "zstd", asbytes=True) for piece in np.split(counts, _PIECES)]
            yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(range(_PIECES), pa.int32()), pa.array(packed, pa.binary())],
                                             names=names)
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all tasks' counts, for each piece."""
    total: dict[int, np.ndarray] = {}
    size = COUNTERS // _PIECES
    for batch in batches:
        for piece, packed in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            counts = np.frombuffer(pa.decompress(packed, size * 4, "zstd", asbytes=True), np.uint32)
            total[piece] = total.get(piece, np.zeros(size, np.int64)) + counts
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
                                     names=["piece", "counts"])


def _levels(described: DataFrame) -> np.ndarray:
    """How frequent the n-grams of each counter are, as steps of a 64th of the mean."""
    pieces = (described.where("piece is not null").select("piece", "counts").repartition(_PIECES, "piece")
              .mapInArrow(_add_counts, "piece int, counts binary").collect())
    counts = np.zeros((_PIECES, COUNTERS // _PIECES))
    for row in pieces:
        counts[row["piece"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(counts.ravel() * 64 / max(counts.mean(), 1), 65535).astype(np.uint16)


def _prefixes(width: int, percent: int, blocks: int, levels):
    """The first n-grams of every class in the global order, dealt to blocks by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value
        for _, _, grams, sizes, classes in _sets(batches, width):
            _, own = np.unique(classes, return_index=True)
            parts, of = [], []
            for i in own[sizes[own] > 0].tolist():
                g = grams[i]
                need = _dealt(len(g), percent)
                g = g[np.argsort(level[g % np.uint64(COUNTERS)], kind="stable")]
                parts.append(g[:need])
                of.append(np.full(need, i))
            if not parts:
                continue
            gram, of = np.concatenate(parts), np.concatenate(of)
            block = (gram % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1))
            rows = [(int(block[order[lo]]), order[lo:hi]) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array([b for b, _ in rows], pa.int64()),
                pa.array([gram[x].tobytes() for _, x in rows], pa.binary()),
                pa.array([classes[of[x]].tobytes() for _, x in rows], pa.binary()),
                pa.array([sizes[of[x]].astype(np.uint32).tobytes() for _, x in rows], pa.binary()),
            ], names=["block", "grams", "classes", "sizes"])
    return run


def _dealt(n, percent: int):
    """Number of a set's n-grams that are dealt to blocks."""
    return n - -(-percent * n // 100) + 1


def _product(percent: int):
    """Overlap counts of the pairs of one block, and the rows of its large columns.

    A pair from a large column has a null count, since not all of its columns are paired.
    """
    def run(block: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(block.column(name).to_pylist()), kind)
        gram, doc, n = read("grams", np.uint64), read("classes", np.int64), read("sizes", np.uint32).astype(np.int64)
        order = np.lexsort((doc, gram))
        gram, doc, n = gram[order], doc[order], n[order]
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1])
        gram, doc, n = gram[new], doc[new], n[new]
        begin = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        members = np.diff(np.append(begin, len(gram)))
        first, many = np.repeat(begin, members), np.repeat(members, members)

        def near(i, j):
            ok = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
            return i[ok], j[ok]

        small = []
        for step in range(1, SMALL_COLUMN):
            i = np.flatnonzero((many > step) & (many <= SMALL_COLUMN))
            i = i[i + step < first[i] + many[i]]
            if not len(i):
                break
            small.append(near(i, i + step))
        large = np.flatnonzero(many > SMALL_COLUMN)
        i, j = near(first[large], large)
        i, j = i[i != j], j[i != j]

        def pairs(i, j, counted: bool):
            order = np.lexsort((doc[j], doc[i]))
            i, j = i[order], j[order]
            new = np.ones(len(i), bool)
            new[1:] = (doc[i][1:] != doc[i][:-1]) | (doc[j][1:] != doc[j][:-1])
            at = np.flatnonzero(new)
            hits = np.diff(np.append(at, len(i)))
            i, j = i[at], j[at]
            return pa.table({"a": doc[i], "b": doc[j], "gram": pa.nulls(len(i), pa.int64()), "n": n[i], "m": n[j],
                             "hits": pa.array(hits, pa.int64()) if counted else pa.nulls(len(i), pa.int64())})

        empty = pa.nulls(len(large), pa.int64())
        return pa.concat_tables([
            *([pairs(*(np.concatenate(x) for x in zip(*small, strict=True)), True)] if small else []), pairs(i, j, False),
            pa.table({"a": doc[large], "b": empty, "gram": gram[large].view(np.int64), "n": n[large], "m": empty, "hits": empty})])
    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, grams, _, classes in _sets(batches, width):
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes), pa.array([g.tobytes() for g in grams], pa.binary()), batch.column("places").slice(at, len(grams))],
                names=["class", "grams", "places"])
    return run


def _overlaps(percent: int):
    """The rows that reach the threshold with the head of their run.

    Rows are sorted into runs, each with its head (the row whose class is ``a``) first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for batch in batches:
            a, b = (batch.column(name).to_numpy() for name in ("a", "class"))
            linked = np.zeros(len(a), bool)
            for i, grams in enumerate(batch.column("grams")):
                own = np.frombuffer(grams.as_buffer(), np.uint64)
                if a[i] == b[i]:
                    head = own.copy()
                    continue
                both = np.concatenate([head, own])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked[i] = 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], names=["a", "b"])
    return run


def _dense_product(percent: int):
    """Links that connect the rows of one block as all its links would."""
    def run(block: pa.Table) -> pa.Table:
        docs = block.column("class").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in block.column("grams").to_pylist()]
        n = np.array([len(x) for x in sets])
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(n)), n)
        shared = count > 1
        row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        overlap = np.zeros((len(n), len(n)), np.float32)
        for at in range(0, int(shared.sum()), _SLICE):
            lo, hi = np.searchsorted(column, [at, at + _SLICE])
            entries = np.zeros((len(n), _SLICE), np.float32)
            entries[row[lo:hi], column[lo:hi] - at] = 1
            overlap += entries @ entries.T
        linked = (100 + percent) * overlap >= percent * (n[:, None] + n)
        a, b, left = [], [], np.ones(len(n), bool)
        for start in range(len(n)):
            reached = [start] if left[start] else []
            left[start] = False
            while reached:
                i = reached.pop()
                new = np.flatnonzero(linked[i] & left).tolist()
                left[new] = False
                a += [docs[i]] * len(new)
                b += docs[new].tolist()
                reached += new
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs`` with its set size and the smallest id of its linked group.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A text of fewer than
    ``width`` words has its whole word sequence as its one n-gram.  Texts that are null or
    have no words have size 0 and are a group of their own.  Two texts link when
    ``100 * overlap >= percent * union``.  Rows with a null id take part; a group of
    nothing else has a null id.  Repeated rows are each returned.

    Output: ``doc_id``, ``n_shingles``, ``component_id``, ``row_key`` (a hash of id and text, to
    find the row again) and ``group_key``, which tells groups apart also where ids are null.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = texts.mapInArrow(tb.lean(_describe(width)), _DESCRIBED).checkpoint()
    rows = described.where("class is not null").select("row_key", "doc_id", "n", "class")

    levels = spark.sparkContext.broadcast(_levels(described))

    entries = (rows.agg(F.sum("n")).first()[0] or 0) * (100 - percent) // 100
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), entries // BLOCK_ENTRIES + 1)
    found = (texts.select("text").mapInArrow(tb.lean(_prefixes(width, percent, blocks, levels)),
                                             "block long, grams binary, classes binary, sizes binary")
             .groupBy("block").applyInArrow(tb.lean_group(_product(percent)), "a long, b long, gram long, n long, m long, hits long"))
    # Parquet: a pair comes from many blocks, and checkpoints are not compressed.
    path = scratch_dir(spark, "overlaps")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)

    def whole_sets(wanted: DataFrame) -> DataFrame:
        """The rows of ``wanted``, each with the set of its class, read again from one text of the class."""
        places = wanted.groupBy("class").agg(F.collect_list(F.struct(*[c for c in wanted.columns if c != "class"])).alias("places"))
        keys = rows.join(places.select("class"), "class").groupBy("class").agg(F.min("row_key").alias("row_key"))
        chosen = keys.join(places, "class").select("row_key", "places").checkpoint()
        kind = chosen.schema["places"].dataType.simpleString()
        if chosen.count() <= BROADCAST_KEYS:
            chosen = F.broadcast(chosen)
        return (texts.select("row_key", "text").join(chosen, "row_key").select("text", "places")
                .mapInArrow(tb.lean(_whole_sets(width)), f"class long, grams binary, places {kind}")
                .select("class", "grams", F.inline("places")))

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs that reach the threshold.  The partners of one ``a`` are spread over parts, each with a copy of its set."""
        parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / GATHERED).cast("long").alias("parts"))
        heads = parts.select(F.col("a").alias("class"), "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        others = pairs.join(parts, "a").select(F.col("b").alias("class"), "a", F.pmod(F.xxhash64("b"), "parts").alias("part"))
        return (whole_sets(heads.unionByName(others)).repartition("a", "part").sortWithinPartitions("a", "part", F.col("class") != F.col("a"))
                .mapInArrow(tb.lean(_overlaps(percent)), "a long, b long").checkpoint())

    # What was not dealt of either set can still overlap.
    rest = F.greatest(*(F.col(c) - (F.col(c) - F.ceil(F.col(c) * percent / 100) + 1) for c in ("n", "m")))
    counted = found.where("b is not null").groupBy("a", "b").agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.sum("hits").alias("hits"), F.count_if(F.col("hits").isNull()).alias("open"))
    pairs = (counted.where((F.col("open") > 0) | ((100 + percent) * (F.col("hits") + rest) >= percent * (F.col("n") + F.col("m"))))
             .select("a", "b").checkpoint())
    ends = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("node"))
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b").checkpoint()
    links = compared(nearest)
    groups = connected_components(ends(links), links).checkpoint()
    group_of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    apart = (pairs.join(nearest, ["a", "b"], "left_anti").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b").checkpoint())
    if not apart.isEmpty():
        links = links.unionByName(compared(apart))
        groups = connected_components(ends(links), links).checkpoint()

    # Large columns whose rows are still in different groups.
    large = (found.where("gram is not null").select(F.col("a").alias("class"), "gram")
             .join(groups.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    split = large.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    large = large.join(split.select("gram"), "gram").select(F.col("class").alias("a"), F.col("gram").alias("b")).checkpoint()
    if not large.isEmpty():
        # Rows that share such columns gather.  Two sizes are close enough only within one of the
        # overlapping ranges, so each range of a gathering is multiplied by itself, block by block.
        # Most of its rows are one group already ("home"); these are multiplied by the others only.
        reach = F.floor(F.log("n") / math.log(100 / percent + 1e-9)) if percent < 100 else F.col("n")
        members = (connected_components(large.select(F.col("a").alias("node")), large)
                   .select(F.col("node").alias("class"), F.col("component").alias("gathering"))
                   .join(rows.groupBy("class").agg(F.first("n").alias("n")), "class")
                   .join(groups.withColumnRenamed("node", "class"), "class", "left")
                   .select("class", "gathering", "n", F.coalesce("component", "class").alias("component"),
                           F.explode(F.array(reach, reach - 1)).alias("range")).checkpoint())
        parts = lambda count, grams: F.ceil(F.greatest(count / GATHERED, grams / GATHERED_GRAMS)).cast("long")
        sizes = (members.groupBy("gathering", "range", "component").agg(F.count(F.lit(1)).alias("count"), F.sum("n").alias("grams"))
                 .groupBy("gathering", "range").agg(F.max(F.struct("count", "grams", "component")).alias("home"),
                                                    F.sum("count").alias("count"), F.sum("grams").alias("grams"))
                 .where("count > home.count")
                 .select("gathering", "range", F.col("home.component").alias("home"), parts(F.col("home.count"), F.col("home.grams")).alias("inner"),
                         parts(F.col("count") - F.col("home.count"), F.col("grams") - F.col("home.grams")).alias("outer")).checkpoint())
        at_home, spread = F.col("component") == F.col("home"), F.xxhash64("class")
        first = F.lit(0).cast("long")
        placed = (members.join(sizes, ["gathering", "range"])
                  .withColumn("part", F.when(at_home, F.col("outer") + F.pmod(spread, "inner")).otherwise(F.pmod(spread, "outer")))
                  .withColumn("other", F.explode(F.sequence(first, F.when(at_home, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)))
                  .where("part != other")
                  .select("class", "gathering", "range", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
                  .checkpoint())
        more = (whole_sets(placed).groupBy("gathering", "range", "lo", "hi")
                .applyInArrow(tb.lean_group(_dense_product(percent)), "a long, b long").checkpoint())
        links = links.unionByName(more)
        groups = connected_components(ends(links), links).checkpoint()

    # Texts without words are never linked.
    classes = (rows.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("lowest"))
               .join(groups.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("component", F.coalesce("component", "class")))
    lowest = classes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = classes.select("class", "component").join(lowest, "component")
    worded = F.col("n") > 0
    return (rows.join(named, "class", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(worded, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "row_key",
                    F.when(worded, F.col("component")).otherwise(F.col("row_key")).alias("group_key")))
