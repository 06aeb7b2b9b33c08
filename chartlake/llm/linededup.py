"""Delete passages that an earlier document already has, by aligning documents pairwise.

Documents that overlap are found through the hashes of their rare lines: of every line that
makes a block by itself, and of the shortest run of lines from or up to a shorter one that does.
A hash leads to the first document that has it and to no other, so a passage shared by a million
documents gives a million pairs, not their square, and no shared passage is missed.  Each pair is
aligned with a patience diff (lines that occur once in both documents are anchors), and aligned
blocks of enough words are deleted from the later document.  What is left is aligned again, until
nothing more comes off; a last search finds blocks that a document repeats within itself.  The
first document with a passage keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.session import checkpoint_root

#: Shorter common blocks (headings, licence lines, boilerplate) stay.
MIN_BLOCK_WORDS = 25
#: White space that a line may have around it.
_SPACE = " \t\r\f\v\u00a0"


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs (sorted by their first) whose second members increase."""
    tails: list[int] = []
    at: list[int] = []
    back = []
    for k, (_, j) in enumerate(pairs):
        place = bisect_left(tails, j)
        back.append(at[place - 1] if place else -1)
        tails[place:place + 1] = [j]
        at[place:place + 1] = [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Positions of equal lines in ``a`` and ``b``, increasing in both (patience diff)."""
    found: list[tuple[int, int]] = []
    spans = [(0, len(a), 0, len(b))]
    while spans:
        a0, a1, b0, b1 = spans.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = _increasing([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        if anchors:
            found.extend(anchors)
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            spans.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges[:-1], edges[1:], strict=True))
    return sorted(found)


def shared_runs(earlier: list, later: list) -> list[int]:
    """For each line of ``later``, how many lines up to it stand together in ``earlier`` too.

    A suffix automaton of ``earlier`` reads ``later``, so the time is linear in both.
    """
    following: list[dict] = [{}]
    link, length, last = [-1], [0], 0
    for line in earlier:
        new, state = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and line not in following[state]:
            following[state][line] = new
            state = link[state]
        if state >= 0:
            old = following[state][line]
            if length[old] != length[state] + 1:
                copy = len(following)
                following.append(dict(following[old]))
                link.append(link[old])
                length.append(length[state] + 1)
                while state >= 0 and following[state].get(line) == old:
                    following[state][line] = copy
                    state = link[state]
                link[old] = old = copy
            link[new] = old
        last = new
    out, state, run = [], 0, 0
    for line in later:
        while state and line not in following[state]:
            state = link[state]
            run = length[state]
        if line in following[state]:
            state, run = following[state][line], run + 1
        out.append(run)
    return out


def common_blocks(earlier: list, later: list, words: list[int], min_words: int) -> list[int]:
    """Positions in ``later`` of all blocks of at least ``min_words`` words that ``earlier`` has."""
    out: set[int] = set()
    spans = [(0, len(later))]
    known, unsettled = set(earlier), False
    while spans:
        lo, hi = spans.pop()
        found = [lo + k for k in aligned_blocks(earlier, later[lo:hi], words[lo:hi], min_words)]
        out.update(found)
        if found:
            edges = [lo - 1, *found, hi]
            spans += [(i + 1, j) for i, j in zip(edges[:-1], edges[1:], strict=True) if j > i + 1]
        else:
            unsettled = unsettled or any(line in known for line in later[lo:hi])
    if unsettled:
        # Lines without a counterpart of their own: repeated ones, and ends of overlapping blocks.
        total, start = [0, *accumulate(words)], len(later)
        for end, run in reversed(list(enumerate(shared_runs(earlier, later), 1))):
            if total[end] - total[end - run] >= min_words:
                start = min(start, end - run)
            if start < end:
                out.add(end - 1)
    return sorted(out)


def aligned_blocks(earlier: list, later: list, words: list[int], min_words: int) -> list[int]:
    """Positions in ``later`` of aligned blocks of at least ``min_words`` words."""
    out: list[int] = []
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*align(earlier, later), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(words[k] for k in block) >= min_words:
                out.extend(block)
            block = []
        block.append(j)
        last = (i, j)
    return out


def _cuts(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("earlier", "later", "words", "numbers"))
            drop = [[at[k] for k in common_blocks(a, b, w, min_words)] for a, b, w, at in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(drop, pa.list_(pa.int32()))],
                                             names=["row_key", "drop"])
    return run


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` with shared passages deleted from all but the first document that has them.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through, and ``removed_lines``
    and ``removed_words`` are added (columns of those names are replaced; ``_key``, ``_drop`` and ``_new`` are dropped).  Documents are in
    the order of their ids, those with a null id last.  Rows equal in id and text count as
    one document and are treated alike.  Lines are compared without outer white space; blank
    lines are skipped and stay.  Null texts stay null.  ``n_chars``, if there, is set to the
    new length of changed texts.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("removed_lines", "removed_words", "_key", "_drop", "_new")
    key = F.xxhash64("doc_id", "text")

    def marked(raw):
        """Hashes, numbers of words and positions of the lines that are not blank."""
        filled = F.filter(raw, lambda line: line != "")
        return F.struct(F.transform(filled, lambda line: F.xxhash64(line)).alias("lines"),
                        F.transform(filled, lambda line: F.size(F.split(line, r"\s+"))).alias("words"),
                        F.filter(F.transform(raw, lambda line, i: F.when(line != "", i)), lambda i: i.isNotNull()).alias("numbers"))

    def block(i, forward: bool):
        """Hash of the shortest block from line ``i`` on, or up to it; null if the text ends before."""
        first = i + 1 if forward else F.greatest(i + 2 - min_words, F.lit(1))
        near = F.slice("words", first, F.lit(min_words) if forward else i + 2 - first)
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        reach = F.aggregate(near if forward else F.reverse(near), start, lambda s, n: F.when(s["words"] >= min_words, s).otherwise(
            F.struct((s["words"] + n).alias("words"), (s["lines"] + 1).alias("lines"))))
        # Through an array of one, so that the lines are counted once.
        return F.get(F.transform(F.array(reach), lambda r: F.when(r["words"] >= min_words, F.xxhash64(
            F.slice("lines", i + 1 if forward else i + 2 - r["lines"], r["lines"])))), 0)

    # A transform over an array of one, so that the text is split once for all three.
    split = F.get(F.transform(F.array(F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE)))), marked), 0)
    read = (docs.where("text is not null")
            .select(key.alias("row_key"), F.col("doc_id").isNull().alias("late"), F.col("doc_id").alias("id"), split.alias("m"))
            .select("row_key", "late", "id", "m.*").dropDuplicates(["row_key"]).checkpoint())
    hashes = F.flatten(F.transform("lines", lambda line, i: F.when(F.get("words", i) >= min_words, F.array(line)).otherwise(
        F.array(block(i, True), block(i, False)))))
    places = (read.select("row_key", "late", "id", F.explode(F.array_distinct(hashes)).alias("hash")).where("hash is not null"))
    # Written out, so that the join below meets two plain shuffles, which Spark can split where a line is very common.
    first = (places.groupBy("hash").agg(F.min(F.struct("late", "id", "row_key")).alias("first"),
                                        F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
             .where("lo != hi").select("hash", F.col("first.row_key").alias("owner")).checkpoint())
    pairs = (places.select("row_key", "hash").join(first, "hash").where("row_key != owner")
             .select("row_key", "owner").distinct().checkpoint())

    lines = read.select("row_key", "lines", "words", "numbers")
    both = (pairs.join(lines.select("row_key", F.col("lines").alias("later"), "words", "numbers"), "row_key")
            .join(lines.select(F.col("row_key").alias("owner"), F.col("lines").alias("earlier")), "owner"))
    drops = (both.select("row_key", "earlier", "later", "words", "numbers").mapInArrow(_cuts(min_words), "row_key long, drop array<int>")
             .where(F.size("drop") > 0).groupBy("row_key")
             .agg(F.array_distinct(F.flatten(F.collect_list("drop"))).alias("_drop"))
             .withColumnRenamed("row_key", "_key"))

    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col("_drop"), i))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = (docs.withColumn("_key", key).join(drops, "_key", "left")
               .withColumn("_new", text)
               .withColumn("removed_lines", F.coalesce(F.size("_drop"), F.lit(0))))
    word_count = lambda c: F.size(F.filter(F.split(c, r"\s+"), lambda w: w != ""))
    changed = changed.withColumn("removed_words", F.when(F.col("_drop").isNull(), 0)
                                 .otherwise(word_count(F.col("text")) - word_count(F.col("_new"))))
    columns = [F.col("_new").alias(c) if c == "text" else
               F.when(F.col("_drop").isNull(), F.col(c)).otherwise(F.length("_new")).cast(docs.schema[c].dataType).alias(c)
               if c == "n_chars" else F.col(c) for c in docs.columns]
    return changed.select(*columns, "removed_lines", "removed_words")
