import bisect
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import packing


def one_by_one(lengths, size):
    """Room left in each sequence when every piece is placed by itself."""
    room = []
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(room, n)
        bisect.insort(room, (room.pop(at) if at < len(room) else size) - n)
    return sorted(room)


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_placing_pieces_one_by_one(seed):
    rng = random.Random(seed)
    size = rng.choice([7, 16, 33, 100])
    lengths = [rng.choice([rng.randint(1, size), rng.randint(1, size // 3), size // 2]) for _ in range(rng.randrange(1, 400))]
    counts = Counter(lengths)
    steps = packing.plan(counts, size)
    used = Counter()
    for at, n in enumerate(sorted(lengths, reverse=True)):
        before, first, each, offset = steps[np.searchsorted(steps[:, 0], at, "right") - 1]
        sequence = first + (at - before) // each
        assert used[sequence] == offset + (at - before) % each * n
        used[sequence] += n
    assert sorted(size - n for n in used.values()) == one_by_one(lengths, size)


def test_packed_sequences_hold_every_token_once(spark, scratch):
    rng = random.Random(2)
    rows = [(i, np.arange(rng.choice([0, 5, 11, 300]), dtype="<u4").tobytes(), "kept") for i in range(300)]
    rows += [(None, None, None), (7, b"", "again"), (7, b"", "again")]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary, offset string").repartition(7)
    pieces = packing.cut(encoded, size=64, end=9)
    packed = packing.pack(pieces, size=64)
    found = packed.collect()
    texts = {}
    for r in sorted(found, key=lambda r: r.piece):
        assert r.start == r.piece * 64 and len(r.ids) == 4 * r.length <= 256
        if r.doc_id != 7 and r.doc_id is not None:
            texts[r.doc_id] = texts.get(r.doc_id, b"") + r.ids
    end = (9).to_bytes(4, "little")
    assert texts == {i: ids + end for i, ids, _ in rows if i is not None and i != 7}
    assert len([r for r in found if r.doc_id is None]) == 1
    made = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert sum(map(len, made.values())) == sum(len(r.ids) for r in found)
    for r in found:
        assert made[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids
    assert sorted(64 - len(x) // 4 for x in made.values()) == one_by_one([r.length for r in found], 64)


def test_rows_that_can_not_be_packed(spark):
    empty = spark.createDataFrame([], "length int, _task string")
    assert packing.pack(empty).count() == 0
    assert packing.pack(spark.createDataFrame([(3, 8), (3, 8)], "length int, sequence_id int")).select(
        F.sum("sequence_id"), F.sum("offset")).first() == (0, 3)
    for wrong in (0, None, 2049):
        with pytest.raises(ValueError):
            packing.pack(spark.createDataFrame([(5,), (wrong,)], "length int"))
