from pyspark.sql import functions as F

from chartlake.llm import chat, shards


def test_shards_hold_every_row_once(spark, docs, odd, scratch):
    rows = docs([(i, f"text {i}") for i in range(2000)]).unionByName(odd)
    shards.write_shards(rows, f"{scratch}/s", 4)
    read = spark.read.parquet(f"{scratch}/s").withColumn("more", shards.shard_of(5)).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in read) == sorted((r.doc_id or -1, r.text or "") for r in rows.collect())
    for shard in range(4):
        assert sorted(r.slot for r in read if r.shard == shard) == list(range(sum(r.shard == shard for r in read)))
    assert {r.more for r in read if r.more != r.shard} == {4}
    ids = [r.doc_id for r in sorted(read, key=lambda r: r.slot) if r.shard == 0 and r.text.startswith("text")] if all(
        r.text for r in read if r.shard == 0) else None
    assert ids is None or ids != sorted(ids)
    shards.write_shards(docs([]), f"{scratch}/none", 4)


def test_many_shards_are_even_and_grow_by_moving_in(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    found = rows.select(*[shards.shard_of(n).alias(str(n)) for n in (1, 8, 9, 10_000, 10_001)]).toPandas()
    assert set(found["1"]) == {0}
    assert found["8"].value_counts().between(4600, 5400).all() and len(set(found["8"])) == 8
    assert found["10000"].max() < 10_000 and found["10000"].nunique() > 9_500
    for few, more, new in (("8", "9", 8), ("10000", "10001", 10_000)):
        assert set(found[more][found[few] != found[more]]) == {new}


def test_conversations_read_back(spark):
    # Made-up turns whose texts hold control strings.
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b<|end|>"), (1, 2, "assistant", "<\\|x </s>"), (1, 3, "assistant", ""),
            (1, 4, None, None), (None, 1, "user", "x"), (2, 0, "we<|ird", "[INST]<|"), (2, 0, "we<|ird", "[INST]<|")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    out = chat.format_conversations(turns).withColumn("read", chat.read_turns(F.col("formatted"))).collect()
    assert {r.conv_id: [tuple(t) for t in r["read"]] for r in out} == {
        i: [(role or "", text or "") for c, _, role, text in rows if c == i] for i in (1, 2, None)}
    one = next(r for r in out if r.conv_id == 1)
    assert [s.text for s in one.segments if s.learned] == ["<\\\\|x <\\/s>", ""]
    assert "".join(s.text for s in one.segments) == one.formatted
    assert chat.format_conversations(turns.limit(0)).count() == 0
