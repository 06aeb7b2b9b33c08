import os
import time

from chartlake.operators.graph import connected_components
from chartlake.sources import fs


def test_old_file_added_after_a_newer_one_is_read(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(folder)

    def drain():
        stream = spark.readStream.schema("value string").option("maxFileAge", fs.ANY_AGE).text(folder)
        stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(out).awaitTermination()

    for name, age in (("new", 0), ("old", 20 * 86400)):
        with open(f"{folder}/{name}.txt", "w") as file:
            file.write(name)
        os.utime(f"{folder}/{name}.txt", (time.time() - age,) * 2)
        drain()
    assert {r.value for r in spark.read.parquet(out).collect()} == {"new", "old"}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (60, 60)], "a long, b long")
    nodes = spark.range(62).withColumnRenamed("id", "node")
    found = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert found == {i: 0 if i <= 40 else 50 if i == 60 else i for i in range(62)}
