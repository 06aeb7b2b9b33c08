"""What each delivered file changed in the bronze table, with the values before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.current import delivery_order, row_digest
from chartlake.operators.latest import latest_per_key, split_null_keys
from chartlake.schemas import BRONZE_COLUMNS, CHART_KEY

INSERT, UPDATE = "insert", "update"


def change_feed(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Changes to ``stored`` as the delivered rows of ``log`` apply to it file by file, in order
    of file time, then name; within a file the newest row of each chart position applies.

    One row for each table row that a file added (``insert``) or changed in some of the 29 bronze
    columns (``update``; nulls are equal, and so are NaN).  A position stored several times
    changes several times.  Delivered rows with a null in the key are always inserts.  Feeds of
    later files over the table that earlier ones left add up to the feed of all files.

    All files are composed in one pass: the rows of a position, stored and delivered, meet in
    one shuffle, and each delivered row is compared with the one before it.  There a row is its
    digest and the figures that the feed shows.
    """
    files, figures = ["src_time", "src_file"], ["rank", "streams"]
    full, loose = split_null_keys(log, CHART_KEY)
    row, file = F.struct(row_digest(BRONZE_COLUMNS).alias("digest"), *figures).alias("row"), F.struct(*files).alias("file")
    applied = latest_per_key(full, [*CHART_KEY, *files], delivery_order()).select(*CHART_KEY, file, row)
    kept = split_null_keys(stored, CHART_KEY)[0].select(*CHART_KEY, F.lit(None).cast(applied.schema["file"].dataType).alias("file"), row)

    position = Window.partitionBy(*CHART_KEY)
    steps = kept.unionByName(applied).select(
        *CHART_KEY, "file", "row", F.count(F.when(F.col("file").isNull(), 1)).over(position).alias("copies"),
        F.min(F.when(F.col("file").isNotNull(), F.struct("file", "row"))).over(position).alias("first"),
        F.lag(F.struct("file", "row")).over(position.orderBy("file")).alias("last"))
    # Every stored copy meets the first file; later files meet what the file before them left.
    is_stored, is_first = F.col("file").isNull(), F.col("file") == F.col("first.file")
    met = steps.where(F.col("first").isNotNull()).select(
        *CHART_KEY, "copies", F.when(is_stored, F.col("first.file")).otherwise(F.col("file")).alias("file"),
        F.when(is_stored, F.col("row")).when(~is_first, F.col("last.row")).alias("old"),
        F.when(is_stored, F.col("first.row")).otherwise(F.col("row")).alias("new"),
        is_stored.alias("is_stored"), F.coalesce(is_first, F.lit(False)).alias("is_first"))
    same = F.col("old.digest").eqNullSafe(F.col("new.digest"))
    times = (F.when(F.col("is_first"), F.when(F.col("copies") == 0, 1).otherwise(0)).when(same, 0)
             .when(F.col("is_stored"), 1).otherwise(F.greatest("copies", F.lit(1))))
    changes = (met.withColumn("time", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select(*CHART_KEY, "file", "old", "new")
               .unionByName(loose.select(*CHART_KEY, file, F.lit(None).cast(met.schema["old"].dataType).alias("old"), row.alias("new"))))
    return changes.select("file.src_file", "file.src_time", *CHART_KEY,
                          F.when(F.col("old").isNull(), INSERT).otherwise(UPDATE).alias("change"),
                          *[F.col(image)[c].alias(f"{image}_{c}") for c in figures for image in ("old", "new")])
