"""Named corpus jobs: each takes ``(spark, data_dir)`` and applies one operator to a whole table.

``data_dir`` holds ``documents.parquet``, ``labels.parquet``, ``benchmark.parquet`` and
``conversations.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import bpe, decontaminate, licenses, linededup, ngram_join, packing, quality, search, shards, toxicity
from chartlake.session import scratch_dir

#: Texts of this probability of good quality or more count as good.
GOOD_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out():
    """Whether a row's labels are kept from training: one row in five, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return linededup.drop_repeated_passages(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learned from the rows that are not held out."""
    scored = toxicity.score_toxicity(table(spark, data_dir, "documents"),
                                     table(spark, data_dir, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    found = decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "coverage")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    coded = bpe.decode(bpe.encode(table(spark, data_dir, "documents")))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards, and list what the written shards hold."""
    path = f"{scratch_dir(spark, 'shards')}/documents"
    docs = table(spark, data_dir, "documents")
    shards.write_shards(docs, path, 16)
    written = spark.read.schema(docs.schema.add("slot", "long").add("shard", "integer")).parquet(path)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shards.shard_of(17).alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    groups = ngram_join.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model learned from the rows that are not held out."""
    scored = quality.score_quality(table(spark, data_dir, "documents"),
                                   table(spark, data_dir, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, an end token after each, packed into sequences of 2048."""
    pieces = packing.cut(bpe.encode(table(spark, data_dir, "documents")))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
