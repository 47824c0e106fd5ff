"""Shuffled training shards by a two-pass external shuffle, in DataFrame functions only.

Pass one scatters every record by seeded hashes into buckets that fit in
memory. Pass two permutes each bucket (Spark's ``shuffle`` is a Fisher-Yates
shuffle) and writes it. The buckets of a shard follow one another, so the
records of a shard are in uniformly random order without any global sort.

The shard of a record depends on its id and the number of shards alone. When a
shard is added, the records that move all go into the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .storage import shared_folder

RECORD_OVERHEAD = 16


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """Shard 0 to ``shards - 1`` of a key.

    Growing from i to i + 1 shards hands a key to shard i with probability
    1 / (i + 1), so the last shard that claimed the key holds it and every
    shard is equally likely.
    """
    claims = [F.when(F.pmod(F.xxhash64(F.lit(seed), F.lit(i), F.col(key)), F.lit(i + 1)) == 0, F.lit(i))
              for i in range(shards - 1, 0, -1)]
    return F.coalesce(*claims, F.lit(0)).cast("int")


def bucket_of(columns: list[str], buckets: int, seed: int = 0) -> Column:
    """Bucket of a row within its shard, from all its columns.

    Rows of one key that differ anywhere are scattered over all buckets of
    their shard, so a key with a large share of the table fills no single task.
    """
    return F.pmod(F.xxhash64(F.lit(seed + 1), *[F.col(f"`{name}`") for name in columns]), F.lit(buckets))


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = 40,
                 bucket_bytes: int = 16 << 20, seed: int = 0) -> DataFrame:
    """Write every row of ``docs`` into shuffled shards below ``path`` and return them.

    Returns ``record`` (the whole input row as a struct, so no input column can
    clash), ``size`` (UTF-8 bytes of the text plus 16), ``grown_shard`` (the
    shard if there were one more), ``slot`` (place in the shard, gapless from
    0) and ``shard``. A null text has 16 bytes; rows that repeat keep a slot
    each; an empty table gives an empty result. Rows of one key share a shard,
    and only rows that are equal in every column share a bucket.
    Records must be of types that can be sorted.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")
    total = docs.agg(F.sum(size)).first()[0] or 0
    per_shard = total // (shards * bucket_bytes) + 1
    shard = shard_of(key, shards, seed)
    bucket = bucket_of(docs.columns, per_shard, seed)

    in_order = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (docs.select(shard.alias("shard"), bucket.alias("bucket"))
              .groupBy("shard", "bucket").count()
              .withColumn("start", F.coalesce(F.sum("count").over(in_order), F.lit(0)))
              .drop("count"))
    record = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    scattered = docs.select(
        shard.alias("shard"), bucket.alias("bucket"),
        F.struct(F.xxhash64(F.lit(seed + 2), F.col(key)).alias("dealt"), record.alias("record"),
                 size.alias("size"), shard_of(key, shards + 1, seed).alias("grown_shard")).alias("row"))
    shuffled = (scattered.groupBy("shard", "bucket")
                .agg(F.shuffle(F.sort_array(F.collect_list("row")), seed).alias("rows"))
                .join(starts, ["shard", "bucket"])
                .select("shard", "start", F.posexplode("rows").alias("place", "row")))
    (shuffled.select("row.record", "row.size", "row.grown_shard",
                     (F.col("start") + F.col("place")).alias("slot"), "shard")
     .write.partitionBy("shard").parquet(path))
    placing = StructType.fromDDL("size long, grown_shard int, slot long, shard int")
    return docs.sparkSession.read.schema(
        StructType([StructField("record", docs.schema), *placing])).parquet(path)


def document_shards(spark, tables_dir: str) -> DataFrame:
    """Put every document into one of 40 shuffled shards and list where it went."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    placed = write_shards(docs, shared_folder(spark, "shards"))
    return placed.select(
        "record.doc_id", "size", F.crc32(F.coalesce("record.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")
