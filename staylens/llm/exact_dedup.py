"""Exact deduplication of texts through an extendible-hash index on shared files.

The index has an entry for each distinct text: its hash key, its SHA-256, the document that
stays and the number of copies. Texts with equal keys are chained, one entry each. Entries lie in
buckets by the leading bits of their key, so a later delivery reads only the buckets it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm.key_filter import rows_surely_without_keys, rows_with_keys, rows_with_likely_keys
from staylens.llm.staging import cut, ensure_checkpoint_dir, stage, unused_name
from staylens.sources.tables import read_source

# Keys that a bucket of the index may hold before it is split.
BUCKET_KEYS = 1_000_000

HashFunction = Callable[[Column], Column]


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def _bucket(depth: Column | str) -> Column:
    """The first ``depth`` bits of a key, as a number."""
    return F.expr(f"shiftrightunsigned(key, 64 - {depth})")


def assign_buckets(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Give each key the bucket that owns it: as many leading bits as its bucket's depth.

    The directory starts with room for all keys at even spread. While a bucket is
    overfull, the directory doubles for it: its keys take one more bit.
    """
    depth = max(1, (keys.count() // bucket_keys).bit_length())
    keys = keys.withColumn("depth", F.lit(depth)).withColumn("bucket", _bucket("depth"))
    while depth < 64:
        overfull = (keys.groupBy("depth", "bucket").count().where(F.col("count") > bucket_keys)
                    .select("depth", "bucket", F.lit(1).alias("split")))
        if overfull.isEmpty():
            break
        keys = cut(keys.join(overfull, ["depth", "bucket"], "left")
                .withColumn("depth", F.col("depth") + F.coalesce("split", F.lit(0))).drop("split")
                .withColumn("bucket", _bucket("depth")))
        depth += 1
    return keys


def _keyed(docs: DataFrame, hash_function: HashFunction) -> DataFrame:
    return docs.select("doc_id", hash_function(_text(docs)).cast("long").alias("key"),
                       F.sha2(_text(docs), 256).alias("text_sha256"))


def _chain_texts(docs: DataFrame, shared: DataFrame, hash_function: HashFunction) -> DataFrame:
    """One entry per distinct text under the keys that several rows share, told apart by their bytes.

    Copies are merged before the shuffle, so the commonest text is sent once per task.
    """
    texts = docs.select("doc_id", _text(docs).alias("text"), hash_function(_text(docs)).cast("long").alias("key"))
    return (rows_with_likely_keys(texts, shared, "key").groupBy("key", "text")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
            .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "copies")
            .join(shared, "key", "left_semi"))


def build_index(docs: DataFrame, hash_function: HashFunction = F.xxhash64,
                bucket_keys: int = BUCKET_KEYS, keyed: DataFrame | None = None) -> DataFrame:
    """Write the index of the texts of ``docs`` and return its entries.

    Columns: key, text_sha256, keep_id (the largest ``doc_id`` with the text), copies, and the
    entry's ``depth`` and ``bucket``, which name its folder. Only texts whose key occurs more than
    once are shuffled. Each writing task owns a range of keys.
    """
    spark = docs.sparkSession
    keyed = _keyed(docs, hash_function) if keyed is None else keyed
    keys = stage(keyed.groupBy("key").agg(F.count("*").alias("copies"), F.max("doc_id").alias("keep_id"),
                                          F.max("text_sha256").alias("text_sha256")), "text-keys")
    single = keys.where("copies = 1").select("key", "text_sha256", "keep_id", "copies")
    chained = _chain_texts(docs, keys.where("copies > 1").select("key"), hash_function)
    entries = stage(single.unionByName(chained).join(assign_buckets(keys.select("key"), bucket_keys), "key"),
                    "text-entries")
    path = f"{ensure_checkpoint_dir(spark)}/text-index-{uuid.uuid4().hex}"
    entries.repartitionByRange("key").write.partitionBy("depth", "bucket").parquet(path)
    return spark.read.schema(entries.schema).parquet(path)


def buckets_for(docs: DataFrame, index: DataFrame, hash_function: HashFunction = F.xxhash64) -> DataFrame:
    """The entries of those buckets of ``index`` that may hold texts of ``docs``; no others are read.

    The directory, one row per bucket, is the only part of the index that the driver sees.
    """
    directory = index.select("depth", "bucket").distinct()
    depths = [r.depth for r in directory.select("depth").distinct().collect()]
    keys = _keyed(docs, hash_function).select("key", F.explode(F.array(*map(F.lit, depths))).alias("depth"))
    needed = (keys.select("depth", _bucket("depth").alias("bucket")).distinct()
              .join(directory, ["depth", "bucket"]).groupBy("depth").agg(F.collect_list("bucket").alias("buckets")))
    wanted = F.lit(False)
    for row in needed.collect():
        wanted = wanted | ((F.col("depth") == row.depth) & F.col("bucket").isin(row.buckets))
    return index.where(wanted)


def find_known_texts(docs: DataFrame, index: DataFrame, hash_function: HashFunction = F.xxhash64) -> DataFrame:
    """The documents of a later delivery whose text the index holds: doc_id, keep_id and copies.

    The index keeps no texts, so key and SHA-256 stand for the bytes here.
    """
    entries = buckets_for(docs, index, hash_function).select("key", "text_sha256", "keep_id", "copies")
    return (_keyed(docs, hash_function).join(entries, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "copies"))


def text_classes(docs: DataFrame, hash_function: HashFunction = F.xxhash64,
                 bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """For each row, the largest ``doc_id`` with the same text and the number of such rows.

    Each row looks its text up in the index. A NULL text equals an empty one. Only ``doc_id`` and
    ``text`` are read; repeated rows each get a row (``kept`` if their id is the one that stays), and
    an empty table gives none.
    """
    keyed = stage(_keyed(docs, hash_function), "text-digests")
    index = build_index(docs, hash_function, bucket_keys, keyed)
    return keyed.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_copy(docs: DataFrame, hash_function: HashFunction = F.xxhash64,
                  bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """``docs`` with one row per distinct text, that with the largest ``doc_id``; all columns.

    Texts whose digest is like that of no copied text stay where they are. Of the others, only rows
    that the index names are shuffled, so a text with many copies costs no more than one with two.
    Of repeated rows with the id that stays, one is kept.
    """
    digest, copy = unused_name(docs, "text_digest"), unused_name(docs, "text_copy")
    index = build_index(docs, hash_function, bucket_keys).withColumnRenamed("text_sha256", digest)
    copied = index.where("copies > 1").select(digest)
    rows = docs.withColumn(digest, F.sha2(_text(docs), 256))

    def name_copy(doc_id: str) -> Column:
        return F.concat_ws(" ", F.col(digest), F.col(doc_id).cast("string")).alias(copy)

    named = rows_with_likely_keys(index, copied, digest).select(name_copy("keep_id"))
    staying = rows_with_keys(rows_with_likely_keys(rows, copied, digest).select("*", name_copy("doc_id")), named, copy)
    rank = unused_name(staying, "copy_rank")
    first = staying.withColumn(rank, F.row_number().over(Window.partitionBy(copy).orderBy("doc_id"))).where(
        F.col(rank) == 1)
    return rows_surely_without_keys(rows, copied, digest).select(docs.columns).unionByName(first.select(docs.columns))


def find_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark the exact copies among all ``documents``; of equal texts the largest id stays."""
    return text_classes(read_source(spark, source_dir, "documents"))
