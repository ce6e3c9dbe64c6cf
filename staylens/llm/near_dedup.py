"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.key_filter import rows_with_keys, rows_without_keys
from staylens.llm.shingles import SIGNATURE_HASHES, shingle_set, signature
from staylens.llm.staging import in_small_batches, stage
from staylens.operators.components import connected_components
from staylens.sources.tables import read_source

# Texts are linked when 100 * shared shingles >= this * all their shingles.
LEAST_PERCENT = 75

# 32 bands of 5 hashes miss a pair at the least similarity once in 6,000 times.
BAND_HASHES = 5

# Signatures are compared in steps of this many hashes; after each step a pair is given
# up if its similarity reaches the least one with less than this probability.
STEP_HASHES = 32
MISS_PROBABILITY = 1e-5

# Members of a large bucket that are compared in one task: two blocks of this size.
BLOCK_MEMBERS = 256


@cache
def least_matches(hashes: int, percent: int = LEAST_PERCENT, miss: float = MISS_PROBABILITY) -> int:
    """The fewest matches among ``hashes`` that leave a pair in question.

    With a uniform prior, similarity given ``m`` matches of ``n`` follows
    Beta(m + 1, n - m + 1), whose upper tail is a binomial sum.
    """
    t, n, tail = percent / 100, hashes + 1, 0.0
    for matches in range(hashes + 1):
        tail += comb(n, matches) * t**matches * (1 - t) ** (n - matches)
        if tail >= miss:
            return matches
    return hashes


def possibly_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of two signature matrices may reach the least similarity."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for start in range(0, SIGNATURE_HASHES, STEP_HASHES):
        stop = start + STEP_HASHES
        matches[alive] += (left[alive, start:stop] == right[alive, start:stop]).sum(axis=1)
        alive = alive[matches[alive] >= least_matches(stop)]
    result = np.zeros(len(left), bool)
    result[alive] = True
    return result


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sets of shingles reach the least similarity, counted exactly."""
    small, large = sorted((len(left), len(right)))
    if 100 * small < LEAST_PERCENT * large:
        return False
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= LEAST_PERCENT * (small + large - shared)


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, SIGNATURE_HASHES)


def sketch(docs: DataFrame) -> DataFrame:
    """Per document: set size, digest of its shingle set and MinHash signature (NULL if empty)."""
    from hashlib import blake2b

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = shingle_set(text)
                if len(shingles):
                    rows.append((doc_id, len(shingles), blake2b(shingles, digest_size=16).digest(),
                                 signature(shingles).tobytes()))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "signature"])

    return (in_small_batches(docs).where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(describe, "doc_id long, n_shingles long, digest binary, signature binary"))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Documents that share a band of their signature: (bucket, node, center, members).

    The center is the least member. Buckets with the same members count once.
    """
    width = 4 * BAND_HASHES
    bands = nodes.select("node", "signature", F.explode(F.sequence(
        F.lit(0), F.lit(SIGNATURE_HASHES // BAND_HASHES - 1))).alias("band")).select(
        F.xxhash64(F.expr(f"substring(signature, {width} * band + 1, {width})"), "band").alias("bucket"),
        "node")
    buckets = (bands.groupBy("bucket")
               .agg(F.count("*").alias("members"), F.min("node").alias("center"),
                    F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("mark"))
               .where("members > 1")
               .groupBy("members", "center", "mark").agg(F.min("bucket").alias("bucket")))
    return bands.join(buckets.drop("mark"), "bucket")


def _confirm(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar: signatures first, then the full sets of survivors."""
    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                alive = possibly_similar(_signatures(batch["left"]), _signatures(batch["right"]))
                yield batch.loc[alive, ["a", "b"]]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                     for x, y in zip(batch["left"], batch["right"], strict=True)]
            yield batch.loc[np.array(alike, bool), ["a", "b"]]

    def with_both(links: DataFrame, values: DataFrame, name: str) -> DataFrame:
        return (links.join(values.select(F.col("node").alias("a"), F.col(name).alias("left")), "a")
                .join(values.select(F.col("node").alias("b"), F.col(name).alias("right")), "b")
                .select("a", "b", "left", "right"))

    survivors = with_both(pairs, sketches, "signature").mapInPandas(prune, "a long, b long")
    return with_both(survivors, sets, "shingles").mapInPandas(verify, "a long, b long")


def _link_within_buckets(members: DataFrame, components: DataFrame, details: DataFrame) -> DataFrame:
    """Links between members of a bucket that are still in different components.

    A large bucket is cut into blocks, and a task compares two of them. Members that
    become connected are not compared again, so a task yields fewer links than it has rows.
    """
    known = (members.where("members > 2").join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    mixed = (known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    tiles = (known.join(mixed, "bucket")
             .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("bucket", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second"), "block", "node", "component"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("node", ignore_index=True)
        signatures = _signatures(tile["signature"])
        component, block = tile["component"].to_numpy().copy(), tile["block"].to_numpy()
        across = tile["first"].iat[0] != tile["second"].iat[0]
        sets = [np.frombuffer(x, np.uint64) for x in tile["shingles"]]
        links = []
        for i in range(1, len(tile)):
            open_pairs = component[:i] != component[i]
            if across:
                open_pairs &= block[:i] != block[i]
            others = np.flatnonzero(open_pairs)
            if len(others):
                same = np.broadcast_to(signatures[i], (len(others), SIGNATURE_HASHES))
                others = others[possibly_similar(signatures[others], same)]
            for j in others:
                if component[j] != component[i] and similar(sets[i], sets[j]):
                    links.append((tile["node"].iat[i], tile["node"].iat[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (tiles.join(details, "node").groupBy("bucket", "first", "second")
            .applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (least document reachable) and kept.

    Documents with equal shingle sets stand for one another. Candidates from shared
    bands are first compared with the least document of their bucket; buckets that then
    still span several components are compared within. Every link is confirmed on the
    full sets. Empty and NULL texts are linked with nothing. Only ``doc_id`` and ``text``
    are read; rows without a ``doc_id`` are left out, and repeated rows stay repeated.
    """
    sketches = stage(sketch(docs), "sketches")
    classes = (sketches.where("digest IS NOT NULL").groupBy("digest")
               .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    copies = stage(sketches.select("doc_id", "digest").join(classes.where("copies > 1"), "digest")
                   .select("doc_id", "node", "digest").distinct(), "equal-sets")
    nodes = (sketches.where("digest IS NOT NULL").withColumnRenamed("doc_id", "node")
             .join(copies.where("doc_id <> node").select(F.col("doc_id").alias("node"), "digest"),
                   ["node", "digest"], "left_anti")
             .select("node", "signature").distinct())
    members = stage(_bucket_members(nodes), "band-members")
    involved = members.select("node").distinct()

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "shingles": [x.tobytes() for x in sets],
                                "signature": [signature(x).tobytes() for x in sets]})

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    repeated = stage(sketches.groupBy(F.col("doc_id").alias("node")).count().where("count > 1").select("node"),
                     "repeated-ids")
    if not repeated.isEmpty():
        # Of rows with one id, each different text is compared once.
        texts = rows_without_keys(texts, repeated, "node").unionByName(
            rows_with_keys(texts, repeated, "node").distinct())
    details = stage(rows_with_keys(texts, involved, "node").mapInPandas(
        full_sets, "node long, shingles binary, signature binary"), "shingle-sets")
    stars = members.where("node <> center").select(F.col("node").alias("a"), F.col("center").alias("b")).distinct()
    links = stage(_confirm(stars, details, details), "center-links")
    within = stage(_link_within_buckets(members, connected_components(links), details), "bucket-links")
    linked = links.unionByName(within).unionByName(
        copies.where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    components = connected_components(linked).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))


def link_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all ``documents`` whose five-word shingles are at least 75 % alike."""
    return near_duplicates(read_source(spark, source_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies: the least document of each group stays, all columns."""
    dropped = stage(near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "near-copies")
    return rows_without_keys(docs, dropped, "doc_id").select(docs.columns)
