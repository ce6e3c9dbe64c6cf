"""Approximate nearest neighbours by cross-polytope hashing and exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm.staging import stage
from staylens.sources.tables import read_source

TABLES = 2

# Share of true neighbours that the probes must reach on the sample they are fitted to.
TARGET_RECALL = 0.96

# Queries in that sample; each is compared with every vector once.
SAMPLE_QUERIES = 200

# Vectors and queries of a cell that are compared in one task.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 4_000


class Rotations:
    """Pseudo-random rotations: three rounds of random signs and a fast Hadamard transform."""

    def __init__(self, dimensions: int, tables: int = TABLES, seed: int = 7):
        self.width = 1 << max(0, dimensions - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.width))

    def rotate(self, vectors: np.ndarray, table: int) -> np.ndarray:
        rotated = np.zeros((len(vectors), self.width))
        rotated[:, :vectors.shape[1]] = vectors
        for signs in self.signs[table]:
            rotated = rotated * signs
            step = 1
            while step < self.width:
                pairs = rotated.reshape(len(vectors), -1, 2, step)
                rotated = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                                   axis=2).reshape(len(vectors), self.width)
                step *= 2
        return rotated

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The signed axis nearest to each vector."""
        rotated = self.rotate(vectors, table)
        axis = np.abs(rotated).argmax(axis=1)
        return 2 * axis + (rotated[np.arange(len(rotated)), axis] < 0)

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """All signed axes, the nearest to each vector first."""
        rotated = self.rotate(vectors, table)
        along = np.stack([rotated, -rotated], axis=2).reshape(len(rotated), 2 * self.width)
        return np.argsort(-along, axis=1, kind="stable")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k nearest by cosine, ties to smaller ids, itself left out: (query row, vector row, cosine).

    A matrix product finds who can be among them; their cosines are then summed one by
    one, so equal vectors have equal cosines.
    """
    query_norms, norms = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    rough = queries @ vectors.T / query_norms[:, None] / norms
    rough[query_ids[:, None] == ids] = -np.inf
    place = max(0, rough.shape[1] - k)
    least = np.partition(rough, place, axis=1)[:, place]
    q, v = np.nonzero((rough >= least[:, None] - 1e-12) & np.isfinite(rough))
    cosines = (queries[q] * vectors[v]).sum(axis=1) / (query_norms[q] * norms[v])
    order = np.lexsort((ids[v], -cosines, q))
    q, v, cosines = q[order], v[order], cosines[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], v[rank < k], cosines[rank < k]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector."""
    return embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
        " AND exists(embedding, x -> x <> 0)")


def _fit_probes(queries: DataFrame, vectors: DataFrame, rotations: Rotations, k: int) -> int:
    """How many cells a query must probe, from a sample of queries compared with all vectors."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).toPandas()
    matrix, sample_ids = _matrix(sample["embedding"]), sample["vec_id"].to_numpy()

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = [np.argsort(rotations.probes(matrix, t), axis=1) for t in range(len(rotations.signs))]
        for batch in batches:
            if len(batch):
                values = _matrix(batch["embedding"])
                q, v, cosine = nearest(matrix, sample_ids, values, batch["vec_id"].to_numpy(), k)
                probe = np.min([place[q, rotations.cells(values, t)[v]]
                                for t, place in enumerate(places)], axis=0)
                yield pd.DataFrame({"query": q, "cosine": cosine, "vec_id": batch["vec_id"].to_numpy()[v],
                                    "probe": probe})

    best = Window.partitionBy("query").orderBy(F.desc("cosine"), "vec_id")
    found = (vectors.mapInPandas(ranked, "query long, cosine double, vec_id long, probe long")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
             .agg(F.percentile("probe", F.lit(TARGET_RECALL))).first()[0])
    return 1 + int(np.ceil(found or 0))


def _search(queries: DataFrame, indexed: DataFrame, rotations: Rotations, probes: int, k: int) -> DataFrame:
    """Each query's k nearest in the cells it probes: (query_id, vec_id, score)."""
    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = _matrix(batch["embedding"])
                for table in range(len(rotations.signs)):
                    cells = rotations.probes(values, table)[:, :probes]
                    yield pd.DataFrame({"vec_id": batch["vec_id"], "table": table, "cell": cells.tolist()})

    cell = ["table", "cell"]
    # Cells are cut by their own sizes into blocks of vectors and of queries.
    probing = queries.mapInPandas(probe, "vec_id long, table int, cell array<int>").withColumn(
        "cell", F.explode("cell"))
    sizes = (indexed.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("v_blocks"))
             .join(probing.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("q_blocks")),
                   cell))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    tile = [*cell, "v_block", "q_block"]
    left = (probing.join(sizes, cell).withColumn("q_block", own("q_blocks")).withColumn("v_block", every("v_blocks"))
            .join(queries, "vec_id").select(*tile, "vec_id", "embedding"))
    right = (indexed.join(sizes, cell).withColumn("v_block", own("v_blocks"))
             .withColumn("q_block", every("q_blocks")).select(*tile, "vec_id", "embedding"))

    def compare(asking: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = stored["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        found, parts, vectors = _matrix(asking["embedding"]), [], _matrix(stored["embedding"])
        for start in range(0, len(found), 500):
            part = slice(start, start + 500)
            q, v, score = nearest(found[part], query_ids[part], vectors, ids, k)
            parts.append(pd.DataFrame({"query_id": query_ids[part][q], "vec_id": ids[v], "score": score}))
        return pd.concat(parts)

    return (left.groupBy(tile).cogroup(right.groupBy(tile))
            .applyInPandas(compare, "query_id long, vec_id long, score double").distinct())


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id, score (cosine).

    ``queries`` are rows of ``embeddings``. Every vector is stored under its nearest signed
    axis in each table, and queries probe the nearest axes, as many as a sample of them
    needs to reach the target recall. Of equal vectors only the k + 1 smallest ids can be
    an answer, so only they are stored. A query that finds fewer than k probes all cells.
    Vectors that are NULL, zero, or hold NULL or non-finite components take no part. Vectors of
    different lengths, as different models give them, are searched apart.
    """
    usable, length = usable_vectors(embeddings), F.size("embedding")
    lengths = [r.n for r in usable.select(length.alias("n")).distinct().collect()]
    found = [_search_one_length(usable.where(length == n), queries, k) for n in sorted(lengths)]
    nothing = embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found, nothing)


def _search_one_length(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    stored = stage(vectors.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                   .drop("copy"), "distinct-vectors")
    asking = stage(vectors.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id")
                   .dropDuplicates(["vec_id"]), "query-vectors")
    one = stored.first()
    if one is None or asking.isEmpty():
        return stored.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rotations = Rotations(len(one["embedding"]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = _matrix(batch["embedding"])
                for table in range(len(rotations.signs)):
                    yield batch.assign(table=table, cell=rotations.cells(values, table))

    indexed = stored.mapInPandas(place, "vec_id long, embedding array<double>, table int, cell int")
    found = stage(_search(asking, indexed, rotations, _fit_probes(asking, stored, rotations, k), k), "neighbours")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = stage(asking.join(enough, "vec_id", "left_anti"), "short-queries")
    if not short.isEmpty():
        found = found.unionByName(_search(short, indexed, rotations, 2 * rotations.width, k)).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every vector whose id is divisible by 50."""
    embeddings = read_source(spark, source_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
