"""Ranked word search: finds the documents that best match each of a set of query texts.

The corpus is indexed once, in blocks of documents: a row per block and term lists the
documents of the block that hold the term. Each block then answers the queries by reading
its lists in order of falling score (the NRA method), and keeps its best documents; the best
of all blocks are the answer. A block has a bounded number of words, so neither a common
term nor a large corpus makes a task larger.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.staging import in_small_batches, stage
from staylens.llm.terms import terms_of
from staylens.sources.tables import read_source

BEST = 10

# A block is closed once it has this many words, or documents.
BLOCK_WORDS = 4_000_000
BLOCK_DOCUMENTS = 2**16

# Query texts answered together by one task.
GROUP_ITEMS = 1000

# Entries read from each list at first; each further read goes twice as deep.
FIRST_READ = 256

# How much a document's length weighs against its term counts, in percent.
LENGTH_PERCENT = 90

POSTINGS_SCHEMA = ("block long, term string, holders int, places binary, times binary, "
                   "doc_ids array<long>, lengths array<long>")
_POSTINGS = pa.schema([("block", pa.int64()), ("term", pa.string()), ("holders", pa.int32()),
                       ("places", pa.binary()), ("times", pa.binary()),
                       ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])


def _slices(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of consecutive runs of ``values``, one binary value each."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


class _Block:
    """Documents of one task collected until they make a block."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__)
        self.doc_ids, self.lengths, self.codes = [], [], []
        self.words = 0

    def add(self, doc_id: int | None, text: bytes) -> None:
        terms = terms_of(text)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(terms))
        self.codes.append(np.fromiter(map(self.numbers.__getitem__, terms), np.int32, len(terms)))
        self.words += len(terms)

    @property
    def full(self) -> bool:
        return self.words >= BLOCK_WORDS or len(self.doc_ids) >= BLOCK_DOCUMENTS

    def rows(self, block: int) -> Iterator[pa.RecordBatch]:
        """A row without term that lists the documents, then a row per term."""
        yield pa.RecordBatch.from_pylist([{"block": block, "doc_ids": self.doc_ids, "lengths": self.lengths}],
                                         schema=_POSTINGS)
        places = np.repeat(np.arange(len(self.lengths), dtype=np.int64), self.lengths)
        pairs, times = np.unique((np.concatenate(self.codes).astype(np.int64) << 32) | places, return_counts=True)
        starts = np.searchsorted(pairs, np.arange(len(self.numbers) + 1, dtype=np.int64) << 32)
        terms = pa.array(self.numbers, pa.binary()).cast(pa.string())
        n = len(terms)
        columns = [pa.array(np.full(n, block)), terms, pa.array(np.diff(starts).astype(np.int32)),
                   _slices(pairs.astype(np.int32), starts), _slices(times.astype(np.int32), starts),
                   pa.nulls(n, _POSTINGS.field("doc_ids").type), pa.nulls(n, _POSTINGS.field("lengths").type)]
        rows = pa.RecordBatch.from_arrays(columns, schema=_POSTINGS)
        for start in range(0, n, 10_000):
            yield rows.slice(start, 10_000)


def index_documents(docs: DataFrame) -> DataFrame:
    """The blocks' term lists; a block's row without term holds its document ids and lengths.

    ``places`` are document numbers within the block and ``times`` the occurrences there, both
    as 32-bit integers. Store the result before use: a second computation numbers blocks anew.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        block = _Block()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                block.add(doc_id.as_py(), text.as_py())
                if block.full:
                    yield from block.rows(next(numbers))
                    block = _Block()
        if block.doc_ids:
            yield from block.rows(next(numbers))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return in_small_batches(texts).mapInArrow(index, POSTINGS_SCHEMA)


def query_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item (item_id, term); rows with one item_id are one item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array([list(set(terms_of(text.as_py()))) for text in batch["text"]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pc.list_parent_indices(terms)),
                                              terms.flatten().cast(pa.string())], ["item_id", "term"])

    texts = items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([items.schema["item_id"], T.StructField("term", T.StringType())])
    return texts.mapInArrow(split, schema).distinct()


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], rank: np.ndarray,
                   best: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents with the highest sums over lists that are sorted by falling score.

    Each list holds document numbers and scores above 0; ``rank`` orders equal sums, lowest
    first. All lists are read in step. A document's sum lies between what was read of it and
    that plus the next score of each list in which it was not met. Once no other document can
    reach the best ones, only the lists that some of these were not met in are read on.
    Returns document numbers and exact sums, best first.
    """
    sums = np.zeros(len(rank), np.int64)
    done, depth = 0, FIRST_READ
    while True:
        for places, scores in lists:
            sums[places[done:depth]] += scores[done:depth]
        done = depth
        found = np.flatnonzero(sums)
        if len(found) > best:
            least = np.partition(sums[found], -best)[-best]
            found = found[sums[found] >= least]
        found = found[np.lexsort((rank[found], -sums[found]))][:best]
        heads = [int(scores[depth]) if depth < len(scores) else 0 for _, scores in lists]
        if not any(heads):
            return found, sums[found]
        if len(found) == best:
            most = sums + sum(heads)
            for (places, _), head in zip(lists, heads):
                if head:
                    most[places[:depth]] -= head
            last = found[-1]
            rivals = (most > sums[last]) | ((most == sums[last]) & (rank < rank[last]))
            rivals[found] = False
            if not rivals.any():
                break
        depth *= 2
    for places, scores in lists:
        met = np.isin(found, places[:depth])
        if not met.all():
            rest = np.flatnonzero(np.isin(places[depth:], found[~met])) + depth
            sums[places[rest]] += scores[rest]
    found = found[np.lexsort((rank[found], -sums[found]))]
    return found, sums[found]


def _search_block(documents: int, words: int, best: int) -> Callable[[pa.Table], pa.Table]:
    """Answers a group of items from one block, given the corpus's documents and words."""
    def search(rows: pa.Table) -> pa.Table:
        listed = pc.is_valid(rows["doc_ids"])
        block = rows.filter(listed)
        doc_ids = block["doc_ids"].combine_chunks().flatten()
        lengths = block["lengths"].combine_chunks().flatten().to_pylist()
        # Python integers: these products can pass 64 bits in a very large corpus.
        norms = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // words for n in lengths], np.int64)
        order = pc.array_sort_indices(doc_ids).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))

        rows = rows.filter(pc.invert(listed))
        by_item = defaultdict(list)
        items = rows["items"].combine_chunks()
        asked = items.flatten().dictionary_encode("encode")
        numbers, ends = asked.indices.to_pylist(), items.value_lengths().to_numpy().cumsum()
        start = 0
        for weight, places, times, end in zip(rows["weight"].to_pylist(), rows["places"], rows["times"], ends):
            places = np.frombuffer(places.as_buffer(), np.int32)
            times = np.frombuffer(times.as_buffer(), np.int32).astype(np.int64)
            scores = weight * (1_000_000_000 * times // (1000 * times + 8 * norms[places]))
            falling = np.argsort(-scores, kind="stable")
            if weight > 0:
                for item in numbers[start:end]:
                    by_item[item].append((places[falling], scores[falling]))
            start = end
        found = [(item, *best_documents(lists, rank, best)) for item, lists in by_item.items()]
        item_of = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
        places = np.concatenate([np.empty(0, np.int64), *[f[1] for f in found]])
        scores = np.concatenate([np.empty(0, np.int64), *[f[2] for f in found]])
        return pa.table({"item_id": asked.dictionary.take(pa.array(item_of)),
                         "doc_id": doc_ids.take(pa.array(places)), "score": pa.array(scores)})
    return search


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: (item_id, rank, doc_id, score).

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. A document's score sums, over the item's distinct terms, the term's rarity
    times a count that saturates and is held against the document's length. Only scores above
    0 count; equal ones are ordered by doc_id, NULL last. Items without a match have no row,
    and neither do NULL or empty texts. Repeated document rows are documents of their own.
    """
    index = stage(index_documents(docs), "lexical-index")
    blocks = index.where("term IS NULL")
    corpus = blocks.select(F.explode("lengths").alias("n")).agg(
        F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    wanted = stage(query_terms(items), "query-terms")
    holders = (index.where("term IS NOT NULL").join(wanted.select("term").distinct(), "term")
               .groupBy("term").agg(F.sum("holders").alias("holders")))
    rarity = F.floor(1000 * F.ln((2 * F.lit(corpus.documents) + 2) / (2 * F.col("holders") + 1)))
    groups = -(-max(1, wanted.select("item_id").distinct().count()) // GROUP_ITEMS)
    asked = (wanted.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(groups)))
             .groupBy("part", "term").agg(F.collect_list(F.struct("item_id")).alias("items"))
             .withColumn("items", F.col("items.item_id"))
             .join(holders.select("term", rarity.alias("weight")), "term"))
    lists = index.where("term IS NOT NULL").select("block", "term", "places", "times").join(asked, "term")
    documents = blocks.select("block", "doc_ids", "lengths",
                              F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))
    task_rows = lists.drop("term").unionByName(documents, allowMissingColumns=True)
    schema = T.StructType([items.schema["item_id"], T.StructField("doc_id", T.LongType()),
                           T.StructField("score", T.LongType())])
    found = task_rows.groupBy("block", "part").applyInArrow(
        _search_block(corpus.documents, max(1, corpus.words), best), schema)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten ``documents`` closest to each ``benchmark`` text, to find leaked test passages."""
    return search_documents(read_source(spark, source_dir, "documents"),
                            read_source(spark, source_dir, "benchmark"))
