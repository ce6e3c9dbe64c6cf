"""Packing documents into fixed-length training sequences by first-fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.encoding import default_ranks_path, encoder
from staylens.llm.staging import in_small_batches
from staylens.sources.tables import read_source

SEQUENCE_TOKENS = 1024

# Documents packed together. More documents leave less padding; a group must fit in one task.
GROUP_DOCUMENTS = 4096

# Closes every document.
END_ID = 0

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "ids binary")
PACKED_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long, ids binary")


class OpenBins:
    """Bins in order of opening, under a tournament tree of their free capacities.

    Every inner node holds the largest free capacity below it, so the first bin
    with room is found, and its capacity updated, along one path of the tree.
    """

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item in the first bin with room; returns the bin and its free capacity before."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        before = free[node]
        free[node] = before - size
        leaf = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return leaf, before


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS,
                  keep_ids: bool = True) -> DataFrame:
    """Encode each document and cut it into full pieces and one shorter last piece.

    A NULL text counts as empty, and an empty document is its end id alone. ``ids``
    holds a piece's ids as unsigned little-endian 32-bit numbers, or NULL without
    ``keep_ids``.
    """
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks_path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total,
                                 piece if keep_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32",
                                              "doc_tokens", "ids"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return in_small_batches(texts).mapInPandas(cut, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack pieces of at most ``capacity`` tokens, independently in ``groups`` random groups.

    ``sequence_id`` is the group number times 2**32 plus the sequence's number in
    its group. The order of equal lengths is fixed by document and start, so a
    recomputed group comes out the same.
    """
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "ids_crc32"],
                                  ascending=[False, True, True, True], ignore_index=True)
        lengths = group["length"].to_numpy()
        full = int((lengths == capacity).sum())
        bins = np.arange(len(group), dtype=np.int64)
        offsets = np.zeros(len(group), dtype=np.int64)
        open_bins = OpenBins(max(1, len(group) - full), capacity)
        for row in range(full, len(group)):
            number, free = open_bins.place(int(lengths[row]))
            bins[row], offsets[row] = full + number, capacity - free
        group["sequence_id"] = group["group"].astype("int64") * 2**32 + bins
        group["offset"] = offsets
        return group.drop(columns="group")

    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return (pieces.withColumn("group", group).groupBy("group")
            .applyInPandas(pack, PACKED_SCHEMA))


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS,
                   group_documents: int = GROUP_DOCUMENTS, keep_ids: bool = True) -> DataFrame:
    """Every document's pieces with the sequence and offset where each one lies.

    A sequence holds up to ``capacity`` ids. Where it is used, the rest is padded to ``capacity``,
    except that a sequence whose length is a power of two needs no padding.
    Repeated rows are packed as documents of their own, and an empty table gives no
    rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    groups = -(-max(1, docs.count()) // group_documents)
    return pack_pieces(cut_documents(docs, ranks_path, capacity, keep_ids), groups, capacity)


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 1024 tokens; one row per piece."""
    packed = pack_documents(read_source(spark, source_dir, "documents"), default_ranks_path(),
                            keep_ids=False)
    return packed.drop("ids")
