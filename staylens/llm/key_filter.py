"""Joins of long rows with a list of keys that only shuffle the rows likely to match.

The keys are hashed into a bitmap of one fixed size, which every task gets. Rows whose bit is
not set have no match for certain; the others are checked by an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.staging import unused_name

# 2**24 bits in pieces of 2**15: the bitmap never takes more than 2 MB.
PIECE_BITS = 2**15
PIECES = 2**9


def _mark(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, str]:
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(PIECES * PIECE_BITS))
    piece, mark = unused_name(rows, "key_piece"), unused_name(rows, "key_mark")
    bits = (keys.select(F.floor(place / PIECE_BITS).alias(piece), (place % PIECE_BITS).alias("bit"))
            .groupBy(piece).agg(F.bitmap_construct_agg("bit").alias(mark)))
    spread = rows.withColumn(piece, F.floor(place / PIECE_BITS)).join(F.broadcast(bits), piece, "left")
    byte = F.conv(F.hex(F.substring(F.col(mark), F.floor(place % PIECE_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10)
    found = F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1
    return spread.withColumn(mark, F.coalesce(found, F.lit(False))).drop(piece), mark


def rows_with_likely_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows whose ``key`` is in ``keys`` and a few others, found without any shuffle of ``rows``."""
    marked, mark = _mark(rows, keys, key)
    return marked.where(mark).drop(mark)


def rows_surely_without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that :func:`rows_with_likely_keys` leaves out."""
    marked, mark = _mark(rows, keys, key)
    return marked.where(~F.col(mark)).drop(mark)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in the one-column table ``keys`` of distinct values."""
    return rows_with_likely_keys(rows, keys, key).join(keys, key, "left_semi")


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is NULL or not in the one-column table ``keys``."""
    return rows_surely_without_keys(rows, keys, key).unionByName(
        rows_with_likely_keys(rows, keys, key).join(keys, key, "left_anti"))
