"""Finds keys and references in unfamiliar tables by an index from values to columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.values import nullify_tokens


def _column_values(name: str, df: DataFrame) -> DataFrame:
    """Each non-null value of each column: (table, column, type, value)."""
    cells = [F.struct(F.lit(c).alias("column"), F.lit(t).alias("type"), F.col(f"`{c}`").cast("string").alias("value"))
             for c, t in df.dtypes]
    return (nullify_tokens(df).select(F.explode(F.array(*cells)).alias("cell"))
            .where("cell.value IS NOT NULL").select(F.lit(name).alias("table"), "cell.*"))


def find_column_links(tables: Mapping[str, DataFrame], least_share: float = 0.9) -> DataFrame:
    """Ordered pairs of columns of one type where the second holds most values of the first.

    ``matched_share`` is the share of the first column's non-null rows whose value also occurs in the
    second, at least ``least_share``; ``to_unique`` tells whether no value occurs twice in the second. Every
    table is read once. The index lists for each value the columns that hold it, so its entries are
    no longer than the number of columns.
    """
    values = None
    for name, df in tables.items():
        cells = _column_values(name, df)
        values = cells if values is None else values.unionByName(cells)
    held = values.groupBy("type", "value", "table", "column").agg(F.count(F.lit(1)).alias("n"))
    holders = held.groupBy("type", "value").agg(F.collect_list(F.struct("table", "column", "n")).alias("holders"))
    pairs = holders.select(F.explode("holders").alias("a"), "holders").select("a", F.explode("holders").alias("b"))
    # A column paired with itself gives its own rows and repeats.
    sums = pairs.groupBy(F.col("a.table").alias("from_table"), F.col("a.column").alias("from_column"),
                         F.col("b.table").alias("to_table"), F.col("b.column").alias("to_column")).agg(
        F.sum("a.n").alias("matched"), F.max("b.n").alias("repeats"))
    itself = (F.col("from_table") == F.col("to_table")) & (F.col("from_column") == F.col("to_column"))
    columns = sums.where(itself)
    sizes = columns.select("from_table", "from_column", F.col("matched").alias("rows"))
    unique = columns.select("to_table", "to_column", (F.col("repeats") == 1).alias("to_unique"))
    share = F.col("matched") / F.col("rows")
    return (sums.where(~itself).join(sizes, ["from_table", "from_column"]).join(unique, ["to_table", "to_column"])
            .where(share >= least_share)
            .select("from_table", "from_column", "to_table", "to_column", share.alias("matched_share"), "to_unique"))
