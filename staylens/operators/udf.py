"""Applying a user's Python text function to a column, batch by batch.

For custom per-text logic that Spark's functions cannot express. The function
is built once per task by ``factory`` (so heavy set-up is not repeated per
row) and applied to each value of Arrow batches in an iterator pandas UDF. The
built-in jobs do not use this path; language and sentiment run as Spark joins
and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_RESULT = T.StructType([T.StructField("lang", T.StringType()),
                            T.StructField("score", T.DoubleType())])


def text_udf(factory: Callable[[], Callable[[str | None], dict]],
             result: T.StructType = TEXT_RESULT):
    """An iterator pandas UDF mapping text to a record of ``result``'s fields."""
    names = result.fieldNames()

    @F.pandas_udf(result)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fn = factory()
        for texts in batches:
            out = [fn(None if pd.isna(t) else t) for t in texts]
            yield pd.DataFrame({n: [o.get(n) for o in out] for n in names})

    return apply


def apply_text_udf(df: DataFrame, col: str, factory: Callable[[], Callable[[str | None], dict]],
                   out: str = "results", result: T.StructType = TEXT_RESULT) -> DataFrame:
    """Add column ``out`` holding the record the built function returns for each text."""
    return df.withColumn(out, text_udf(factory, result)(F.col(col)))


def register_text_udf(spark: SparkSession, name: str,
                      factory: Callable[[], Callable[[str | None], dict]],
                      result: T.StructType = TEXT_RESULT) -> Callable[[Column], Column]:
    """Register the UDF under ``name`` for SQL and return it for DataFrame use."""
    fn = text_udf(factory, result)
    spark.udf.register(name, fn)
    return fn
