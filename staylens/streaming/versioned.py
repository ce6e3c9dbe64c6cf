"""Tables kept by streams as a log of changed rows.

Micro-batch ``n`` writes the rows of the keys it changed to the folder ``batch=n``,
overwriting it if the batch is replayed after a failure. A trigger therefore costs what
changed, not the whole table. Readers take the newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.dedup import keep_latest
from staylens.sources.tables import path_exists


def write_changes(changed: DataFrame, path: str, batch_id: int) -> None:
    """Store the new rows of the keys that a micro-batch changed."""
    changed.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """The table as of the last batch: one row per ``key`` (NULL is a key too)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(path)
    return keep_latest(log, [key], [F.col("batch").desc()]).drop("batch")
