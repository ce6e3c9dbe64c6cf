"""Streaming upserts of the clean registry and the clean listings.

Each stream keeps, in its state store, the best row per key seen so far (a
streaming ``max_by`` aggregation in update mode). Every micro-batch emits only
the keys that got rows; ``foreachBatch`` converts them to clean rows and adds
them to the table's log of changes. Because the state decides
which row is best, late rows never overwrite newer ones, and a restart resumes
from the checkpoint without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions import values as vx
from staylens.plans import silver
from staylens.schemas import LISTINGS_BRONZE, REGISTRY_BRONZE
from staylens.streaming import versioned as vt


def _store_changes(path: str, to_clean):
    def store(batch: DataFrame, batch_id: int) -> None:
        vt.write_changes(to_clean(batch), path, batch_id)
    return store


def registry_upsert_stream(raw_stream: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Upsert streamed registry records into the clean registry by normalised number.

    A record replaces the stored row of its number only when its _id is higher;
    all NULL numbers share one stored row.
    """
    df = silver.normalized_registry(raw_stream)
    row = F.struct(*[F.col(c) for c in REGISTRY_BRONZE.fieldNames()])
    best = df.groupBy("registration_number").agg(F.max_by(row, F.col("_id")).alias("r"))

    def to_clean(batch: DataFrame) -> DataFrame:
        return batch.select("r.*", "registration_number").select(*silver.REGISTRY_SILVER_COLUMNS)

    writer = (best.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_store_changes(table_path, to_clean)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def listing_rank(df: DataFrame):
    """Order key of a priced scrape row: newer last_scraped (NULL highest), then higher price."""
    return F.struct(F.col("last_scraped").isNull().alias("k0"), F.col("last_scraped").alias("k1"),
                    vx.parse_money(F.col("price"), strict=False).alias("k2"))


def listings_upsert_stream(raw_stream: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Upsert streamed listing rows into the clean listings table by listing id."""
    df = vx.nullify_tokens(raw_stream).where(F.col("price").isNotNull())
    row = F.struct(*[F.col(c) for c in LISTINGS_BRONZE.fieldNames()])
    best = df.groupBy("id").agg(F.max_by(row, listing_rank(df)).alias("r"))

    def to_clean(batch: DataFrame) -> DataFrame:
        raw_rows = batch.select("r.*")
        return silver.silver_listings(raw_rows)

    writer = (best.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_store_changes(table_path, to_clean)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
