"""Key joins of the reporting layer: registry match, review counts and new-key difference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_null_key(df: DataFrame, key: str, spread_by: str, out: str = "__join_key") -> DataFrame:
    """Add a join key equal to ``key``, with NULLs replaced by distinct values that match nothing.

    NULL never matches in an equality join, but a shuffled join still hashes all
    NULL keys to one partition; when a third of the rows have no key, that one
    task does a third of the work. The replacement starts with U+0000, which no
    normalised key contains, and carries a hash of the ``spread_by`` column so the rows spread.
    """
    spread = F.concat(F.lit("\u0000"), F.xxhash64(spread_by).cast("string"))
    return df.withColumn(out, F.coalesce(F.col(key).cast("string"), spread))


def join_registry(listings: DataFrame, registry: DataFrame,
                  listing_key: str = "str_license",
                  registry_key: str = "registration_number",
                  spread_by: str = "listing_id") -> DataFrame:
    """Left outer join of each listing's normalised licence to the registry number.

    The registry side has one row per number, so listings never multiply; NULL
    keys match nothing and are spread over partitions. Spark chooses the
    strategy from runtime sizes (AQE turns it into a broadcast join while the
    registry stays under the threshold, and splits skewed partitions otherwise).
    """
    left = spread_null_key(listings, listing_key, spread_by)
    right = registry.where(F.col(registry_key).isNotNull())
    return left.join(right, left["__join_key"] == right[registry_key], "left").drop("__join_key")


def join_counts(left: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Left outer join to a per-key aggregate; unmatched left rows stay, other keys drop out."""
    return left.join(counts, key, "left")


def anti_join_new(source: DataFrame, target_keys: DataFrame, key: str,
                  null_aware: bool = False) -> DataFrame:
    """Source rows whose key is not among the target's keys.

    By default NULL keys are ignored on both sides: NULL source keys are dropped
    and a NULL in the target blocks nothing, which is a plain shuffled (or
    broadcast) left anti join. ``null_aware=True`` keeps SQL ``NOT IN``
    semantics: any NULL in the target yields no rows, and a NULL source key
    passes only while the target is empty.

    The ``NOT IN`` form is written as the same left anti join plus two scalar
    subqueries over the target (does it hold a NULL, is it empty) rather than
    Spark's null-aware anti join, which can only be planned as a broadcast and
    would not hold a large target.
    """
    target = target_keys.select(F.col(key).alias("__target_key"))
    kept = target.where(F.col("__target_key").isNotNull())
    if not null_aware:
        return (source.where(F.col(key).isNotNull())
                .join(kept, source[key] == kept["__target_key"], "left_anti"))
    facts = target.agg(F.count(F.lit(1)).alias("rows"),
                       F.count("__target_key").alias("keys"))
    has_null = facts.select(F.col("rows") > F.col("keys")).scalar()
    is_empty = facts.select(F.col("rows") == 0).scalar()
    unmatched = source.join(kept, source[key] == kept["__target_key"], "left_anti")
    return unmatched.where(~has_null & (is_empty | F.col(key).isNotNull()))
