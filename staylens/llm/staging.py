"""Places for intermediate results that must survive a lost executor."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 1000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` names storage that every executor shares. Only a local
    master, where there is one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to storage that all executors share")
            path = tempfile.mkdtemp(prefix="checkpoints-")
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and go on from its checkpoint files."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the checkpoint folder.

    Unlike a checkpoint, later readers fetch only the columns they need and the
    planner knows the size. The table goes when the checkpoint folder is cleaned.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_small_batches(texts: DataFrame) -> DataFrame:
    """Have Spark hand ``texts`` to Python at most 1,000 rows at a time.

    Spark's default of 10,000 rows can be gigabytes of long texts. The setting stays with the
    session, as plans read it when they run.
    """
    setting, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", texts.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= BATCH_ROWS:
        conf.set(setting, str(BATCH_ROWS))
    return texts


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name
