"""Session settings and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only once its real size is known to be
# small) and splits skewed shuffle partitions, e.g. the events of one hot
# gateway address when labels are joined back to events.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Running totals and seen ids are kept for ever; RocksDB keeps them off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "addrlabel", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is ``spark.checkpoint.dir``, or the checkpoint folder the session was
    given otherwise.  Only a local session without either gets a fresh local
    folder; on a cluster its executors could not share one, so the job fails.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="addrlabel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work root for one written table."""
    return os.path.join(work_root(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Cut the lineage of ``df``: a reliable checkpoint in the work root.

    Used where a result feeds several later steps, so it is computed once and
    read back from the shared folder (which also survives lost executors).
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as a Parquet table to the work root and read back.

    Like a checkpoint, but smaller, and Spark knows the size of what it reads, so
    it can broadcast a small table before it shuffles a large one.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
