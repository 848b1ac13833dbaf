"""Where jobs write: folders under the cluster's shared checkpoint location.

Jobs that write tables take an explicit output path. When none is given they
write below the folder that the session names in ``spark.checkpoint.dir`` (also
used by ``DataFrame.checkpoint``), or, where that is unset, below the session's
warehouse folder. Both are shared by the driver and all executors, so a
restarted task or driver finds the files. The rule is the same for every master.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with its context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ordermart/{job}/{uuid.uuid4().hex}"


def result_path(spark: SparkSession, job: str, source: str) -> str:
    """The folder of ``job``'s results for the tables below ``source``: the same in every run."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = (spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints").rstrip("/")
    return f"{root}/ordermart/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan.

    A reliable checkpoint survives the loss of executors, unlike cached or
    locally checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
