"""Session-level settings the jobs rely on: checkpoint and output locations.

Jobs cut lineage with reliable checkpoints, so they need the shared folder
that the cluster names in ``spark.checkpoint.dir``.  A local session without
one gets a fresh folder of its own; a cluster session without one is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from graphloom import fs

OUTPUT_DIR_CONF = "graphloom.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    Where neither the context nor the conf names one, a local session gets a
    new temporary folder; other sessions raise.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not conf_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        conf_dir = tempfile.mkdtemp(prefix="graphloom-checkpoint-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs without an explicit output path write.

    ``graphloom.output.dir`` wins; otherwise a folder beside the checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_root(spark).rstrip("/")
    return root + "/graphloom-output"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, empty folder for one run of job ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{output_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
    fs.mkdirs(spark, path)
    fs.record_made(spark, path)
    return path


def written(df: DataFrame) -> DataFrame:
    """``df`` from a table written under the output root, for loops.

    A checkpoint keeps the size that its plan was estimated at.  In a loop of
    joins that estimate is multiplied in every round, until planning stalls on
    numbers of millions of digits.  A written table has the size of its files."""
    path = new_run_dir(df.sparkSession, "round") + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def byte_setting(spark: SparkSession, name: str, default: str) -> int:
    """A size setting in bytes; it may carry a unit, as in ``16m``, and a sign."""
    value = str(spark.conf.get(name, default))
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return -int(to_bytes(value[1:])) if value.startswith("-") else int(to_bytes(value))


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest number of rows of a key table that joins may broadcast.

    Derived from ``spark.sql.autoBroadcastJoinThreshold`` at a conservative
    48 bytes per (key, dense id) row, overridable with
    ``graphloom.join.broadcastRows``.
    """
    explicit = spark.conf.get("graphloom.join.broadcastRows", None)
    if explicit is not None:
        return int(explicit)
    limit_bytes = byte_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10485760")
    if limit_bytes <= 0:
        return 0
    return limit_bytes // 48
