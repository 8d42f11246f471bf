"""Session helpers: table loading, working folders and the token key.

Nothing here hard-codes a data location; callers pass the folder that holds
the Parquet tables.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark conf that carries the secret for keyed tokens, in hex or plain text.
KEY_CONF = "spark.sparkveil.key"
#: Key used only when no key is configured (development and examples).
DEV_KEY = b"sparkveil-development-key"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sparkveil") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def token_key(spark: SparkSession) -> bytes:
    """The secret for keyed tokens, from ``spark.sparkveil.key``.

    Falls back to a fixed development key so examples run without set-up;
    production deployments must set the conf.
    """
    value = spark.conf.get(KEY_CONF, None)
    if not value:
        return DEV_KEY
    return value.encode("utf-8")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    This is the folder that ``spark.checkpoint.dir`` (or the context) names.
    Only a local session without one (tests, a laptop) gets a fresh local
    folder; a cluster must name one that all its machines share.
    """
    context = spark.sparkContext
    chosen = context._jsc.sc().getCheckpointDir()
    if chosen.isDefined():
        return chosen.get()
    conf = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf = tempfile.mkdtemp(prefix="sparkveil-")
        _delete_at_exit(spark, conf)
    context.setCheckpointDir(conf)
    return context._jsc.sc().getCheckpointDir().get()


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have Hadoop delete a folder of this run when the session's JVM ends."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below :func:`work_dir` for one run's intermediate
    output, which may hold plain values and is deleted when the JVM ends."""
    path = os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(spark._jvm.org.apache.hadoop.fs.Path(path))
    _delete_at_exit(spark, path)
    return os.path.join(path, "table")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise a frame as a Parquet table in the shared work folder and
    read it back, cutting its lineage.

    A written table survives the loss of any executor, like a reliable
    checkpoint, but is columnar and compressed, so it is cheaper to write and
    to read than a serialized RDD checkpoint.  Each call writes a new folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


#: Spark conf that carries the secret for signed token credentials.
SIGNING_CONF = "spark.sparkveil.signingSecret"
DEV_SIGNING_SECRET = b"sparkveil-development-signing-secret"


def signing_secret(spark: SparkSession) -> bytes:
    """The HS256 secret for signed credentials (development default if unset)."""
    value = spark.conf.get(SIGNING_CONF, None)
    return value.encode("utf-8") if value else DEV_SIGNING_SECRET
