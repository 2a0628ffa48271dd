"""Session helpers: a sensible session for local runs and a shared work folder.

Jobs that materialise intermediate tables (stream outputs, merge snapshots,
iterative graph labels) write them under the folder the cluster names in
``spark.checkpoint.dir``.  A local session without that setting gets a fresh
folder of its own; a cluster session without it is refused, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "shopflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get(CHECKPOINT_CONF, None)
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-ckpt-"))
        else:
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """The intermediate tables of one job; each can be removed once a later one has taken its place."""

    def __init__(self) -> None:
        self._paths: dict[str, str] = {}

    def write(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write a table to a fresh work folder and read it back, which cuts its lineage.

        Unlike a checkpoint, the table read back has a plan of its own, so plans stay small in loops.
        """
        path = self._paths[purpose] = new_work_dir(df.sparkSession, purpose)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self, spark: SparkSession, *purposes: str) -> None:
        """Remove tables that this job wrote and no longer reads."""
        for purpose in purposes:
            path = spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(purpose))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table that lasts beyond its job to a fresh work folder and read it back."""
    return WorkTables().write(df, purpose)
