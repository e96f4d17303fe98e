"""Session helpers: building a session and finding shared storage.

Jobs that persist tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``
(or the SQL warehouse folder); it is read from the session, never guessed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark removes shuffle files at the end of a query instead of when the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "starloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the warehouse jobs assume.

    ANSI mode stays on (arithmetic overflow raises), the session time zone is
    UTC, adaptive execution re-plans joins at run time and splits skewed join
    partitions, and the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when none is set.

    ``spark.checkpoint.dir`` is honoured even if the context was started
    before it was read, by handing it to ``setCheckpointDir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """A folder all executors share: the checkpoint folder, else the warehouse folder."""
    folder = checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint, so that later reads see the same rows.

    A session without a checkpoint folder gets one under its warehouse folder.
    """
    if not checkpoint_dir(df.sparkSession):
        df.sparkSession.sparkContext.setCheckpointDir(new_run_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Keep the rows of ``df`` in the executors' cache meanwhile; nothing of them stays afterwards.

    Spark then knows their size: a large table that is joined with a short list stays where it is.
    """
    df = df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the shared folder and return the written table.

    Later steps read the same rows however often they run, also after executors
    were lost, and read only the columns they need.  Shuffle files of the write go
    once it is done, so that a job of many steps needs the disk of one.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
