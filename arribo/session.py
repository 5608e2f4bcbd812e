"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import logging
import time
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution (runtime
# broadcast of small join sides, partition coalescing, skew-join splitting).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The fact table has one folder per year (a bounded number): list them
    # on the driver instead of starting a listing job per read.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}


def build_session(master: str = "local[*]", app: str = "arribo",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for running the jobs outside a cluster launcher."""
    b = SparkSession.builder.master(master).appName(app)
    conf = {**JOB_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return d


def configure(spark: SparkSession) -> None:
    """Applies the job settings to ``spark`` and makes sure a shared folder
    is named.  The session's own ``spark.checkpoint.dir`` is used when set;
    only a local-mode session (one machine) without one gets a fresh
    temporary folder."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        sc.setCheckpointDir(d)
    elif sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/arribo-out/{job}-{uuid.uuid4().hex[:12]}"


# Paths staged by the running job; see ``staging_scope``.
_STAGED: ContextVar[list | None] = ContextVar("staged", default=None)


def stage(df, name: str):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage of a result that several later steps read, so it is
    computed once; a lost executor then re-reads the table instead of
    recomputing the plan.  One job, columnar on disk.  Inside a
    ``staging_scope`` the table is removed when the scope ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/arribo-stage/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    staged = _STAGED.get()
    if staged is not None:
        staged.append(path)
    return spark.read.parquet(path)


@contextmanager
def staging_scope(spark: SparkSession):
    """Removes the tables staged inside the block once it has finished.

    Use it only around work whose results were written elsewhere: nothing
    returned from the block may still read a staged table.
    """
    paths: list = []
    scope = _STAGED.set(paths)
    try:
        yield
    finally:
        _STAGED.reset(scope)
        for p in paths:
            remove_written(spark, p)


def remove_written(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this job wrote itself, on whatever file system holds it."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    except Exception as e:
        log.warning("could not remove %s: %s", path, e)


log = logging.getLogger("arribo")


@contextmanager
def timed(step: str):
    """Logs the wall time of a job step at INFO level."""
    t = time.perf_counter()
    try:
        yield
    finally:
        log.info("%s: %.2fs", step, time.perf_counter() - t)
