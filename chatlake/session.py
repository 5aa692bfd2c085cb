"""Session settings and the shared work folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime coalescing,
# skew-join splitting, rebalanced writes), zone-free clocks, JSON objects that
# repeat a key (the last one counts), no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "chatlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` names shared storage every
    executor can reach, and it must be set. Only a local session without one
    gets a fresh local folder, registered as the checkpoint directory.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session exposes no SparkContext
        sc = None
    if sc is not None:
        current = sc.getCheckpointDir() or current
        if not current:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="chatlake-"))
            current = sc.getCheckpointDir()
    if not current:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for what ``job`` stages on its way; it is deleted at the end, also after a failure."""
    folder = new_run_dir(spark, job)
    try:
        yield folder
    finally:
        remove_dir(spark, folder)


def remove_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the running job has made itself, wherever it is stored."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(frame: DataFrame, folder: str) -> DataFrame:
    """The frame written to a new folder and read back, which ends its lineage."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
