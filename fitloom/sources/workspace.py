"""Shared scratch space for written tables, stream checkpoints and lineage cuts.

Everything a job writes for itself goes below the folder the cluster names in
``spark.checkpoint.dir``, which must be on storage every executor can reach.
Only a local-mode session without that setting gets a fresh temporary folder,
so tests and single-machine runs work without configuration.

Tables made inside :func:`own_scratch` belong to that run and end with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, making one only in local mode.

    The folder is read from ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the SparkContext). On a cluster without it this raises,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(_CONF_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at a folder on shared storage "
            "so written tables and checkpoints survive executor loss"
        )
    folder = tempfile.mkdtemp(prefix="fitloom-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for one table or checkpoint, in the run's folder if
    there is one and else right below the shared folder."""
    return f"{_run_folder.get() or shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def in_run() -> bool:
    """Whether scratch tables made now are deleted when a run ends."""
    return _run_folder.get() is not None


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete every scratch table made inside when it ends, also after a failure.

    DataFrames that come from such tables can't be read afterwards, so write the
    results elsewhere before."""
    folder = scratch_path(spark, "run")
    token = _run_folder.set(folder)
    try:
        yield
    finally:
        _run_folder.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def tidy(job: Callable) -> Callable:
    """A job (spark, ...) that leaves nothing but what it writes to its targets."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with own_scratch(spark):
            return job(spark, *args, **kwargs)

    return run
