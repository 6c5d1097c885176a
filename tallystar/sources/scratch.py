"""Scratch tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources import files

Stager = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous shuffle cleanup settings, one per active context. The first is the caller's original.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallystar-"))
    return sc.getCheckpointDir()


@cache
def _get_run_folder(spark: SparkSession, shared: str) -> str:
    run_dir = f"{shared}/tallystar-{uuid.uuid4().hex}"
    files.write_marker(
        spark, f"{run_dir}/_APPLICATION", spark.sparkContext.applicationId
    )
    files.delete_on_exit(spark, run_dir)
    return run_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    return f"{_get_run_folder(spark, shared_folder(spark))}/{uuid.uuid4().hex}"


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a scratch table and read it back.

    This truncates the lineage like a checkpoint. Using Parquet also enables column pruning for each
    consumer and provides accurate size statistics for join planning.
    """
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession))


def stage_partitioned(frame: DataFrame, partition_column: str) -> DataFrame:
    """Materialize like ``stage``, partitioned by ``partition_column`` so that filters on it prune partitions."""
    path = new_scratch_path(frame.sparkSession)
    frame.write.partitionBy(partition_column).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query.

    The setting is session-wide and jobs can run on concurrent threads, so only the last context to exit restores it.
    """
    with _settings_lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            previous_value = saved_values.pop()
            if not saved_values:
                del _saved_settings[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Stager]:
    """Yield a ``stage`` function for a job's intermediate tables, which are deleted when the ``with`` block exits.

    Each step's shuffle files are cleaned up once its table is written, so the job needs disk space for its largest
    shuffle rather than all of them. Use ``stage`` directly for results that must outlive the block.
    """
    scratch_dir = new_scratch_path(spark)

    def stage_step(frame: DataFrame) -> DataFrame:
        with releasing_shuffles(spark):
            return _write_and_reload(frame, f"{scratch_dir}/{uuid.uuid4().hex}")

    try:
        yield stage_step
    finally:
        files.delete_folder(spark, scratch_dir)
