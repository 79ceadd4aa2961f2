"""Intermediate results persisted to shared storage so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from wardlake.storage.files import NO_SUCCESS_MARKER_OPTIONS, Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the cluster's shared checkpoint directory.

    The path is deleted when the current ``scratch_scope`` exits or, outside a scope, at process exit. The
    checkpoint directory must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared = _create_temp_folder()
    path = f"{_create_process_folder(spark, shared)}/{purpose}-{uuid4().hex[:12]}"
    register_cleanup(lambda: Folder(spark, path).remove())
    return path


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. ``options`` are passed to the Parquet writer.

    This truncates the lineage and lets Spark plan downstream joins from the actual size instead of an estimate.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS, **(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the materialized results, scratch lakes and catalog entries created in the block.

    Other threads' scratch data is unaffected, unless those threads were started by jobs in the block. Write or
    collect results inside the block, since a returned DataFrame may still read from the scratch paths.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the current ``scratch_scope`` exits. No-op outside a scope."""
    if exit_stack := _scope.get():
        exit_stack.callback(callback)


@cache
def _create_process_folder(spark: SparkSession, shared: str) -> str:
    """Return a per-process scratch path that is deleted at exit, unless the Spark JVM has already stopped."""
    path = f"{shared.rstrip('/')}/wardlake-{spark.sparkContext.applicationId}-{uuid4().hex[:8]}"
    folder = Folder(spark, path)

    @atexit.register
    def remove_folder() -> None:
        with suppress(Py4JError, ConnectionError):
            folder.remove()

    return path


@cache
def _create_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="wardlake-")
