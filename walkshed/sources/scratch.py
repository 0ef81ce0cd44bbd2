"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from walkshed.sources.files import ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="walkshed-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new output path under the shared folder."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/walkshed-output").path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage.

    Unlike a cache, the result survives executor loss. It also gives Spark accurate size statistics
    for choosing a join strategy, and allows column pruning on each read.
    """
    folder = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch path, registered for cleanup with the active ``scratch_scope``."""
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/walkshed-scratch")
    if (scratch_folders := _scope.get()) is not None:
        scratch_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit."""
    scratch_folders: list[ManagedFolder] = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete its intermediate results."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build())
