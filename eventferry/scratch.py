"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from eventferry.session import is_local
from eventferry.sources.folders import Folder, RollingFolder, TemporaryFolder

# Active scratch folders, keyed by application ID and checkpoint root.
_ScratchRoots = dict[tuple[str, str], TemporaryFolder]
_application_roots: _ScratchRoots = {}
_scoped_roots: ContextVar[_ScratchRoots] = ContextVar("scoped")


def scratch_folder(spark: SparkSession) -> Folder:
    """A new path under ``spark.checkpoint.dir``. It lasts as long as its scope, or else the application."""
    scratch_roots = _scoped_roots.get(_application_roots)
    checkpoint_root = get_checkpoint_root(spark)
    key = spark.sparkContext.applicationId, checkpoint_root
    if key not in scratch_roots:
        scratch_roots[key] = TemporaryFolder(Folder(spark, checkpoint_root))
    return Folder(spark, scratch_roots[key].path) / uuid.uuid4().hex


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this scope on exit, so long-running streams do not leak storage."""
    scratch_roots: _ScratchRoots = {}
    token = _scoped_roots.set(scratch_roots)
    try:
        yield
    finally:
        _scoped_roots.reset(token)
        for scratch_root in scratch_roots.values():
            scratch_root.remove()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the temp directory."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage and gives the planner accurate size statistics, so a join broadcasts
    the result if and only if it is small.
    """
    path = scratch_folder(rows.sparkSession).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materializer_for_loop(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`materialize` variant for loops that deletes each result once the next is written."""
    results_folder = RollingFolder(spark, scratch_folder(spark).path)

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        generation = results_folder.add_generation(
            lambda staging: rows.write.parquet(staging.path)
        )
        return spark.read.schema(rows.schema).parquet(generation.path)

    return materialize_iteration


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
