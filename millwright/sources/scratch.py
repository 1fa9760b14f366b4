"""Store intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.storage import join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the copies materialized in the innermost ``scratch_scope``.
_scoped_copies: ContextVar[list[str]] = ContextVar("scoped_copies")


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder. On a
    cluster no other machine could read such a folder, so its absence is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        fallback_dir = f"file:{tempfile.gettempdir()}"
        sc.setCheckpointDir(
            configured_dir or _new_folder(spark, fallback_dir, "millwright")
        )
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return _new_folder(spark, shared_folder(spark), prefix)


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the given output folder, or a new scratch folder if it is ``None``."""
    return folder if folder is not None else new_scratch_folder(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint and return the checkpointed DataFrame."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage as Parquet and read it back.

    Slower than checkpointing, but allows column pruning downstream and gives Spark accurate size
    statistics for broadcast decisions. The copy is deleted when the enclosing ``scratch_scope``
    exits, or when the application exits if there is none.
    """
    return _round_trip_parquet(rows, _new_copy_folder(rows.sparkSession))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``materialize`` copies on exit. Write out any results before then."""
    folders: list[str] = []
    token = _scoped_copies.set(folders)
    try:
        yield
    finally:
        _scoped_copies.reset(token)
        for folder in folders:
            _remove_copy(spark, folder)


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but as a context manager that deletes only this copy on exit."""
    folder = new_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _round_trip_parquet(rows, folder)
    finally:
        _remove_copy(rows.sparkSession, folder)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each query in the block finishes.

    Otherwise they fill the executors' disks until garbage collection triggers a cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def iterate_materialized(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Repeat ``step`` until ``until`` holds, materializing each result.

    Each copy is deleted once the next one has been written.
    """
    spark = rows.sparkSession
    folder = _new_copy_folder(spark)
    rows = _round_trip_parquet(rows, folder)
    while not until(rows):
        previous_folder = folder
        folder = _new_copy_folder(spark)
        rows = _round_trip_parquet(step(rows), folder)
        _remove_copy(spark, previous_folder)
    return rows


def chain_materialized(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result and keeping only the last copy."""
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = _new_copy_folder(spark)
        with scratch_scope(spark):
            rows = _round_trip_parquet(step(rows), folder)
        if previous_folder is not None:
            _remove_copy(spark, previous_folder)
        previous_folder = folder
    return rows


def _new_copy_folder(spark: SparkSession) -> str:
    folder = new_scratch_folder(spark, "rows")
    _scoped_copies.get([]).append(folder)
    return folder


def _remove_copy(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _new_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _round_trip_parquet(rows: DataFrame, empty_folder: str) -> DataFrame:
    rows.write.mode("append").parquet(empty_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)
