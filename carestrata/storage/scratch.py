"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from carestrata.storage.folders import Folder, OwnedFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_tables", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted when the application exits.

    The checkpoint directory is optional only in local mode, which falls back to the system temp directory.
    """
    scratch_root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        scratch_root = f"file://{tempfile.gettempdir()}"
    folder = OwnedFolder(Folder(spark, scratch_root), f"carestrata-{purpose}")
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to a scratch table, and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    return _write_scratch_table(df, _scoped_tables.get())


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    outer_scope = _scoped_tables.get()
    with scratch_scope():
        return _write_scratch_table(compute(), outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch tables this thread materializes in a ``with`` block and delete them on exit."""
    tables: list[OwnedFolder] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.remove()


def _write_scratch_table(df: DataFrame, scope: list[OwnedFolder] | None) -> DataFrame:
    folder = create_scratch_folder(df.sparkSession, "step")
    if scope is not None:
        scope.append(folder)
    path = (folder / "rows").uri
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
