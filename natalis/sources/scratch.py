"""Working space in the folder that all executors share, ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from natalis.sources.files import Location

_scratch_scope: ContextVar[list[Location] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="natalis-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/natalis/{prefix}-{uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read the table back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is deleted when the enclosing
    ``scratch_scope`` exits, or on application exit if there is no scope.

    The table survives executor loss and truncates the lineage. Unlike a checkpoint, it has accurate
    size statistics, so later joins broadcast it only if it is small, and it allows column pruning.
    """
    path = new_shared_path(rows.sparkSession, "scratch")
    materialized_df = write_table(rows, path)
    _register_cleanup(Location(rows.sparkSession, path))
    return materialized_df


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path whose contents have the same lifetime as a scratch table."""
    parent = new_shared_path(spark, "scratch")
    location = Location(spark, parent)
    location.make_folder()
    _register_cleanup(location)
    return f"{parent}/contents"


def _register_cleanup(location: Location) -> None:
    if (scope := _scratch_scope.get()) is None:
        location.delete_on_exit()
    else:
        scope.append(location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch tables on exit, so they don't accumulate in long-running jobs."""
    locations = []
    token = _scratch_scope.set(locations)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for location in locations:
            location.delete()
