"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from accountlens.sources.jvm import temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

_current_materializer: ContextVar[Materializer | None] = ContextVar(
    "running_job", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """A new path below the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_application_scratch_dir(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage, avoids recomputing a shared input, and gives downstream joins
    accurate size statistics. The table is deleted when the enclosing job decorated with
    :func:`releases_scratch` returns; outside such a job, it is not cleaned up.
    """
    materializer = _current_materializer.get()
    return (
        materializer(rows)
        if materializer
        else _written(rows, new_scratch_path(rows.sparkSession))
    )


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job so that its scratch tables are deleted when it returns.

    The job's result must be read from its target, not from a scratch table.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with intermediates(spark) as materializer:
            token = _current_materializer.set(materializer)
            try:
                return job(spark, *args, **kwargs)
            finally:
                _current_materializer.reset(token)

    return wrapper


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    Any data needed afterwards must be written elsewhere before exiting.
    """
    with temporary_folder(spark, _application_scratch_dir(spark)) as folder:
        yield lambda rows: _written(rows, f"{folder}/{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage like :func:`materialize`, but preserve partitioning and ordering."""
    _ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _application_scratch_dir(spark: SparkSession) -> str:
    return f"{_ensure_checkpoint_dir(spark).rstrip('/')}/accountlens-{spark.sparkContext.applicationId}"


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, creating a temporary one if a local session has none."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="accountlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
