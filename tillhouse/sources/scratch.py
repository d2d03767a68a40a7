"""Scratch space that outlives any executor, in the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import Files

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in the cluster's shared scratch space."""
    return f"{_scratch_root(spark).rstrip('/')}/tillhouse/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch table and reading it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the table is broadcast only if it really is small.
    """
    spark = rows.sparkSession
    scratch_path = scratch_folder(spark, label)
    rows.write.parquet(scratch_path, mode="errorifexists")
    if cleanup_stack := _cleanup.get():
        fs, hadoop_path = Files(spark).locate(scratch_path)
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def tidy_scratch() -> Iterator[None]:
    """On exit, delete the scratch tables written by :func:`materialize` inside the block.

    Use it around code that writes its own output. DataFrames using these tables are invalid on exit.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
