"""Working space on the shared storage named by ``spark.checkpoint.dir``, which outlives any executor."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.filesystem import TemporaryFolder

_root_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _root_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            root = TemporaryFolder(
                spark, f"file:{tempfile.gettempdir()}", "skyledger"
            ).path
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing ``short_lived_scratch`` or the application exits."""
    folder = TemporaryFolder(spark, _get_shared_root(spark), f"skyledger-{label}")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.close)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch Parquet and read them back, enabling column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of iterative state. Cheaper than ``materialize`` for narrow rows that are read in full."""
    _get_shared_root(rows.sparkSession)
    return rows.checkpoint()
