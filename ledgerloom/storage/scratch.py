"""Working space in the cluster's shared folder, `spark.checkpoint.dir`.

An intermediate result that is read more than once is written there as Parquet. That cuts its
lineage, survives the loss of executors, and tells the optimizer its true size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import session_settings
from ledgerloom.storage import files

# Once a result is materialized, its shuffle files are never read again and only waste executor disk space.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/ledgerloom/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write `rows` to scratch storage and read them back. The files are deleted on application exit."""
    path = new_scratch_path(rows.sparkSession, purpose)
    materialized_df = _write_and_read(rows, path)
    fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block exits."""
    path = new_scratch_path(rows.sparkSession, purpose)
    try:
        yield _write_and_read(rows, path)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def apply_staged_steps(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]], purpose: str
) -> DataFrame:
    """Apply `steps` in order, materializing each result and deleting intermediates once they are consumed."""
    with ExitStack() as stack:
        previous_stage = ExitStack()
        for step in steps[:-1]:
            current_stage = stack.enter_context(ExitStack())
            rows = current_stage.enter_context(staged(step(rows), purpose))
            previous_stage.close()
            previous_stage = current_stage
        return materialize(steps[-1](rows), purpose)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, _DROP_SHUFFLE_FILES):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
