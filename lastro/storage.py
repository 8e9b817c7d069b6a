"""DataFrame materialization in shared scratch space, and Hadoop file system helpers."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Small row groups let several tasks read a large file from a skewed partition in parallel.
_ROW_GROUP_BYTES = 4 << 20

_app_scratch_folders: dict[tuple[str, str], str] = {}

# A callable with the same signature as ``materialize``.
Materializer = Callable[..., DataFrame]

_job_materializer: ContextVar[Materializer | None] = ContextVar(
    "job_store", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access, valid until the application exits."""
    return f"{_get_app_scratch_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch space and return a DataFrame that reads them back.

    This truncates lineage, survives executor loss and gives downstream joins accurate size
    statistics. The data is kept until the enclosing :func:`job_scratch` or the application ends.
    """
    if store := _job_materializer.get():
        return store(rows, label, partition_by)
    return _write_and_scan(
        rows, new_scratch_path(rows.sparkSession, label), partition_by
    )


@contextmanager
def temporary_materialization(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data on exit to free space in long-running jobs."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _write_and_scan(rows, path, partition_by)
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
        filesystem.delete(hadoop_path, True)


@contextmanager
def scratch_space() -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose outputs are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda *args, **kwargs: stack.enter_context(
            temporary_materialization(*args, **kwargs)
        )


@contextmanager
def use_materializer(store: Materializer) -> Iterator[None]:
    """Delegate all :func:`materialize` calls in this context, even nested ones, to ``store``."""
    token = _job_materializer.set(store)
    try:
        yield
    finally:
        _job_materializer.reset(token)


@contextmanager
def job_scratch() -> Iterator[None]:
    """Clean up all data materialized in a ``with`` block or decorated job, including nested calls.

    Intended for jobs that write their results: plans that read this data are invalid after exit.
    """
    with scratch_space() as store, use_materializer(store):
        yield


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with the file system scheme that Spark resolves it to."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lastro-"))
    return sc.getCheckpointDir()


def _get_app_scratch_folder(spark: SparkSession) -> str:
    """Return the application's unique scratch folder, created on first use and deleted on exit."""
    scratch_root = _get_scratch_root(spark).rstrip("/")
    cache_key = spark.sparkContext.applicationId, scratch_root
    if cache_key not in _app_scratch_folders:
        folder = f"{scratch_root}/lastro-{uuid.uuid4().hex}"
        filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        _app_scratch_folders[cache_key] = folder
    return _app_scratch_folders[cache_key]


def _write_and_scan(rows: DataFrame, path: str, partition_by: str | None) -> DataFrame:
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
