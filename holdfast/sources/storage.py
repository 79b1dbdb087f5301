"""File system utilities for the cluster's shared storage, independent of URI scheme."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from holdfast.errors import HoldfastError, MissingInputError

logger = logging.getLogger(__name__)

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("own_scratch")


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise HoldfastError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, or a unique output path under the shared directory."""
    if not out_dir:
        out_dir = f"{shared_dir(spark)}/holdfast-output-{uuid.uuid4().hex}"
        logger.info("Outputs go to %s", out_dir)
    return out_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a path for intermediate data, in a new directory that is deleted when Spark exits."""
    scratch_dir = f"{shared_dir(spark)}/holdfast-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return f"{scratch_dir}/data"


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Do not read them afterwards."""
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_input(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input does not exist: {path}")
    return path


def count_entries(spark: SparkSession, directory: str, pattern: str = "*") -> int:
    """Count the entries matching a glob pattern. Return 0 if the directory does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return 0
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return len(fs.listStatus(hadoop_path, glob_filter))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of all files under ``paths``. Reads no content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([require_input(spark, path) for path in paths])
    )
    digest = F.coalesce(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0)
    )
    return files_df.coalesce(64).select(F.hex(digest)).first()[0].lower()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
