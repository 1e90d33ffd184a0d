"""File utilities built on the Spark session's Hadoop FileSystem API."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pipwise.errors import MissingSourceError

_HIDDEN_CSV_GLOB = "[_.]*.[cC][sS][vV]"
_VISIBLE_FILE_GLOB = "[!_.]*"


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def require_path(spark: SparkSession, location: str) -> str:
    """Return `location`, or raise `MissingSourceError` if it doesn't exist."""
    if not exists(spark, location):
        raise MissingSourceError(f"no input at {location}")
    return location


def is_direct_child(spark: SparkSession, location: str, directory: str) -> bool:
    """Return whether `location` is a direct child of `directory`, comparing fully qualified paths."""
    child_path, dir_path = (
        fs.makeQualified(path)
        for fs, path in (_resolve(spark, location), _resolve(spark, directory))
    )
    return dir_path.equals(child_path.getParent())


def list_names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return the sorted names in `directory` that start with `prefix`, or an empty list if it doesn't exist."""
    fs, path = _resolve(spark, directory)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if name.startswith(prefix))


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under `location`."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether `location`, or the first data file under it, has a `.parquet` extension."""
    if location.rstrip("/").endswith(".parquet"):
        return True
    fs, path = _resolve(spark, location)
    files = fs.listFiles(path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name.endswith(".parquet")
    return False


def list_file_uris(df: DataFrame) -> DataFrame:
    """Return the URI (`value`) of every input file of `df`, including empty files, which a scan would miss."""
    return _java_array_to_df(df.sparkSession, df._jdf.inputFiles())


def find_hidden_csv_files(spark: SparkSession, location: str) -> Iterator[DataFrame]:
    """Yield, per directory level, the paths (`value`) of CSV files that Spark skips due to a leading `_` or `.`."""
    fs, path = _resolve(spark, location)
    is_hidden_file = path.getName().startswith(("_", ".")) and fs.isFile(path)
    level_glob = location
    while fs.globStatus(_resolve(spark, level_glob)[1]):
        if matches := fs.globStatus(
            path
            if is_hidden_file
            else _resolve(spark, f"{level_glob}/{_HIDDEN_CSV_GLOB}")[1]
        ):
            yield _java_array_to_df(
                spark,
                getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
                    matches
                ),
            )
        level_glob += f"/{_VISIBLE_FILE_GLOB}"


def _java_array_to_df(spark: SparkSession, java_array) -> DataFrame:
    """Convert a JVM array to a DataFrame with one string column, without transferring its elements to Python."""
    jvm = spark._jvm
    object_array = spark.sparkContext._gateway.new_array(jvm.Object, len(java_array))
    jvm.System.arraycopy(java_array, 0, object_array, 0, len(object_array))
    string_array = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toStringArray(
        object_array
    )
    rows = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        string_array
    )
    return DataFrame(
        spark._jsparkSession.createDataset(
            rows, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF(),
        spark,
    )


def set_increasing_mtimes(spark: SparkSession, locations: Sequence[str]) -> None:
    """Set increasing modification times so that a file stream source reads the files in the given order."""
    for mtime_seconds, location in enumerate(
        locations, start=int(time.time()) - len(locations)
    ):
        fs, path = _resolve(spark, location)
        fs.setTimes(path, 1000 * mtime_seconds, -1)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically. Raise `FileExistsError` instead of overwriting an existing file."""
    fs, path = _resolve(spark, location)
    _, temp_path = _resolve(
        spark, f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another run")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it on exit. The library never deletes anything else."""
    temp_dir = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)
