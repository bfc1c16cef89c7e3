"""File and folder utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Sequence
from itertools import permutations

from pyspark.sql import SparkSession

# Matches the entries a job writes to its output folder: part files and per-stage subfolders.
JOB_OUTPUT_PATTERN = re.compile(r"part-.*|hop\d+")


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError if any of `paths` exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def validate_output_paths(
    spark: SparkSession, paths: Sequence[str], mode: str, inputs: Sequence[str] = ()
) -> None:
    """Fail fast unless all `paths` are safe to write with the given save `mode`.

    Input and output paths must not overlap. "overwrite" is allowed only for folders that contain
    nothing but output from a previous run.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f'mode must be "errorifexists" or "overwrite", not {mode!r}')
    for child, parent in permutations(
        [f"{qualify_path(spark, path).rstrip('/')}/" for path in (*inputs, *paths)], 2
    ):
        if child.startswith(parent):
            raise ValueError(
                f"a job's folders must not overlap, but {child} lies in {parent}"
            )
    if mode == "errorifexists":
        require_paths_absent(spark, *paths)
    for path in paths:
        if unexpected := [
            name
            for name in list_names(spark, path)
            if not JOB_OUTPUT_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"{path} holds {unexpected[0]}, so it is not an earlier output to be replaced"
            )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def get_folder_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the total size in bytes of each non-hidden entry in a folder, keyed by name."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return {
        name: fs.getContentSummary(hadoop_path.suffix(f"/{name}")).getLength()
        for name in list_names(spark, path)
    }


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    require_paths_absent(spark, target)
    fs, target_path = get_filesystem_and_path(spark, target)
    if not fs.rename(get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call `write` with a hidden staging path next to `path`, then rename the completed output to `path`."""
    parent = qualify_path(spark, path).rpartition("/")[0]
    staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    write(staging_path)
    move(spark, staging_path, path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
