"""Restore raw route files from the table of archived lines.

Unpacking requires no shuffle: each input split writes its own part of a file, so a very large file is
not handled by a single task. Folders are named by hash because archived names may not be valid in a path.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, length, lit, md5, substring_index

from milepost.storage import folders
from milepost.storage.scratch import checkpoint_and_measure


def unpack_lines(route_lines: DataFrame, path: str) -> str:
    """Write all archived lines as text files to one new folder and return its path."""
    route_lines.select("line").write.text(path)
    return path


def unpack_folders(route_lines: DataFrame, path: str) -> list[str]:
    """Write one folder of text files under `path` per archived folder and return the folder paths."""
    route_lines.select("line", md5("folder").alias("digest")).write.partitionBy(
        "digest"
    ).text(path)
    return [
        f"{path}/{name}" for name in folders.list_names(route_lines.sparkSession, path)
    ]


def restore_archived_folder_names(
    routes: DataFrame, route_lines: DataFrame
) -> DataFrame:
    """Replace each unpacked folder URI in the `folder` column with its archived name."""
    folder_names = checkpoint_and_measure(
        route_lines.select("folder").distinct().withColumn("digest", md5("folder"))
    )
    routes_with_digest = routes.withColumn(
        "digest", substring_index("folder", "=", -1)
    ).drop("folder")
    return routes_with_digest.join(folder_names.lookup(), "digest").select(
        routes.columns
    )


def unpack_files(route_lines: DataFrame, path: str) -> list[str]:
    """Write each archived file under `path`, one part file per input split it spans, and return the part paths."""
    digest = md5(concat(length("folder"), lit(":"), "folder", "file_name"))
    route_lines.select("line", digest.alias("digest")).write.partitionBy("digest").text(
        path
    )
    return folders.glob_paths(route_lines.sparkSession, f"{path}/digest=*/part-*")
