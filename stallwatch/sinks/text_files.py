"""Write single, ordered text files for consumers that cannot read a folder of part files."""

import shutil
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stallwatch import files


def write_text_files(
    lines: DataFrame, target_paths: Mapping[int, str], staging_dir: str
) -> None:
    """Write the `value` column of each `file_id` to its target path, ordered by `line_no`.

    Lines are range-partitioned, sorted and written in parallel as part files under `staging_dir`, a
    new folder on the same file system as the targets. Spark tasks concatenate the parts on a mounted
    file system, and HDFS concatenates their blocks natively. Other stores allow only one writer per
    file, so each file is written by a single task.
    """
    spark = lines.sparkSession
    system, path = files.resolve_path(spark, staging_dir)
    is_mounted = system.getScheme() == "file"
    if is_mounted or system.hasPathCapability(path, "fs.capability.paths.concat"):
        sorted_lines = lines.orderBy("file_id", "line_no")
    else:
        sorted_lines = lines.repartition("file_id").sortWithinPartitions(
            "file_id", "line_no"
        )
    writer = sorted_lines.select("file_id", "value").write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("file_id").text(staging_dir)

    _, pattern = files.resolve_path(
        spark, f"{files.escape_glob(staging_dir)}/file_id=*/part-*"
    )
    parts_by_file_id = defaultdict(list)
    for part in (status.getPath() for status in system.globStatus(pattern)):
        parts_by_file_id[
            int(part.getParent().getName().removeprefix("file_id="))
        ].append(part)
    for file_id, parts in parts_by_file_id.items():
        parts.sort(key=lambda part: int(part.getName().split("-")[1]))
        merged_path = (_concatenate_in_parallel if is_mounted else _concatenate)(
            spark, system, parts
        )
        files.move(spark, merged_path.toString(), target_paths[file_id])


def _concatenate_in_parallel(spark: SparkSession, system, pieces: list):
    """Copy each part file to its byte offset in a separate task. Task retries are idempotent.

    The result has no checksum sidecar file, since one would make it unreadable after a manual edit.
    """
    local_paths = [part.toUri().getPath() for part in pieces]
    offsets = accumulate(
        (system.getFileStatus(part).getLen() for part in pieces), initial=0
    )
    merged_path = pieces[0].suffix(".whole")
    merged_local_path = merged_path.toUri().getPath()
    if len(pieces) == 1:
        Path(local_paths[0]).rename(merged_local_path)
        return merged_path
    Path(merged_local_path).touch(exist_ok=False)

    def copy_part(path_and_offset: tuple[str, int]) -> None:
        local_path, offset = path_and_offset
        with open(local_path, "rb") as src, open(merged_local_path, "r+b") as dst:
            dst.seek(offset)
            shutil.copyfileobj(src, dst)

    spark.sparkContext.parallelize(
        list(zip(local_paths, offsets)), len(local_paths)
    ).foreach(copy_part)
    return merged_path


def _concatenate(spark: SparkSession, system, pieces: list):
    if len(pieces) == 1:
        return pieces[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    source_paths = spark.sparkContext._gateway.new_array(path_class, len(pieces) - 1)
    for index, part in enumerate(pieces[1:]):
        source_paths[index] = part
    system.concat(pieces[0], source_paths)
    return pieces[0]
