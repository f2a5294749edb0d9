"""Line files: writing a table of lines out as files, and reading files back as lines.

A table of raw lines ``(file_name, line_id, line)`` is written as one text file per
``file_name`` holding its lines in ``line_id`` order.  Spark does the writing: rows are
hash-partitioned by file name (a file is small, so no task gets a large share), sorted by
line id inside each task and written with ``partitionBy("file_name")``.  Reading the folder
back, partition discovery returns the file name as a column again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COLUMN = "file_name"


def write_line_files(
    lines: DataFrame,
    target: str,
    suffix: str | None = None,
    file_col: str = FILE_COLUMN,
    order_col: str = "line_id",
    text_col: str = "line",
    mode: str = "overwrite",
) -> str:
    """Write one text file per distinct ``file_col`` (optionally only names ending in ``suffix``)."""
    chosen = lines if suffix is None else lines.where(F.col(file_col).endswith(suffix))
    (
        chosen.select(file_col, order_col, text_col)
        .repartition(file_col)
        .sortWithinPartitions(file_col, order_col)
        .select(file_col, F.col(text_col).alias("value"))
        .write.mode(mode)
        .option("lineSep", "\n")
        .partitionBy(file_col)
        .text(target)
    )
    return target


def read_line_files(spark: SparkSession, folder: str, file_col: str = FILE_COLUMN) -> DataFrame:
    """``(file_name, value)``: one row per line of every file in the folder.

    Only LF ends a line, so a carriage return inside a line stays part of its value; the
    file name comes back from the folder layout (partition discovery).
    """
    df = spark.read.option("lineSep", "\n").text(folder)
    if file_col not in df.columns:
        # No file of that kind was written: the folder holds no partition to discover.
        return spark.createDataFrame([], f"`{file_col}` string, value string")
    df = df.withColumn(file_col, F.col(file_col).cast("string"))
    return df.select(file_col, "value")


def write_group_text_dirs(df: DataFrame, dir_col: str, line_col: str, root: str) -> DataFrame:
    """Write one text directory ``root/<dir>`` per distinct ``dir_col``; returns (dir_name, lines).

    Each directory is written by the task that holds its group, as one file: the lines go
    to a hidden temporary file that is then renamed into place, and older files of the
    directory are removed, so a retried task or a re-run batch replaces its directory
    instead of adding to it.  A task writes its directories one after another as their lines
    arrive, so many small groups cost little and a large one needs no memory.  No per-directory
    work happens on the driver.  The returned frame is lazy: the directories are written when it
    is evaluated.
    """
    import uuid
    from itertools import groupby, islice
    from operator import itemgetter

    import pyarrow as pa
    from pyarrow import fs as pafs

    from rivulet.sources.fs import qualified

    # Tasks use Arrow's file systems, which know the scheme s3a as s3.
    base_uri = qualified(root).replace("s3a://", "s3://", 1)
    local = base_uri.startswith("file:")

    def write(batches):
        fs, top = (pafs.LocalFileSystem(), base_uri.removeprefix("file:")) if local else pafs.FileSystem.from_uri(base_uri)
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1].to_pylist()))
        names, sizes = [], []
        for name, own in groupby(rows, itemgetter(0)):
            base, size = f"{top}/{name}", 0
            fs.create_dir(base, recursive=True)
            tmp = f"{base}/.part-{uuid.uuid4().hex}.txt.tmp"
            with fs.open_output_stream(tmp) as out:
                while part := [str(line) for _, line in islice(own, 10_000)]:
                    out.write(("\n".join(part) + "\n").encode("utf-8"))
                    size += len(part)
            for info in fs.get_file_info(pafs.FileSelector(base)):
                if info.path != tmp and info.type == pafs.FileType.File:
                    fs.delete_file(info.path)
            fs.move(tmp, f"{base}/part-00000.txt")
            names.append(str(name))
            sizes.append(size)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], names=["dir_name", "lines"])

    # An explicit partition count: adaptive execution would otherwise coalesce this small
    # shuffle into a single task, and writing directories is per-group work, not bytes.
    n = max(2 * df.sparkSession.sparkContext.defaultParallelism, 2)
    spread = df.select(dir_col, line_col).repartition(n, dir_col).sortWithinPartitions(dir_col)
    return spread.mapInArrow(write, "dir_name string, lines long")


def read_group_text_dirs(spark: SparkSession, root: str) -> DataFrame:
    """(dir_name, line) for every line of every directory below ``root`` (one recursive listing)."""
    from rivulet.sources.fs import exists

    if not exists(root):
        return spark.createDataFrame([], "dir_name string, line string")
    # Listing many small directories is metadata work: a few listing tasks, each taking many
    # directories, beat one task per handful of directories.
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(max(spark.sparkContext.defaultParallelism, 1)))
    try:
        df = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    finally:
        spark.conf.set(key, previous)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return df.select(name.alias("dir_name"), F.col("value").alias("line"))
