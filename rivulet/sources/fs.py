"""File-system metadata operations on the cluster's storage.

They run on the driver through the Hadoop file system of the session, so a path means here what it
means to Spark: ``s3a://`` and other schemes work as configured, and a path without a scheme lies on
the default file system.
"""

from __future__ import annotations

from pyspark import SparkContext


def _resolve(path: str):
    """(file system, path) of a location, as Hadoop objects."""
    sc = SparkContext._active_spark_context
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()), where


def qualified(path: str) -> str:
    """``path`` with the scheme and host that Spark would use for it."""
    fs, p = _resolve(path)
    return fs.makeQualified(p).toString()


def exists(path: str) -> bool:
    fs, p = _resolve(path)
    return fs.exists(p)


def make_dirs(path: str) -> None:
    """Create a folder and those above it."""
    fs, p = _resolve(path)
    fs.mkdirs(p)


def list_dirs(path: str) -> list[tuple[str, str]]:
    """(name, full path) of the sub-directories of ``path``; empty when it does not exist."""
    fs, p = _resolve(path)
    found = [s.getPath() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return [(d.getName(), d.toString()) for d in found]


def write_text(path: str, text: str) -> None:
    """Create (or overwrite) a small marker file."""
    fs, p = _resolve(path)
    out = fs.create(p, True)
    out.write(text.encode("utf-8"))
    out.close()


def copy_file(source: str, target: str) -> None:
    """Copy one file to a new place on the same file system."""
    fs, p = _resolve(source)
    sc = SparkContext._active_spark_context
    sc._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, p, fs, _resolve(target)[1], False, sc._jsc.hadoopConfiguration())


def data_files(path: str, recursive: bool = False) -> list[str]:
    """Data files below ``path`` (hidden and marker files such as ``_SUCCESS`` left out)."""
    fs, p = _resolve(path)
    if not fs.exists(p):
        return []
    files, found = fs.listFiles(p, recursive), []
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file.toString())
    return found


def version(path: str) -> tuple[int, int, int]:
    """(bytes, files, modification time) of a file or folder, which change when it is written again."""
    fs, p = _resolve(path)
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()


def stamp_in_order(spark, paths: list[str], start_ms: int | None = None, step_ms: int = 1000) -> None:
    """Give ``paths`` strictly increasing modification times, in list order.

    A file stream source takes new files in modification-time order, so this fixes the
    order in which landed files become micro-batches.  Uses the Hadoop file system of the
    session (``setTimes``).  Some stores ignore it: the times are read back, and an error says so
    rather than let a stream take its input in the wrong order.
    """
    import time

    if not paths:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # Times lie in the past, so no file looks newer than the moment it is listed.
    base = int(time.time() * 1000) - len(paths) * step_ms - step_ms if start_ms is None else start_ms
    first = jvm.org.apache.hadoop.fs.Path(paths[0])
    fs = first.getFileSystem(conf)
    for i, path in enumerate(paths):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(path), base + i * step_ms, -1)
    times = [fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(path)).getModificationTime() for path in paths]
    if any(a >= b for a, b in zip(times, times[1:])):
        raise RuntimeError(f"the store of {paths[0]} does not keep modification times, so files have no order")
