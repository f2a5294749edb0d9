"""Session settings and shared storage locations.

Jobs never pick a machine-local scratch folder: every file a job writes for its own use
(staged inputs, streaming checkpoints, sink tables) goes below the reliable folder the
cluster names in ``spark.checkpoint.dir``.  Each call of :func:`work_dir` returns a fresh,
uniquely named sub-folder so concurrent or repeated runs never share state by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from rivulet.sources.fs import make_dirs

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable shared folder of the cluster, as configured on the session.

    Prefers the folder the SparkContext already uses, then the ``spark.checkpoint.dir`` setting.
    Without either, it is a folder in the warehouse, which all machines share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir() returns <root>/<application uuid>; its parent is the configured root.
        return current.rstrip("/").rsplit("/", 1)[0]
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is configured."""
    sc = spark.sparkContext
    if not (sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or sc.getConf().get(CHECKPOINT_DIR_KEY, None)):
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/rivulet-work/{name}-{uuid.uuid4().hex[:12]}"
    make_dirs(path)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can use the path."""
    return path.removeprefix("file:")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def build_session(master: str | None = None, app_name: str = "rivulet", **conf: str) -> SparkSession:
    """A session with the settings these jobs assume.

    * UTC session time zone: batch boundaries are computed in epoch seconds anyway, but
      timestamps printed or written as text must not shift with the machine's zone;
    * adaptive execution on, so shuffle partitions coalesce and skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
