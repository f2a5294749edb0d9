"""Storage metadata helpers."""

import pytest

from rivulet.sources import fs


def test_paths_mean_what_they_mean_to_spark(spark, tmp_path):
    (tmp_path / "x").write_text("x")
    assert fs.qualified(str(tmp_path)) == f"file:{tmp_path}"
    assert fs.exists(str(tmp_path / "x")) and fs.exists(f"file:{tmp_path}/x")
    # Any scheme known to Spark goes to its own file system; a local class stands in for the store here.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.s3a.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    try:
        assert not fs._resolve("s3a://bucket/missing")[0] is None
    finally:
        conf.unset("fs.s3a.impl")


def test_listing_and_markers(spark, tmp_path):
    root = tmp_path / "r"
    (root / "d1").mkdir(parents=True)
    (root / "d2").mkdir()
    (root / "d1" / "part-00000.parquet").write_text("x")
    (root / "d1" / "_SUCCESS").write_text("")
    assert sorted(n for n, _ in fs.list_dirs(str(root))) == ["d1", "d2"]
    assert [p.rsplit("/", 1)[1] for p in fs.data_files(str(root / "d1"))] == ["part-00000.parquet"]
    marker = str(tmp_path / "STOP")
    assert not fs.exists(marker)
    fs.write_text("file:" + marker, "stop")
    assert fs.exists(marker)
    assert fs.list_dirs(str(tmp_path / "missing")) == []


def test_a_store_that_ignores_times_is_an_error(spark, tmp_path):
    paths = [str(tmp_path / name) for name in "ab"]
    for path in paths:
        open(path, "w").close()
    fs.stamp_in_order(spark, paths)
    with pytest.raises(RuntimeError, match="modification times"):
        fs.stamp_in_order(spark, paths, step_ms=0)  # equal times are what such a store would show
