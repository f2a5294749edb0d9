"""The warehouse-function job needs a Hive-enabled session, so it runs in its own process."""

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    from pyspark.sql import SparkSession
    from rivulet.plans.people import udf_hive_call
    from rivulet.session import ensure_checkpoint_dir

    scratch = tempfile.mkdtemp(prefix="rivulet-hive-")
    spark = (
        SparkSession.builder.master("local[2]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                "jdbc:derby:;databaseName=" + scratch + "/metastore;create=true")
        .enableHiveSupport()
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("FATAL")
    ensure_checkpoint_dir(spark, scratch + "/ckpt")
    rows = udf_hive_call(spark, sys.argv[1]).collect()
    people = spark.read.parquet(sys.argv[1] + "/person_records.parquet").collect()
    by_id = {r.person_id: r for r in people}
    assert len(rows) == len(people)
    for r in rows:
        name = by_id[r.person_id].name
        assert r.name_upper == (None if name is None else name.upper()), (r, name)
    print("OK", len(rows))
    """
)


def test_warehouse_function_in_hive_session(tables_small, tmp_path):
    env = dict(os.environ)
    env["PYTHONPATH"] = os.pathsep.join([os.getcwd(), env.get("PYTHONPATH", "")])
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, tables_small],
        cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600,
    )
    assert "OK" in done.stdout, done.stderr[-3000:]
