"""Streaming jobs over socket lines, run to completion and checked against DuckDB SQL."""

import pytest
from rivulet.sources import releases
from tests.oracle import  rows_of_spark


def published(found):
    """Rows without their release, after a look at the numbers of the releases."""
    numbers = {r.release for r in found.select("release").distinct().collect()}
    assert numbers == set(range(1, len(numbers) + 1))
    return rows_of_spark(found.drop("release"))


def test_readers_of_an_unused_store_see_no_rows(spark, tmp_path):
    assert releases.read_releases(spark, str(tmp_path), "line string").collect() == []
