"""Tables that are changed in place, and the log of answers."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F
from marquee.sources.keyed import KeyedTable


def files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**/part-*", recursive=True) if "/rows/" in f}


def test_a_merge_leaves_other_parts_in_place(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "id", buckets=16)
    table.replace(spark.range(1000).withColumn("v", F.lit("old")))
    before = files(scratch)
    table.merge(spark.createDataFrame([(5, "new"), (2000, "added")], "id bigint, v string"))
    after = files(scratch)
    assert {f: t for f, t in after.items() if f in before} == before
    written = {f.split("bucket=")[1].split("/")[0] for f in after if f not in before}
    assert 1 <= len(written) <= 2
    rows = {r["id"]: r["v"] for r in table.read().collect()}
    assert len(rows) == 1001 and rows[5] == "new" and rows[2000] == "added" and rows[6] == "old"
    assert table.merge(spark.createDataFrame([], "id bigint, v string")) is None and files(scratch) == after


def test_a_table_can_be_emptied_and_filled_again(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "id")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(0))
    assert table.read().count() == 0
    table.merge(spark.range(3))
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 2]
