"""Tables that are changed by key without being rewritten.

A table is split by a hash of its key. A change writes new files for the parts that
hold its keys; the commit row names, for every part, the version that holds its
current files, so the other parts stay where they are::

    <table>/<version>/rows/bucket=<part>/...
    <table>/<version>/commit/      one row, written last
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpointed
from marquee.sources.snapshots import current_commit, write_snapshot


class KeyedTable:
    """A table under ``folder`` with one row for each value of ``key``, in up to ``buckets`` parts."""

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int = 32):
        self.spark, self.folder, self.key, self.buckets = spark, folder.rstrip("/"), key, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self._state()["buckets"])).cast("int")

    def _state(self) -> dict:
        """Schema, number of parts, and the version that holds each part's current files."""
        commit = current_commit(self.spark, self.folder)
        return json.loads(commit["state"]) if commit else {"schema": None, "buckets": self.buckets, "current": {}}

    def exists(self) -> bool:
        return self._state()["schema"] is not None

    def parts_of(self, keys: DataFrame) -> list[int]:
        """The parts in which the keys of ``keys`` lie; at most as many as the table has."""
        return [r[0] for r in keys.select(self._bucket()).distinct().collect()]

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        state = self._state()
        if state["schema"] is None:
            raise FileNotFoundError(f"no committed version under {self.folder}")
        paths = [f"{self.folder}/{version}/rows/bucket={part}" for part, version in state["current"].items()
                 if buckets is None or int(part) in buckets]
        return self.spark.read.schema(state["schema"]).parquet(*paths) if paths else self.spark.createDataFrame([], state["schema"])

    def _commit(self, rows: DataFrame, schema: str, touched: list[int] | None) -> str:
        state = self._state()
        held = {} if touched is None else {p: v for p, v in state["current"].items() if int(p) not in touched}

        def current(version: str) -> dict[str, str]:
            written = self.spark.read.schema("bucket int").parquet(f"{self.folder}/{version}/rows").distinct().collect()
            new = {str(r["bucket"]): version for r in written}
            return {"state": json.dumps({"schema": schema, "buckets": state["buckets"], "current": held | new})}

        # Salted, so that a large part is written by several tasks.
        spread = rows.withColumn("bucket", self._bucket()).repartition("bucket", F.pmod(F.xxhash64(F.lit(1), self.key), F.lit(4)))
        return write_snapshot(self.spark, self.folder, {"rows": spread}, current, "bucket")

    def replace(self, rows: DataFrame) -> str:
        """Put ``rows`` in the place of the whole table."""
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        return self._commit(rows, schema, None)

    def merge(self, changes: DataFrame, removed: DataFrame | None = None) -> str | None:
        """Put the rows of ``changes`` in the place of those with the same key, and add the others.

        Rows whose key is in ``removed`` go. Only parts that hold such a key are read and written. ``changes`` must hold each
        key once. Without changes nothing is written, and the result is None.
        """
        changes = checkpointed(changes)   # read for its parts, its keys and its rows
        keys = changes.select(self.key)
        keys = keys if removed is None else keys.unionByName(removed.select(self.key))
        state, touched = self._state(), self.parts_of(keys)
        if not touched:
            return None
        old = self.read(touched)
        merged = old.join(keys, self.key, "left_anti").select(old.columns).unionByName(changes.select(old.columns))
        return self._commit(merged, state["schema"], touched)
