"""Tables declared with column types and required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.sources.snapshots import current_commit, read_snapshot, write_snapshot


class RefusedLoad(ValueError):
    """A load holds a null in a required column; ``nulls`` counts them by column."""

    def __init__(self, nulls: dict[str, int]):
        super().__init__(f"nulls in required columns: {nulls}")
        self.nulls = nulls


class DeclaredTable:
    """A table under ``folder`` with the columns of ``schema``, of which ``required`` (all, unless given) hold no nulls."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, required: list[str] | None = None):
        self.spark, self.folder = spark, folder
        self.fields = spark.createDataFrame([], schema).schema
        self.required = self.fields.names if required is None else required

    def exists(self) -> bool:
        return current_commit(self.spark, self.folder) is not None

    def read(self) -> DataFrame:
        return read_snapshot(self.spark, self.folder, "rows")

    def load(self, rows: DataFrame) -> tuple[dict[str, int], bool]:
        """Put ``rows`` in the place of the table's rows, unless a required column holds a null.

        Returns the nulls of each required column and whether the load was stored. Nulls
        are counted while the rows are written; a version is committed, and so seen by
        readers, only after that, and a refused one never is. Values are cast to the
        declared types first, and one that does not fit fails the load.
        """
        seen = Observation("nulls")
        typed = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.fields))
        counted = typed.observe(seen, *(F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in self.required))

        def check(version: str) -> dict:
            nulls = {c: seen.get[c] for c in self.required}
            if any(nulls.values()):
                raise RefusedLoad(nulls)
            return {}

        try:
            write_snapshot(self.spark, self.folder, {"rows": counted}, check)
        except RefusedLoad as refused:
            return refused.nulls, False
        return dict.fromkeys(self.required, 0), True
