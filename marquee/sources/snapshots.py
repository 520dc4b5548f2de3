"""Versioned snapshot tables on plain Parquet.

Parquet has no in-place update, and Spark refuses to overwrite a table that the
same plan reads. A snapshot table is therefore a folder of versions::

    <table>/<version>/<part>/...   one Parquet dataset per named part
    <table>/<version>/commit/      one row, written last

A version becomes visible only once its ``commit`` row exists, so a job stopped
midway leaves the previous version current and a rerun simply writes a new one.
Versions sort by name; the greatest committed one is current. Several parts
written in one version (a clean table and its quarantine, say) commit together.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All committed versions with their metadata, or None if there are none."""
    try:
        return spark.read.parquet(f"{table_dir}/*/commit")
    except AnalysisException:
        return None


def current_commit(spark: SparkSession, table_dir: str) -> dict | None:
    """The commit row of the current version, as a dict, or None."""
    commits = committed_versions(spark, table_dir)
    if commits is None:
        return None
    row = commits.orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def write_snapshot(
    spark: SparkSession,
    table_dir: str,
    parts: dict[str, DataFrame],
    meta: dict[str, object] | Callable[[str], dict[str, object]] | None = None,
    partition_by: str | None = None,
) -> str:
    """Write ``parts``, in folders by ``partition_by`` if given, as a new version of ``table_dir`` and commit it.

    ``meta`` goes into the commit row; a function gets the version's name once its parts are written."""
    version = _new_version()
    base = f"{table_dir}/{version}"
    for name, frame in parts.items():
        frame.write.mode("errorifexists").parquet(f"{base}/{name}", partitionBy=partition_by)
    fields = {"version": version, "parts": ",".join(sorted(parts))}
    for key, value in ((meta(version) if callable(meta) else meta) or {}).items():
        fields[key] = value
    row = spark.createDataFrame([tuple(fields.values())], list(fields))
    row.coalesce(1).write.mode("errorifexists").parquet(f"{base}/commit")
    return version


def read_snapshot(spark: SparkSession, table_dir: str, part: str,
                  version: str | None = None, schema: str | None = None) -> DataFrame:
    """Read one part of a version (the current one by default).

    A part written in folders needs its ``schema`` where it may be empty."""
    if version is None:
        commit = current_commit(spark, table_dir)
        if commit is None:
            raise FileNotFoundError(f"no committed version under {table_dir}")
        version = commit["version"]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{table_dir}/{version}/{part}")
