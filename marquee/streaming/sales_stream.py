"""Daily sales totals maintained from settlements arriving as a stream.

Each micro-batch writes two append-only tables under its batch id:

``log/epoch=N``     the versions of the batch that won (loaded later than the
                    sale's current version), validated, with their reason;
``deltas/epoch=N``  the signed change they make to the (cinema, type, day)
                    totals: minus the replaced version when it was valid,
                    plus the new version when it is valid.

``commits/epoch=N`` is written last. The totals are the sum of the deltas of
the committed batches, the clean table and the quarantine are the latest
logged version of each sale. A batch replayed after a stop overwrites its own
partitions, and earlier batches are never rewritten: a batch costs work in
proportion to its own size, plus a scan of the parts of the log (split by a hash
of the sale) that hold the current versions of the sales it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marquee.operators import sales as S
from marquee.sources.tables import SCHEMAS

LOG_BUCKETS = 32
_LOG_COLUMNS = [*S.RAW_COLUMNS, "reason", "clean_type"]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_epoch(spark: SparkSession, state_dir: str) -> int:
    """The last committed batch id, or -1 before the first batch."""
    commits = _read(spark, f"{state_dir}/commits")
    if commits is None:
        return -1
    row = commits.agg(F.max("epoch").alias("e")).collect()[0]
    return -1 if row["e"] is None else int(row["e"])


def _bucket() -> F.Column:
    """The part of the log that holds a sale."""
    return F.pmod(F.xxhash64("sale_id"), F.lit(LOG_BUCKETS)).cast("int")


def _log(spark: SparkSession, state_dir: str, below: int, keys: DataFrame | None = None) -> DataFrame | None:
    """Logged versions of earlier batches; with ``keys``, from the parts alone that hold those sales."""
    log = _read(spark, f"{state_dir}/log")
    if log is None:
        return None
    log = log.filter(F.col("epoch") < below)
    return log if keys is None else log.filter(F.col("bucket").isin([r[0] for r in keys.select(_bucket()).distinct().collect()]))


def _latest(log: DataFrame) -> DataFrame:
    return (log.groupBy("sale_id")
            .agg(F.max_by(F.struct(*_LOG_COLUMNS), "loaded_at").alias("__r"))
            .select(*[F.col(f"__r.{c}").alias(c) for c in _LOG_COLUMNS]))


def apply_batch(spark: SparkSession, batch: DataFrame, epoch: int, cinemas: DataFrame,
                state_dir: str) -> None:
    """Apply one micro-batch; a batch that is already committed is skipped."""
    done = committed_epoch(spark, state_dir)
    if epoch <= done:
        return
    incoming = S.latest_versions(S.settlements(batch)).persist()
    keys = incoming.select("sale_id")
    log = _log(spark, state_dir, epoch, keys)
    if log is not None:
        log = log.filter(F.col("epoch") <= done)
    if log is None:
        current = None
        winners = incoming
    else:
        current = _latest(log.join(keys, "sale_id", "left_semi"))
        stored_at = current.select("sale_id", F.col("loaded_at").alias("__stored_at"))
        winners = (incoming.join(stored_at, "sale_id", "left")
                   .filter(F.col("__stored_at").isNull() | (F.col("loaded_at") > F.col("__stored_at")))
                   .drop("__stored_at"))
    checked = S.validate(winners, cinemas).persist()
    (checked.select(*_LOG_COLUMNS, _bucket().alias("bucket")).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{state_dir}/log/epoch={epoch}"))
    added = (S.clean_rows(checked)
             .select("cinema_id", "ticket_type", "ticket_date", F.col("qty").cast("bigint").alias("d_qty"),
                     F.col("total_amount").alias("d_amount"), F.lit(1).cast("bigint").alias("d_n")))
    changes = added
    if current is not None:
        replaced = (S.clean_rows(current.join(checked.select("sale_id"), "sale_id", "left_semi"))
                    .select("cinema_id", "ticket_type", "ticket_date",
                            (-F.col("qty").cast("bigint")).alias("d_qty"),
                            (-F.col("total_amount")).alias("d_amount"), F.lit(-1).cast("bigint").alias("d_n")))
        changes = replaced.unionByName(added)
    (changes.groupBy("cinema_id", "ticket_type", "ticket_date")
     .agg(F.sum("d_qty").alias("d_qty"), F.sum("d_amount").cast("decimal(20,2)").alias("d_amount"),
          F.sum("d_n").alias("d_n"))
     .withColumn("epoch", F.lit(epoch).cast("bigint"))
     .write.mode("overwrite").parquet(f"{state_dir}/deltas/epoch={epoch}"))
    spark.createDataFrame([(int(epoch),)], "epoch bigint").coalesce(1).write.mode("overwrite").parquet(
        f"{state_dir}/commits/epoch={epoch}")
    checked.unpersist()
    incoming.unpersist()


def run(spark: SparkSession, source_dir: str, cinemas: DataFrame, state_dir: str,
        glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Process every settlement file available under ``source_dir`` and stop.

    Progress is kept in ``state_dir/checkpoint``; calling again after a stop,
    or after new files arrive, resumes from the last committed batch.
    """
    reader = spark.readStream.schema(SCHEMAS["ticket_sales"]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_dir).writeStream
             .foreachBatch(lambda df, epoch: apply_batch(spark, df, epoch, cinemas, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def daily_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily totals: the summed deltas of every committed batch."""
    empty = spark.createDataFrame(
        [], "cinema_id bigint, ticket_type string, ticket_date date, qty bigint, "
            "total_amount decimal(20,2), settlements bigint")
    done = committed_epoch(spark, state_dir)
    deltas = _read(spark, f"{state_dir}/deltas")
    if done < 0 or deltas is None:
        return empty
    return (deltas.filter(F.col("epoch") <= done)
            .groupBy("cinema_id", "ticket_type", "ticket_date")
            .agg(F.sum("d_qty").alias("qty"), F.sum("d_amount").cast("decimal(20,2)").alias("total_amount"),
                 F.sum("d_n").alias("settlements"))
            .filter(F.col("settlements") > 0))


def _current(spark: SparkSession, state_dir: str) -> DataFrame | None:
    done = committed_epoch(spark, state_dir)
    log = _log(spark, state_dir, done + 1)
    return None if log is None else _latest(log)


def clean_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The clean sales as they stand after the committed batches."""
    cur = _current(spark, state_dir)
    return spark.createDataFrame([], SCHEMAS["ticket_sales"]) if cur is None else S.clean_rows(cur)


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Sales whose current version failed validation, with the reason."""
    cur = _current(spark, state_dir)
    if cur is None:
        return spark.createDataFrame([], "sale_id bigint, reason string, raw_ticket_type string, "
                                         "loaded_at timestamp_ntz")
    return S.reject_rows(cur)
