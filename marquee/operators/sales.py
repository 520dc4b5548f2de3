"""Cleaning raw till settlements: latest version per sale, validation, quarantine.

Raw settlements arrive with exact repeats, corrections (a sale loaded again
later with new measures; the latest load is the truth), late rows, nulls and
variant ticket-type spellings. Every operator here is a DataFrame transform;
the jobs in ``marquee.plans`` store their outputs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_COLUMNS = ("sale_id", "cinema_id", "ticket_date", "ticket_type", "qty",
               "total_amount", "loaded_at")

# Ticket types a clean sale may carry, compared trimmed and in lower case.
VALID_TYPES = ("adult", "child", "senior")

# Validation checks in the order they are applied; a rejected sale carries the first that fails.
REJECT_REASONS = ("missing_cinema", "unknown_cinema", "missing_date", "bad_type",
                  "missing_qty", "missing_amount")

#: About how many settlements one task compares at a time; each takes some 350 bytes of its memory.
SETTLEMENTS_PER_TASK = 1_000_000


def strip_blanks(c: Column) -> Column:
    """Remove surrounding white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def type_key(c: Column) -> Column:
    return F.lower(strip_blanks(c))


def settlements(raw: DataFrame) -> DataFrame:
    """The columns of raw settlements, with ``type_code``: the ticket type's place in
    ``VALID_TYPES``, from 1, or null for any other spelling."""
    names = F.array(*(F.lit(t) for t in VALID_TYPES))
    code = F.nullif(F.array_position(names, type_key(F.col("ticket_type"))), F.lit(0))
    return raw.select(*RAW_COLUMNS, code.alias("type_code"))


def latest_versions(raw: DataFrame, *measures: Column, size: int = 0) -> DataFrame:
    """One row per ``sale_id`` of ``settlements``: its row with the greatest ``loaded_at``.

    Most sales are loaded once, so aggregating before the shuffle would shrink nothing and
    hold a whole input file's sales in memory. Rows are dealt out by sale first, and a
    sale loaded many times needs no more memory than another.
    Each column has its own aggregate: where nothing reads the raw ticket type, only
    fixed-width values are left and Spark aggregates by hash instead of sorting.
    Rows equal in (sale_id, loaded_at) are copies, so ties are harmless.
    ``measures`` are further aggregates over a sale's rows. ``size`` is the number of rows, if
    known: more of them then make more tasks, not larger ones.
    """
    others = [c for c in raw.columns if c not in ("sale_id", "loaded_at")]
    tasks = math.ceil(size / SETTLEMENTS_PER_TASK)
    wide = tasks > raw.sparkSession.sparkContext.defaultParallelism
    dealt = raw.repartition(tasks, "sale_id") if wide else raw.repartition("sale_id")
    return dealt.groupBy("sale_id").agg(F.max("loaded_at").alias("loaded_at"),
                                      *(F.max_by(c, "loaded_at").alias(c) for c in others), *measures)


def validate(latest: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the row is valid) and the normalised ``clean_type``.

    The cinema check is a left join on the cinema key; Spark broadcasts the
    cinema list when its statistics say it is small and shuffles otherwise.
    """
    known = cinemas.select("cinema_id", F.lit(True).alias("__known"))
    joined = latest.join(known, "cinema_id", "left")
    reason = (F.when(F.col("cinema_id").isNull(), "missing_cinema")
              .when(F.col("__known").isNull(), "unknown_cinema")
              .when(F.col("ticket_date").isNull(), "missing_date")
              .when(F.col("type_code").isNull(), "bad_type")
              .when(F.col("qty").isNull(), "missing_qty")
              .when(F.col("total_amount").isNull(), "missing_amount"))
    names = F.array(*(F.lit(t.capitalize()) for t in VALID_TYPES))
    return joined.select(*latest.columns, reason.alias("reason"),
                         F.get(names, (F.col("type_code") - 1).cast("int")).alias("clean_type"))


def clean_rows(checked: DataFrame) -> DataFrame:
    """Valid rows in the clean-table layout, ticket type normalised."""
    return (checked.filter(F.col("reason").isNull())
            .select("sale_id", "cinema_id", "ticket_date",
                    F.col("clean_type").alias("ticket_type"), "qty", "total_amount",
                    "loaded_at"))


def reject_rows(checked: DataFrame) -> DataFrame:
    """Rejected rows in the quarantine layout."""
    return (checked.filter(F.col("reason").isNotNull())
            .select("sale_id", "reason", F.col("ticket_type").alias("raw_ticket_type"),
                    "loaded_at"))


def ingest(raw: DataFrame, cinemas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean sales and quarantined sales from raw settlements.

    The latest version of each sale decides: when it fails validation the
    sale is quarantined and no earlier version stands in for it.
    """
    checked = validate(latest_versions(settlements(raw), size=raw.count()), cinemas)
    return clean_rows(checked), reject_rows(checked)


def daily_totals(clean: DataFrame) -> DataFrame:
    """Daily sums per (cinema, ticket type, day) of clean sales."""
    return (clean.groupBy("cinema_id", "ticket_type", "ticket_date")
            .agg(F.sum(F.col("qty").cast("bigint")).alias("qty"),
                 F.sum("total_amount").alias("total_amount"),
                 F.count(F.lit(1)).alias("settlements")))


def stored_rows(checked: DataFrame) -> DataFrame:
    """Checked sales as the sales table holds them: ``part`` is ``clean`` or ``quarantine``,
    and quarantined rows keep their raw ticket type."""
    valid = F.col("reason").isNull()
    return checked.select(
        "sale_id", "cinema_id", "ticket_date",
        F.when(valid, F.col("clean_type")).otherwise(F.col("ticket_type")).alias("ticket_type"),
        "qty", "total_amount", "loaded_at", "reason",
        F.when(valid, "clean").otherwise("quarantine").alias("part"))


def changed_sales(stored: DataFrame, batch: DataFrame, cinemas: DataFrame) -> DataFrame:
    """The rows that a batch of raw settlements puts in place of stored ones, or adds.

    A batch version replaces the stored sale only when it was loaded later; a
    version that fails validation moves the sale to the quarantine.
    """
    incoming = latest_versions(settlements(batch), size=batch.count())
    stored_at = stored.select("sale_id", F.col("loaded_at").alias("__stored_at"))
    newer = (incoming.join(stored_at, "sale_id", "left")
             .filter(F.col("__stored_at").isNull() | (F.col("loaded_at") > F.col("__stored_at")))
             .drop("__stored_at"))
    return stored_rows(validate(newer, cinemas))


def load_versions(raw: DataFrame) -> DataFrame:
    """Distinct loads of each sale (exact repeats collapsed), with the next load time.

    ``next_loaded_at`` is the load that superseded this version, null for the
    latest one. Repeats are removed by aggregation first, so the window runs
    over the distinct versions of a sale only.
    """
    from pyspark.sql import Window
    distinct = settlements(raw).dropDuplicates(["sale_id", "loaded_at"])
    w = Window.partitionBy("sale_id").orderBy("loaded_at")
    return distinct.withColumn("next_loaded_at", F.lead("loaded_at").over(w))
